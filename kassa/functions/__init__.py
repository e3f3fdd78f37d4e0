"""Column-level helpers shared by the jobs: money, text, rules and baskets."""
