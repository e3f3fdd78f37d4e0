"""kassa: order pricing, stock ledger and shop reporting as Spark jobs.

The package turns the exports and request feeds of an online shop into
priced orders, stock movements, reports and data-quality findings.  Every
job is a function from DataFrames to DataFrames, so Catalyst plans the
whole chain and the same code runs on a laptop or a large cluster.

Layout:

- ``kassa.sources``   explicit schemas, readers, writers and the ledger sink
- ``kassa.functions`` column helpers: money rounding, text normalisation,
                      business rules, JSON baskets
- ``kassa.operators`` pricing, ordered folds, order and stock write jobs,
                      data-quality checks
- ``kassa.plans``     reports, lookups, the SQL catalogue and job entry points
- ``kassa.streaming`` Structured Streaming versions of the request jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
