"""Reports, lookups, the SQL catalogue and the job entry points."""
