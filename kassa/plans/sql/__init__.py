"""Expected-result SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``<job>.sql`` file is one SELECT over the raw exports, registered as
views under their table names.  ``{shop}`` in a file stands for the shared
CTEs of ``shop_prelude.sql`` (typed, de-duplicated, normalised tables and
priced orders).  The tests run these statements with DuckDB and compare
their rows with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql(name: str) -> str:
    """The statement for ``name``; ``{sql:other}`` embeds another job's statement."""
    import re

    with open(os.path.join(HERE, "shop_prelude.sql"), encoding="utf-8") as f:
        prelude = f.read().strip().rstrip(",")
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        body = f.read()
    body = re.sub(r"\{sql:([a-z_]+)\}", lambda m: expected_sql(m.group(1)), body)
    return body.replace("{shop}", prelude)


def available() -> list[str]:
    return sorted(
        n[:-4] for n in os.listdir(HERE) if n.endswith(".sql") and n != "shop_prelude.sql"
    )
