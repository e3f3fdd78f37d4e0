"""Exact money arithmetic on decimals.

Spark's ``round`` on a decimal rounds half away from zero (``HALF_UP`` in
``java.math``), which is the rounding the shop uses: 1.625 becomes 1.63.
``bround`` would give 1.62 and must not be used.  Doubles never appear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.sources.schemas import MONEY, RATE


def r2(c: Column) -> Column:
    """Round to cents, half away from zero."""
    return F.round(c, 2)


def to_money(c: Column) -> Column:
    """Narrow to ``decimal(10,2)``; an amount that does not fit becomes NULL."""
    return c.try_cast(MONEY)


def to_rate(c: Column) -> Column:
    return c.try_cast(RATE)
