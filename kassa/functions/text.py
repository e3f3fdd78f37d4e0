"""Normalisation of coded text.

Coded values arrive with stray case and padding.  Trimming removes spaces
only (SQL ``TRIM``): a tab is not a space and survives, so ``'pending\\t'``
stays an unknown status.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_STATUSES = ("pending", "shipped", "delivered", "cancelled", "returned")
LEDGER_REASONS = ("INITIAL", "ORDER", "REPLENISHMENT", "RETURN", "CANCELLATION", "ADJUSTMENT")

# Legal order status moves: from -> allowed targets.  Staying put is a no-op.
STATUS_MOVES = {
    "pending": ("shipped", "cancelled"),
    "shipped": ("delivered", "cancelled"),
    "delivered": ("returned",),
}


def norm_status(c: Column | str) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_reason(c: Column | str) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_key(c: Column | str) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def fold_case_accents(c: Column | str) -> Column:
    """Comparison key that ignores case and accents (spaces still count).

    Uses the ICU collation ``UNICODE_CI_AI`` and its sort key is not exposed,
    so the value itself is collated; equality and grouping then follow the
    collation.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, "UNICODE_CI_AI")
