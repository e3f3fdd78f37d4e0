"""Time literals that do not depend on the session or machine time zone.

Order times (``placed_at``) are wall-clock ``timestamp_ntz``; every other
time is an instant in UTC.  A naive ``datetime`` passed as a parameter is
read the same way: as wall-clock time for order times, as UTC for instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock fields."""
    naive = moment.replace(tzinfo=None) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp_ntz(F.lit(naive.isoformat(sep=" ")))


def instant(moment: dt.datetime) -> Column:
    """A ``timestamp`` literal for ``moment``; a naive value is taken as UTC."""
    aware = moment if moment.tzinfo is not None else moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(aware).cast("timestamp")
