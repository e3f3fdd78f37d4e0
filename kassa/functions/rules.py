"""Business rules held as data.

Thresholds and rates live in the ``business_rules`` table, keyed by a
name that is compared after trimming and lower-casing.  The table never
grows with the shop, so a job resolves the keys it needs once, on the
driver, into literals.  That keeps every rule comparison a constant that
Catalyst can fold and push into the Parquet scan (for example the start of
the tier window), instead of a join against a one-row table.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from kassa.functions.text import norm_key
from kassa.functions.time import instant

# The fourteen rule keys the shop uses, in their canonical lower-case form.
SHOP_RULE_KEYS = (
    "tier_window_months",
    "tier_gold_min",
    "tier_silver_min",
    "bulk_t1_min_units",
    "bulk_t1_rate",
    "bulk_t2_min_units",
    "bulk_t2_rate",
    "bulk_t3_min_units",
    "bulk_t3_rate",
    "spend_t1_min",
    "spend_t1_rate",
    "spend_t2_min",
    "spend_t2_rate",
    "replenishment_buffer_multiplier",
)


class RuleError(RuntimeError):
    """A rule lookup that cannot be answered; ``code`` is UNKNOWN_RULE or DUPLICATE_RULE."""

    def __init__(self, code: str, detail: str):
        super().__init__(f"{code}: {detail}")
        self.code = code
        self.detail = detail


def normalised_rules(rules: DataFrame) -> DataFrame:
    """The rules table under canonical keys, columns unchanged otherwise."""
    return rules.select(
        norm_key("rule_key").alias("rule_key"), "rule_value", "description", "updated_at"
    )


def _fetch(rules: DataFrame, wanted: list[str]) -> list:
    """The rows of the requested keys, in one small job (bounded by the key list)."""
    return normalised_rules(rules).filter(F.col("rule_key").isin(wanted)).select("rule_key", "rule_value").collect()


def _checked(rows: list, wanted: list[str]) -> dict:
    values: dict = {}
    doubled = []
    for r in rows:
        if r["rule_key"] in values:
            doubled.append(r["rule_key"])
        values[r["rule_key"]] = r["rule_value"]
    if doubled:
        raise RuleError("DUPLICATE_RULE", ", ".join(sorted(set(doubled))))
    missing = [k for k in wanted if k not in values]
    if missing:
        raise RuleError("UNKNOWN_RULE", ", ".join(missing))
    return values


def resolve_rules(rules: DataFrame, keys: tuple[str, ...] | list[str] = SHOP_RULE_KEYS) -> DataFrame:
    """One row per requested key with its value; fails on a missing or doubled key.

    The check runs eagerly on the requested keys only (a few dozen rows at
    most), so a job never starts with a NULL threshold.
    """
    wanted = [k.strip().lower() for k in keys]
    _checked(_fetch(rules, wanted), wanted)
    return normalised_rules(rules).filter(F.col("rule_key").isin(wanted)).select("rule_key", "rule_value")


@dataclass(frozen=True)
class RuleSet:
    """Resolved rule values as exact decimals."""

    values: dict[str, Decimal]

    def __getitem__(self, key: str) -> Decimal:
        try:
            return self.values[key]
        except KeyError:
            raise RuleError("UNKNOWN_RULE", key) from None

    def lit(self, key: str) -> Column:
        value = self[key]
        return F.lit(value).cast(DecimalType(12, 4))

    @property
    def tier_window_months(self) -> int:
        return int(self["tier_window_months"].quantize(Decimal(1), rounding=ROUND_HALF_UP))

    def with_changes(self, changes: list[tuple[str, Decimal | float | int]]) -> "RuleSet":
        new = dict(self.values)
        for key, value in changes:
            k = key.strip().lower()
            if k in new:
                new[k] = Decimal(str(value))
        return RuleSet(new)


def load_ruleset(rules: DataFrame, keys: tuple[str, ...] | list[str] = SHOP_RULE_KEYS) -> RuleSet:
    """Resolve the keys into exact decimals with a single small Spark job."""
    wanted = [k.strip().lower() for k in keys]
    return RuleSet(_checked(_fetch(rules, wanted), wanted))


def months_before(moment: dt.datetime, months: int) -> dt.datetime:
    """``moment`` minus whole calendar months; a day past the month's end clamps."""
    total = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


CHANGE_SCHEMA = StructType(
    [
        StructField("position", LongType(), False),
        StructField("rule_key", StringType(), True),
        StructField("new_value", DecimalType(12, 4), True),
    ]
)


def update_rules(
    spark: SparkSession,
    rules: DataFrame,
    changes: list[tuple[str, Decimal | float | int]],
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Apply rule changes as data.

    Returns ``(new_rules, rejected)``.  One row per existing rule under its
    canonical key; the last change naming a key wins; ``updated_at`` moves to
    ``as_of`` only when the value really changes.  A change naming an unknown
    key is rejected with UNKNOWN_RULE.
    """
    rows = [(i, k, Decimal(str(v))) for i, (k, v) in enumerate(changes)]
    ch = spark.createDataFrame(rows, CHANGE_SCHEMA).select(
        "position", norm_key("rule_key").alias("rule_key"), "new_value"
    )
    last = (
        ch.groupBy("rule_key")
        .agg(F.max_by("new_value", "position").alias("new_value"))
    )
    norm = normalised_rules(rules)
    joined = norm.join(F.broadcast(last), "rule_key", "left")
    changed = F.col("new_value").isNotNull() & ~F.col("new_value").eqNullSafe(F.col("rule_value"))
    new_rules = joined.select(
        "rule_key",
        F.coalesce("new_value", "rule_value").cast(DecimalType(12, 4)).alias("rule_value"),
        "description",
        F.when(changed, instant(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    rejected = (
        ch.join(norm.select("rule_key"), "rule_key", "left_anti")
        .select(
            F.col("position").alias("seq"),
            "rule_key",
            F.lit("UNKNOWN_RULE").alias("error_code"),
        )
    )
    return new_rules, rejected
