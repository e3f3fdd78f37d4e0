"""Stored monthly balances answer for past stock; kept digests find the ledger rows that changed."""

import datetime as dt

from pyspark.sql import functions as F
from kassa.plans import month_close, reports
from kassa.session import written
from kassa.sources import schemas
from kassa.sources.tables import load_tables, read_export
from tests import shop

AS_OF = dt.datetime(2025, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_past_stock_from_stored_balances(spark, sf0001):
    products, ledger = load_tables(spark, sf0001).products, read_export(spark, sf0001, "stock_ledger")
    balances = written(month_close.monthly_balances(ledger, dt.datetime(2024, 7, 15)))
    closed_until = dt.date(2024, 6, 1)
    assert balances.agg(F.max("month")).first()[0] == closed_until
    for moment in (
        dt.datetime(2022, 12, 31),  # before the first movement
        dt.datetime(2023, 5, 31, 23, 59, 59, 999999),
        dt.datetime(2023, 6, 1),
        dt.datetime(2024, 12, 24, 12),  # long after the last closed month
    ):
        got = month_close.stock_from_balances(products, balances, closed_until, ledger, moment)
        assert rows(got) == rows(reports.stock_as_of(products, ledger, moment)), moment


def test_closing_later_months_on_top_of_stored_ones(spark, sf0001):
    ledger = read_export(spark, sf0001, "stock_ledger")
    whole = written(month_close.monthly_balances(ledger, AS_OF))
    month = dt.date(2024, 3, 1)
    later = month_close.monthly_balances(ledger, AS_OF, whole.filter(F.col("month") <= F.lit(month)), month)
    assert rows(later) == rows(whole.filter(F.col("month") > F.lit(month)))


def test_lowest_stock_counts_moments_not_rows(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    ledger = spark.createDataFrame(
        [
            shop.ledger_row(1, 1, 10, 10, "INITIAL", when=at(1, 5)),
            shop.ledger_row(2, 1, -8, 2, "ORDER", when=at(1, 9)),
            shop.ledger_row(3, 1, 8, 10, "RETURN", when=at(1, 9)),  # same moment: the 2 never showed
            shop.ledger_row(4, 1, 5, 15, "REPLENISHMENT", when=at(3, 1)),  # exactly at the month's start
            shop.ledger_row(5, 1, -1, 14, "ORDER", when=at(4, 1)),  # a month that has not ended
        ],
        schemas.LEDGER,
    )
    got = month_close.monthly_balances(ledger, at(4, 20)).select(*month_close.BALANCE_COLUMNS)
    assert [tuple(r)[1:] for r in got.orderBy("month").collect()] == [
        (dt.date(2024, 1, 1), 0, 18, 8, 10, 10),
        (dt.date(2024, 2, 1), 10, 0, 0, 10, 10),
        (dt.date(2024, 3, 1), 10, 5, 0, 15, 15),
    ]
    assert month_close.monthly_balances(ledger.limit(0), AS_OF).count() == 0
