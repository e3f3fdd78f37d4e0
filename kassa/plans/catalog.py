"""Plain-SQL access for analysts.

:func:`register_sql` registers the six typed tables, the seven reports under
their ``v_*`` names and a ``get_rule(key)`` SQL function as temporary
objects of the session.  The views are lazy: a query against them is
planned by Catalyst together with the report's own plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kassa.functions.rules import RuleSet
from kassa.plans import reports
from kassa.sources.tables import ShopTables

TABLE_VIEWS = {
    "customers": "customers",
    "products": "products",
    "orders": "orders",
    "order_details": "lines",
    "inventory_logs": "ledger",
    "business_rules": "rules",
}


def register_sql(spark: SparkSession, t: ShopTables, rules: RuleSet, as_of: dt.datetime, prefix: str = "") -> list[str]:
    """Register tables, reports and ``get_rule``; returns the view names."""
    names = []
    for view, attr in TABLE_VIEWS.items():
        getattr(t, attr).createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
    report_views = {
        "v_order_summary": reports.order_summary(t, rules),
        "v_low_stock": reports.low_stock_report(t.products),
        "v_customer_tiers": reports.customer_tiers(t, rules, as_of),
        "v_order_discounts": reports.order_discounts(t, rules),
        "v_stock_reconciliation": reports.stock_reconciliation(t.products, t.ledger),
        "v_order_line_detail": reports.order_line_detail(t, rules),
        "v_replenishment_plan": reports.replenishment_plan(t.products, rules),
    }
    for view, df in report_views.items():
        df.createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
    rules_view = prefix + "business_rules"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {prefix}get_rule(key STRING)
        RETURNS DECIMAL(12,4)
        RETURN coalesce(
            (SELECT max(rule_value) FROM {rules_view} WHERE rule_key = lower(trim(key))),
            CAST(raise_error(concat('UNKNOWN_RULE: ', key)) AS DECIMAL(12,4)))
        """
    )
    return names
