"""Writing a job's new tables.

A job writes each of its tables to ``<dir>/<job>/<table>`` (overwriting, so a
rerun replaces its own output) and appends its new ledger rows to its own
ledger, ``<dir>/<job>/ledger``, as the batch named after the job (partition
overwrite, so a replay adds nothing twice).  ``<dir>`` is the setting
``spark.kassa.output.dir`` or, without it, a folder below the session's
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.ids import dense_rank_ids
from kassa.session import scratch_path
from kassa.sources import ledger_sink

OUTPUT_CONF = "spark.kassa.output.dir"


def output_root(spark: SparkSession) -> str:
    return spark.conf.get(OUTPUT_CONF, None) or scratch_path(spark, "kassa-output")


def publish(
    spark: SparkSession,
    job: str,
    tables: dict[str, DataFrame],
    movements: DataFrame | None = None,
    ledger: DataFrame | None = None,
    order: list[str] | None = None,
) -> str:
    """Write ``tables`` and append ``movements`` (numbered above ``ledger``) for ``job``."""
    target = os.path.join(output_root(spark), job)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(target, name))
    if movements is not None and ledger is not None:
        sink = os.path.join(target, "ledger")
        ledger_sink.create_ledger(spark, sink)
        last = ledger_sink.last_log_id(ledger, sink, job)
        ledger_sink.append_ledger(dense_rank_ids(movements, order or ["seq"], "log_id", last), sink, job)
    return target
