"""Session helpers: a local session for development and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "kassa") -> SparkSession:
    """A local session tuned for small inputs (tests, development).

    On a cluster, build the session from the cluster's own settings instead;
    the jobs only rely on ``spark.sql.session.timeZone`` being UTC.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests), a fresh
    temporary folder is used.  On a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="kassa-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint folder, for written intermediates."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table below the checkpoint folder, read back.

    For loops that join a table with totals of itself.  A checkpoint keeps the
    planner's size estimate, which such joins square in every round; a written
    table starts again from its true size.
    """
    path = scratch_path(df.sparkSession, f"round-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kassa`` importable in Python workers of a local session.

    Jobs with a Python step (ordered folds, stream state) run kassa code in
    Python workers.  In local mode the package's source is zipped and added
    with ``addPyFile``.  On a cluster the package is shipped the usual way
    (``--py-files`` or an installed wheel), so nothing is done here.
    """
    import zipfile

    import kassa

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(kassa.__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="kassa-pyfiles-"), "kassa.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
