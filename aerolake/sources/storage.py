"""Where jobs keep what they write: a shared folder every executor can reach.

Jobs write under the folder named by ``spark.aerolake.warehouse.dir`` or, when
that is unset, under the session's checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at shared storage; without either, under
``spark.sql.warehouse.dir``. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.aerolake.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the session already has (``spark.checkpoint.dir``). When none
    is configured, checkpoints go under ``spark.sql.warehouse.dir``, the shared
    location the cluster keeps managed tables in.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aerolake_checkpoints"
        sc.setCheckpointDir(configured)
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored layers and Gold tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/aerolake"


def table_path(spark: SparkSession, *parts: str) -> str:
    """Stable folder of a stored table, e.g. ``table_path(spark, 'gold', 'gold_route_kpi')``."""
    return "/".join([warehouse_root(spark), *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (snapshots, stream state, landing trees)."""
    return f"{warehouse_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is built and stored in this block leaves no shuffle files: Spark drops them once it is stored.

    Otherwise they stay on the disks until the driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the stored copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back, for results that several scans read in part."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
