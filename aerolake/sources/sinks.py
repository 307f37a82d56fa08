"""Writers for the stored layers: whole-table overwrite, partitioned overwrite, by-name append."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources.storage import cut_lineage


#: Partition folders that a task writes to side by side; rows of further folders are sorted first.
OPEN_FOLDERS = 64


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open per folder instead of sorting whole rows by folder.

    Right for rows that come from monthly files: a task then meets few months, so neither a
    shuffle nor a sort is needed to keep the number of files low.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_partitioned(
    df: DataFrame, path: str, cols: list[str], fmt: str = "parquet", rebalance: bool = True
) -> None:
    """Replace the whole table at ``path``, schema included, partitioned by ``cols``.

    A rebalance on the partition columns lets adaptive execution cut a large
    month into several similar-sized files instead of one task per month or
    one file per task and month. Rows that were rebalanced before, or that are
    read from files of one month each, can skip it.
    """
    with open_folders(df.sparkSession):
        (
            (df.hint("rebalance", *cols) if rebalance else df)
            .write.mode("overwrite")
            .partitionBy(*cols)
            .format(fmt)
            .save(path)
        )


def write_partitions_dynamic(df: DataFrame, path: str, cols: list[str], rebalance: bool = True) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for; ``rebalance`` as above."""
    with open_folders(df.sparkSession):
        (
            (df.hint("rebalance", *cols) if rebalance else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(path)
        )


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` matching names without regard to case.

    Extra columns are ignored and missing ones become NULL of the target type,
    the way a warehouse bulk copy binds Parquet columns by name.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_by_name(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType,
    load_log: str | None = None,
) -> DataFrame:
    """Append the Parquet files under ``source`` that ``target`` has not taken in yet, bound by name.

    One row per loaded source file (its path and row count) is appended to
    ``load_log``, by default a folder inside the target that table reads skip.
    Files listed there are left out, so loading the same source again adds nothing.
    """
    load_log = load_log or f"{target}/_load_log"
    files = spark.read.parquet(source).withColumn("_source_path", F.col("_metadata.file_path"))
    try:
        loaded = spark.read.parquet(load_log).select(F.col("path").alias("_source_path")).distinct()
    except AnalysisException:
        pass  # nothing was loaded before
    else:
        files = files.join(cut_lineage(loaded), "_source_path", "left_anti")
    taken = cut_lineage(
        files.groupBy("_source_path")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("_source_path").alias("path"), "rows", F.current_timestamp().alias("loaded_at"))
    )
    if not taken.isEmpty():
        bind_by_name(files, schema).write.mode("append").parquet(target)
        taken.write.mode("append").parquet(load_log)
    return spark.read.schema(schema).parquet(target)


def materialize(df: DataFrame, name: str, temp: bool = True) -> DataFrame:
    """Keep a result under a name: a temporary view, or a managed table replaced whole."""
    if temp:
        df.createOrReplaceTempView(name)
    else:
        df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)
