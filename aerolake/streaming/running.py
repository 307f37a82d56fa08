"""Running aggregates over the flight stream, kept in checkpointed state.

The stream aggregates in ``update`` mode: each micro-batch emits the keys it
changed with their running values. ``foreachBatch`` writes those rows to a log
folder named by batch id, overwriting that batch's folder, so a batch replayed
after a restart rewrites the same rows instead of adding them. The current
table is the latest logged row of every key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.numbers import percentage, r2
from aerolake.operators import quality
from aerolake.operators.features import kpi_input

ROUTE_PARTIAL_KEYS = ["flight_year", "route", "origin_code", "destination_code", "airline_code"]
ROUTE_KEYS = ROUTE_PARTIAL_KEYS[:4]

#: Partitions of the state, at most: there are two quality labels, and a row per airline, route and year.
LABEL_PARTITIONS = 2
ROUTE_PARTITIONS = 32


def route_partials(flights: DataFrame) -> DataFrame:
    """Running route sums per airline: every route KPI, the distinct airline count included,
    can be finished from them exactly."""
    not_cancelled = ~F.col("is_cancelled")
    arr = F.when(not_cancelled, F.col("ArrDelayMinutes"))
    return (
        flights.withColumn("flight_year", F.col("flight_year").cast("long"))
        .groupBy(*ROUTE_PARTIAL_KEYS)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(arr).alias("arr_sum"),
            F.count(arr).alias("arr_n"),
            F.sum("Distance").alias("dist_sum"),
            F.count("Distance").alias("dist_n"),
            F.count_if("is_arrival_delayed").alias("delayed"),
            F.sum("on_time_flight").alias("on_time"),
        )
    )


def routes_from_partials(partials: DataFrame) -> DataFrame:
    """Finish the yearly route KPIs from per-airline running sums."""
    g = partials.groupBy(*ROUTE_KEYS).agg(
        F.sum("flights").alias("number_of_flights"),
        F.sum("arr_sum").alias("_arr_sum"),
        F.sum("arr_n").alias("_arr_n"),
        F.sum("dist_sum").alias("_dist_sum"),
        F.sum("dist_n").alias("_dist_n"),
        F.sum("delayed").alias("total_delayed_flights"),
        F.sum("on_time").cast("long").alias("total_on_time_flights"),
        F.count("airline_code").alias("number_of_airlines_on_route"),
    )
    return g.select(
        *ROUTE_KEYS,
        "number_of_flights",
        r2(F.try_divide(F.col("_arr_sum"), F.col("_arr_n"))).alias("avg_arrival_delay"),
        r2(F.try_divide(F.col("_dist_sum"), F.col("_dist_n"))).alias("avg_distance_travelled"),
        "total_delayed_flights",
        "total_on_time_flights",
        "number_of_airlines_on_route",
        percentage("total_on_time_flights", "number_of_flights").alias("on_time_percentage_airline_percentage"),
    )


def _log_batch(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return write


@contextmanager
def _state_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Streams started in this block keep their state in ``most`` partitions at most."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), most or int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_running_aggregate(
    aggregated: DataFrame,
    log: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging changed keys per batch.

    Every batch visits all partitions of the state, and each sends the driver metrics about all
    of them. State that stays small is therefore kept in few: ``partitions`` at most, by default
    as many as a shuffle has. A stream that goes on from a checkpoint keeps the number it began with.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_batch(log))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with _state_partitions(aggregated.sparkSession, partitions):
        return writer.start()


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, log: str) -> tuple[DataFrame, int] | None:
    """The newest compacted state under ``log/_snapshots`` and the batch it covers, if any."""
    try:
        snapshots = spark.read.parquet(f"{log}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return snapshots.filter(F.col("upto") == upto).drop("upto"), int(upto)


def logged_rows(spark: SparkSession, log: str) -> DataFrame:
    """The values that keys had after each logged batch, with its ``batch_id``.

    When a compacted snapshot exists, only the batches after it are read
    (partition pruning on ``batch_id``); the hidden ``_snapshots`` folder is
    never picked up by a plain read of the log.
    """
    logged = spark.read.parquet(log)
    snapshot = _latest_snapshot(spark, log)
    if snapshot is not None:
        state, upto = snapshot
        logged = logged.filter(F.col("batch_id") > upto).unionByName(
            state.withColumn("batch_id", F.lit(upto).cast(logged.schema["batch_id"].dataType))
        )
    return logged


def latest_state(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest logged batch."""
    logged = logged_rows(spark, log)
    values = [c for c in logged.columns if c not in keys and c != "batch_id"]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def compact_state(spark: SparkSession, log: str, keys: list[str]) -> str:
    """Store the current state as a snapshot covering every batch logged so far; returns its folder.

    Later reads start from the snapshot. Batch folders are left in place (the
    stream that wrote them owns them); an operator may drop those the snapshot covers.
    """
    upto = spark.read.parquet(log).agg(F.max("batch_id")).first()[0]
    path = f"{log}/{SNAPSHOTS}/upto={int(upto)}"
    latest_state(spark, log, keys).write.mode("overwrite").parquet(path)
    return path


def start_route_kpis(flight_stream: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-airline route sums current as monthly files stream in."""
    partials = route_partials(kpi_input(flight_stream))
    return start_running_aggregate(partials, log, checkpoint, available_now, partitions=ROUTE_PARTITIONS)


def current_route_kpis(spark: SparkSession, log: str) -> DataFrame:
    """Yearly route KPIs as of the last processed batch."""
    return routes_from_partials(latest_state(spark, log, ROUTE_PARTIAL_KEYS))


def start_quality_counts(flight_stream: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep running counts of VALID and INVALID rows as files stream in."""
    counts = quality.quality_summary(flight_stream)
    return start_running_aggregate(counts, log, checkpoint, available_now, partitions=LABEL_PARTITIONS)


def current_quality_counts(spark: SparkSession, log: str) -> DataFrame:
    """Rows per quality label as of the last processed batch."""
    return latest_state(spark, log, ["is_data_clean"])
