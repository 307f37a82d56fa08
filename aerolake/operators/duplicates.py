"""Repeated flights: numbering copies of a flight key, keeping one row per key, reporting keys.

The flight key is five raw text fields compared exactly; NULL parts group
together. None of these operators sends all rows of one key to one task: each
starts with an aggregation that Spark combines map-side, so a key held by a
third of all rows still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.features import typed_columns
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.storage import cut_lineage

# Row numbers are generated in chunks of this size, spread over tasks.
NUMBERING_CHUNK = 100_000

#: Bits that tell repeated keys from others, kept as 64 bits a row: 262,144 rows at most.
KEY_BITS = 1 << 24


def mark_duplicates(df: DataFrame, keys: list[str] | None = None, order: str = "source_file") -> DataFrame:
    """One row per input row: the key fields, ``order`` and ``row_num`` (1, 2, ... per key).

    Rows of one key are numbered in ``order`` ascending; rows sharing the key
    and the ``order`` value are interchangeable, so only their count matters.
    The rows are first counted per (key, order value) with a map-side
    aggregation; a window over those few counts gives each group its offset,
    and the numbers are generated back from the counts in bounded chunks, so
    no task ever holds all copies of a hot key.
    """
    keys = keys or FLIGHT_KEY
    counts = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    chunks = offsets.withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(NUMBERING_CHUNK).cast("long")))
    ).repartition(*keys, order, "_start")
    numbered = chunks.withColumn(
        "_row_num",
        F.explode(
            F.sequence(
                F.col("_offset") + F.col("_start") + 1,
                F.col("_offset") + F.least(F.col("_start") + NUMBERING_CHUNK, F.col("_n")),
            )
        ),
    )
    return numbered.select(*keys, order, F.col("_row_num").cast("int").alias("row_num"))


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur again, and those whose key surely occurs once.

    Most flights are reported once, and their rows need not move to show it: only hashes of
    keys are counted, and those found twice or more make a bitmap that every task looks up.
    Two keys may share a bit, so a few single ones are among the first rows; no repeated
    key is among the others.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    hashes = df.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    at = F.pmod("_hash", F.lit(KEY_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    cells = hashes.select(F.shiftright(at, 6).alias("_cell"), bit.alias("_bit")).groupBy("_cell").agg(F.bit_or("_bit").alias("_bits"))
    rows = df.join(F.broadcast(cut_lineage(cells)), F.shiftright(place, 6) == F.col("_cell"), "left")
    repeated = F.coalesce(F.call_function("shiftright", F.col("_bits"), (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return rows.where(repeated).select(df.columns), rows.where(~repeated).select(df.columns)


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One whole input row per distinct key.

    The kept row is the first of the key's rows ordered by a hash of its other
    columns, then by those columns, so the choice is deterministic and survives
    task retries. Only rows whose key may repeat are compared. Spark plans this
    top-1 per key with a group limit on both sides of the shuffle: each task
    keeps one row per key before sending it, so a key held by a third of all
    rows still moves one row per task.
    """
    keys = keys or FLIGHT_KEY
    repeated, single = split_repeated(df, keys)
    others = [c for c in df.columns if c not in keys]
    order = Window.partitionBy(*keys).orderBy(F.xxhash64(*[F.col(c) for c in others]), *others)
    return repeated.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn").union(single)


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys held by two or more rows, with the number of copies and of distinct files."""
    keys = keys or FLIGHT_KEY
    repeated, _ = split_repeated(df, keys)
    return (
        repeated.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def latest_report(df: DataFrame, newest_first: list[str], keys: list[str] | None = None) -> DataFrame:
    """One row per flight key: the one with the greatest values in ``newest_first``, in that order, nulls last.

    With the file name first, the last file that reports a flight wins over earlier
    reports and repeated lines. As above, tasks send one row per key.
    """
    order = Window.partitionBy(*(keys or FLIGHT_KEY)).orderBy(*[F.col(c).desc_nulls_last() for c in newest_first])
    return df.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")


def latest_outcomes(raw: DataFrame) -> DataFrame:
    """One row per flight with its last reported outcome, even where files write its key differently.

    Reports belong together by date, in either of its two forms, by the numbers of airline and
    airports, and by flight number without surrounding spaces. They are first summed per folder
    month, so what is compared per flight is a row a month. Rows without one of the five are left out.
    """
    typed = typed_columns()
    american = F.regexp_extract("FlightDate", r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( .*)?$", 1)
    flight = ["flight_date", "DOT_ID_Reporting_Airline", "flight_number", "OriginAirportID", "DestAirportID"]
    cancelled = F.coalesce(typed["Cancelled"] == 1, F.lit(False))
    reports = raw.select(
        F.coalesce(typed["FlightDate"], F.try_to_date(american, "M/d/yyyy")).alias("flight_date"),
        F.trim("Flight_Number_Reporting_Airline").alias("flight_number"),
        *flight[1:2], *flight[3:], "year", "month",
        F.struct(*FLIGHT_KEY).alias("written"),
        cancelled.alias("is_cancelled"),
        F.when(~cancelled, typed["ArrDelayMinutes"]).alias("arr_delay_minutes"),
    ).dropna(subset=flight)
    monthly = reports.groupBy(*flight, "year", "month").agg(
        F.count(F.lit(1)).alias("reports"), F.collect_set("written").alias("written"),
        F.bool_and("is_cancelled").alias("is_cancelled"), F.min("arr_delay_minutes").alias("arr_delay_minutes"),
    )
    last = F.max(F.struct("year", "month", "is_cancelled", "arr_delay_minutes")).alias("last")
    written = F.size(F.array_distinct(F.flatten(F.collect_list("written")))).cast("long").alias("written_keys")
    return monthly.groupBy(*flight).agg(F.sum("reports").alias("reports"), written, last).select(
        *flight, "reports", "written_keys", F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"),
        "last.is_cancelled", "last.arr_delay_minutes",
    )
