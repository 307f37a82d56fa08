"""Duplicate numbering and dedup laws; monthly file names, listings and strict validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.operators import duplicates, landing
from aerolake.operators.strict import StrictParseError, offending_values, read_year_strict
from aerolake.schemas import FLIGHT_KEY


def test_row_numbers_run_without_gaps_per_key(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    marked = duplicates.mark_duplicates(raw)
    assert marked.count() == raw.count()
    per_key = marked.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("row_num").alias("mx"), F.count_distinct("row_num").alias("d"),
        F.count_if(F.col("row_num") == 1).alias("ones"),
    )
    assert per_key.filter("n != mx OR n != d OR ones != 1").count() == 0
    bag = marked.groupBy(*FLIGHT_KEY, "source_file").count().exceptAll(raw.groupBy(*FLIGHT_KEY, "source_file").count())
    assert bag.count() == 0


def test_row_numbers_follow_file_order_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "NUMBERING_CHUNK", 2)
    rows = [("d", "AA", "1", "X", "Y", f) for f in ["b.csv", "a.csv", "a.csv", "b.csv", "a.csv"]]
    df = spark.createDataFrame(rows, "FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline string, Origin string, Dest string, source_file string")
    got = sorted((r.source_file, r.row_num) for r in duplicates.mark_duplicates(df).collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 4), ("b.csv", 5)]


def test_dedup_keeps_one_input_row_per_key(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    kept = duplicates.deduplicate(raw)
    assert kept.count() == raw.select(*FLIGHT_KEY).distinct().count()
    assert kept.exceptAll(raw).count() == 0
    assert kept.columns == raw.columns


@pytest.mark.parametrize("bits", [64, 1 << 24])
def test_only_keys_that_may_repeat_are_compared(spark, odd_root, monkeypatch, bits):
    monkeypatch.setattr(duplicates, "KEY_BITS", bits)
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    repeated, single = duplicates.split_repeated(raw, FLIGHT_KEY)
    copies = raw.groupBy(*FLIGHT_KEY).count()
    assert single.groupBy(*FLIGHT_KEY).count().exceptAll(copies.where("count = 1")).count() == 0
    assert repeated.count() + single.count() == raw.count()
    assert duplicates.deduplicate(raw).count() == copies.count()
    report = duplicates.duplicate_keys(raw).drop("files")
    assert sorted(map(str, report.collect())) == sorted(str(r).replace("count=", "copies=") for r in copies.where("count > 1").collect())
    if bits > 64:
        assert repeated.count() == copies.where("count > 1").agg(F.sum("count")).first()[0]


def test_monthly_file_names(spark):
    names = [
        "drop/feed-000/x_1987_present_2022_1.csv",
        "drop/feed-000/x_1987_present_2021_13.csv",
        "drop/feed-000/x_1987_present_2022_5 (1).csv",
        "drop/feed-000/notes.csv",
        "drop/feed-000/x_1987_present_2022_1.zip",
    ]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = [(r.year_folder, r.month_folder) for r in landing.monthly_folders(df).collect()]
    assert got == [("2022", "01"), ("2021", "13")]


def test_row_count_threshold_is_strict(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)] * 4, "source_file string")
    got = {r.source_file: r.passes for r in landing.file_row_counts(df, min_rows=3).collect()}
    assert got == {"a": False, "b": True}


def test_pending_files_skip_loaded_and_rewritten(spark, odd_root):
    listing = spark.read.parquet(f"{odd_root}/landing_listing.parquet")
    history = spark.read.parquet(f"{odd_root}/load_history.parquet")
    pending = {r.path for r in landing.pending_files(listing, history).collect()}
    loaded = {r.path for r in history.filter("target = 'bronze'").collect()}
    assert not pending & loaded
    assert all("1987_present_" in p and p.endswith(".csv") and "(1)" not in p for p in pending)


def test_strict_read_lists_every_bad_value_and_fails(spark):
    # Made-up raw rows with deliberately unparsable values.
    cols = "year int, source_file string, FlightDate string, CRSDepTime string, Distance string"
    df = spark.createDataFrame(
        [(2021, "f1", "2021-01-05", "0905", "100.00"), (2021, "f1", "1/5/2021 12:00:00 AM", "9x", " 12")], cols
    )
    for c in ["DepTime", "CRSArrTime", "ArrTime", "DepDel15", "DepartureDelayGroups", "ArrivalDelayGroups", "Cancelled",
              "Diverted", "Flights", "DistanceGroup", "DepDelay", "DepDelayMinutes", "ArrDelayMinutes", "CRSElapsedTime",
              "ActualElapsedTime", "AirTime", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
              "Reporting_Airline", "IATA_CODE_Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin",
              "OriginCityName", "OriginState", "Dest", "DestCityName", "DestState", "CancellationCode", "month"]:
        df = df.withColumn(c, F.lit(None).cast("int" if c == "month" else "string"))
    got = sorted((r.column_name, r.value) for r in offending_values(df).collect())
    assert got == [("CRSDepTime", "9x"), ("Distance", " 12"), ("FlightDate", "1/5/2021 12:00:00 AM")]
    with pytest.raises(StrictParseError):
        read_year_strict(df, 2021)
    assert read_year_strict(df.limit(1), 2021).count() == 1
