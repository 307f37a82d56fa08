"""Layer builds: Silver keeps every row in 72 columns, Gold tables match their jobs, loads bind by name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerolake.operators import kpis
from aerolake.operators.airports import one_per_iata
from aerolake.operators.features import kpi_input
from aerolake.plans import layers, refresh
from aerolake.schemas import BRONZE_COLUMNS, MONTHLY_AIRLINE_SCHEMA, SILVER_COLUMNS
from aerolake.sources.sinks import bind_by_name, load_by_name


def test_silver_keeps_rows_and_order(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    airports = spark.read.parquet(f"{odd_root}/airport_records.parquet")
    counts = layers.build_silver(
        spark, raw, airports, str(tmp_path / "silver"), str(tmp_path / "airports"), str(tmp_path / "dups")
    )
    assert counts.agg(F.sum("silver_rows")).first()[0] == raw.count()
    stored = layers.read_layer(spark, str(tmp_path / "silver"), SILVER_COLUMNS)
    assert len(stored.columns) == 72
    assert spark.read.parquet(str(tmp_path / "airports")).count() == airports.count()


def test_gold_build_counts_match_jobs(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    airports = one_per_iata(spark.read.parquet(f"{odd_root}/airport_records.parquet"))
    flights = kpi_input(raw)
    counts = {r.table_name: r.rows for r in layers.build_gold(spark, flights, airports, str(tmp_path)).collect()}
    assert counts["gold_route_kpi"] == kpis.route_performance(flights).count()
    assert counts["gold_airline"] == kpis.monthly_airline(flights).count()
    routes = spark.read.parquet(str(tmp_path / "gold_route_kpi"))
    assert routes.agg(F.sum("number_of_flights")).first()[0] == raw.count()


def test_load_by_name_binds_case_insensitively(spark, tmp_path):
    src = spark.createDataFrame([(3.0, "AA", 1, "aa", 2021, "x")], "TOTAL_distance_travelled double, Airline_Code string, flight_month long, Reporting_Airline string, flight_year long, extra string")
    src.write.parquet(str(tmp_path / "src"))
    spark.createDataFrame([], MONTHLY_AIRLINE_SCHEMA).write.parquet(str(tmp_path / "t"))
    out = load_by_name(spark, str(tmp_path / "src"), str(tmp_path / "t"), MONTHLY_AIRLINE_SCHEMA, str(tmp_path / "log"))
    assert [tuple(r) for r in out.collect()] == [(2021, 1, "AA", "aa", None, 3.0)]
    assert spark.read.parquet(str(tmp_path / "log")).count() == 1


def test_incremental_refresh_equals_full_rebuild(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet").select(*BRONZE_COLUMNS)
    airports = spark.read.parquet(f"{odd_root}/airport_records.parquet")
    history = spark.read.parquet(f"{odd_root}/load_history.parquet")
    p = {k: str(tmp_path / k) for k in ("history", "bronze", "silver", "gold")}
    history.write.parquet(p["history"])
    loaded = history.filter("target = 'bronze'").select(F.col("path").alias("source_file"))
    prior = raw.join(loaded, "source_file", "left_semi")
    prior.write.partitionBy("year", "month").parquet(p["bronze"])
    from aerolake.operators import silver

    silver.silver_rows(prior, one_per_iata(airports)).write.partitionBy("year", "month").parquet(p["silver"])
    refresh.write_gold_airline_months(layers.gold_input(spark.read.parquet(p["silver"])), p["gold"])
    expected = bind_by_name(kpis.monthly_airline(kpi_input(raw)), MONTHLY_AIRLINE_SCHEMA)
    before = _gold_files(p["gold"])
    fresh = refresh.new_rows(raw, history)
    touched = {
        (r.flight_year, r.flight_month) for r in refresh.touched_months(fresh).collect()
    }
    for _ in range(2):
        got = refresh.refresh_gold_airline(spark, raw, airports, p["history"], p["bronze"], p["silver"], p["gold"])
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(p["bronze"]).count() == raw.count()
    after = _gold_files(p["gold"])
    assert any(m not in touched for m in before) and any(m in touched for m in before)
    for month, files in before.items():
        if month not in touched:
            assert after.get(month) == files, month


def _gold_files(root):
    """Data files (name and modification time) per Gold month partition."""
    out = {}
    for dirpath, _, names in os.walk(root):
        parts = dict(p.split("=", 1) for p in dirpath.split(os.sep) if "=" in p)
        if "flight_month" not in parts:
            continue
        key = tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else int(v) for v in (parts["flight_year"], parts["flight_month"]))
        out[key] = sorted((n, os.path.getmtime(os.path.join(dirpath, n))) for n in names if n.endswith(".parquet"))
    return out


def test_refresh_rerun_after_partial_failure_adds_no_rows(spark, odd_root, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet").select(*BRONZE_COLUMNS)
    airports = spark.read.parquet(f"{odd_root}/airport_records.parquet")
    history = spark.read.parquet(f"{odd_root}/load_history.parquet")
    p = {k: str(tmp_path / k) for k in ("history", "bronze", "silver", "gold")}
    history.write.parquet(p["history"])
    loaded = history.filter("target = 'bronze'").select(F.col("path").alias("source_file"))
    prior = raw.join(loaded, "source_file", "left_semi")
    prior.write.partitionBy("year", "month").parquet(p["bronze"])
    from aerolake.operators import silver

    silver.silver_rows(prior, one_per_iata(airports)).write.partitionBy("year", "month").parquet(p["silver"])
    refresh.write_gold_airline_months(layers.gold_input(spark.read.parquet(p["silver"])), p["gold"])

    def fail(*args, **kwargs):
        raise RuntimeError("made-up failure after the appends")

    # One more file arrives between the failure and the rerun.
    late = refresh.new_rows(raw, history).agg(F.max("source_file")).first()[0]
    monkeypatch.setattr(refresh, "write_gold_airline_months", fail)
    try:
        refresh.refresh_gold_airline(spark, raw.where(F.col("source_file") != late), airports, p["history"], p["bronze"], p["silver"], p["gold"])
    except RuntimeError:
        pass
    monkeypatch.undo()
    got = refresh.refresh_gold_airline(spark, raw, airports, p["history"], p["bronze"], p["silver"], p["gold"])
    assert spark.read.parquet(p["bronze"]).count() == raw.count()
    assert spark.read.parquet(p["silver"]).count() == raw.count()
    expected = bind_by_name(kpis.monthly_airline(kpi_input(raw)), MONTHLY_AIRLINE_SCHEMA)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
