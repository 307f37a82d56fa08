"""Streams over a small CSV tree built here: restarts add nothing and results equal the batch jobs."""

from __future__ import annotations

import os


from aerolake.operators import kpis, quality
from aerolake.operators.features import kpi_input
from aerolake.plans.layers import read_layer
from aerolake.schemas import BRONZE_COLUMNS, CSV_FIELDS
from aerolake.streaming import autoload, running


def _land(raw_rows, root, files):
    for (year, month, name), pdf in raw_rows.groupby(["year", "month", "source_file"]):
        if name not in files:
            continue
        path = os.path.join(root, f"year={year}", f"month={month:02d}", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pdf[CSV_FIELDS].to_csv(path, index=False, na_rep="")


def test_autoload_restart_and_running_aggregates(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    pdf = raw.toPandas()
    names = sorted(pdf["source_file"].unique())
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    _land(pdf, landing, set(names[::2]))
    autoload.run_until_done(autoload.start_raw_autoload(spark, landing, bronze, str(tmp_path / "ck")))

    def route_q():
        stream = autoload.raw_file_stream(spark, landing, 5)
        return running.start_route_kpis(stream, str(tmp_path / "rlog"), str(tmp_path / "rck"))

    autoload.run_until_done(route_q())
    running.compact_state(spark, str(tmp_path / "rlog"), running.ROUTE_PARTIAL_KEYS)
    _land(pdf, landing, set(names[1::2]))
    for _ in range(2):
        autoload.run_until_done(autoload.start_raw_autoload(spark, landing, bronze, str(tmp_path / "ck")))
        autoload.run_until_done(route_q())
    status = {r.source_file: (r.status, r.rows_in_bronze) for r in autoload.ingest_status_from_files(spark, landing, bronze).collect()}
    expected = {r.source_file: ("loaded", r["count"]) for r in raw.groupBy("source_file").count().collect()}
    assert status == expected
    loaded = read_layer(spark, bronze, BRONZE_COLUMNS)
    assert loaded.exceptAll(raw.select(*BRONZE_COLUMNS)).count() == 0
    assert raw.select(*BRONZE_COLUMNS).exceptAll(loaded).count() == 0
    streamed = running.current_route_kpis(spark, str(tmp_path / "rlog"))
    batch = kpis.route_performance(kpi_input(raw))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_quality_counts_stream(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    landing = str(tmp_path / "landing")
    _land(raw.toPandas(), landing, set(raw.select("source_file").distinct().toPandas()["source_file"]))
    for _ in range(2):
        autoload.run_until_done(
            running.start_quality_counts(autoload.raw_file_stream(spark, landing, 7), str(tmp_path / "log"), str(tmp_path / "ck"))
        )
        running.compact_state(spark, str(tmp_path / "log"), ["is_data_clean"])
    got = {r.is_data_clean: r.rows for r in running.current_quality_counts(spark, str(tmp_path / "log")).collect()}
    want = {r.is_data_clean: r.rows for r in quality.quality_summary(raw).collect()}
    assert got == want
    assert sum(got.values()) == raw.count()


def test_many_small_files_make_one_batch(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    names = set(raw.select("source_file").distinct().toPandas()["source_file"])
    _land(raw.toPandas(), landing, names)
    stream = autoload.raw_file_stream(spark, landing, max_bytes_per_trigger=1 << 30)
    autoload.run_until_done(running.start_quality_counts(stream, log, str(tmp_path / "ck")))
    assert len(names) > 8 and spark.read.parquet(log).select("batch_id").distinct().count() == 1
    assert sum(r.rows for r in running.current_quality_counts(spark, log).collect()) == raw.count()


def _state_folders(checkpoint) -> int:
    return len([name for name in os.listdir(checkpoint / "state" / "0") if name.isdigit()])


def test_small_state_is_kept_in_few_partitions(spark, tmp_path):
    """Flights made up for the test: two valid ones a month, and one without its key fields."""

    def land(month: int) -> None:
        folder = tmp_path / f"landing/year=2021/month={month}"
        folder.mkdir(parents=True)
        row = f"2021-0{month}-01,AA,1,JFK,LAX,0.0\n"
        header = "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,DepDelay\n"
        (folder / "flights.csv").write_text(header + row + row + ",,,,,\n")

    def run(start, name: str) -> dict:
        stream = autoload.raw_file_stream(spark, str(tmp_path / "landing"))
        autoload.run_until_done(start(stream, str(tmp_path / f"{name}_log"), str(tmp_path / name)))
        return {r.is_data_clean: r.rows for r in running.current_quality_counts(spark, str(tmp_path / f"{name}_log")).collect()}

    def start_with_many(stream, log, checkpoint):
        return running.start_running_aggregate(quality.quality_summary(stream), log, checkpoint)

    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    land(1)
    assert run(running.start_quality_counts, "few") == run(start_with_many, "many") == {"VALID": 2, "INVALID": 1}
    land(2)
    # The second one goes on from a checkpoint that began with more partitions.
    assert run(running.start_quality_counts, "few") == run(running.start_quality_counts, "many") == {"VALID": 4, "INVALID": 2}
    assert (_state_folders(tmp_path / "few"), _state_folders(tmp_path / "many")) == (running.LABEL_PARTITIONS, shuffled)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == shuffled > running.LABEL_PARTITIONS


def test_gold_loader_rebuilds_after_rewrite(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    gold = str(tmp_path / "gold")
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.mode("overwrite").parquet(gold)
    loader = autoload.GenerationalLoader(spark, gold, str(tmp_path / "wh"), schema)
    assert loader.sync().count() == 2
    assert loader.sync().count() == 2 and loader.generation == 0
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema).write.mode("overwrite").parquet(gold)
    assert loader.sync().count() == 3 and loader.generation == 1
    assert loader.sync().count() == 3 and loader.generation == 1
    # A new loader for each run goes on where the last one stopped.
    for rows in (1, 2, 3):
        spark.createDataFrame([(i, "x") for i in range(rows)], schema).write.mode("overwrite").parquet(gold)
        for _ in range(2):
            fresh = autoload.GenerationalLoader(spark, gold, str(tmp_path / "wh"), schema)
            assert fresh.sync().count() == rows and fresh.generation == 1 + rows


def test_continuous_loader_takes_files_landing_while_it_runs(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    pdf = raw.toPandas()
    names = sorted(pdf["source_file"].unique())
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    _land(pdf, landing, set(names[:3]))
    query = autoload.start_raw_autoload(
        spark, landing, bronze, str(tmp_path / "ck"), available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        _land(pdf, landing, set(names[3:6]))
        query.processAllAvailable()
    finally:
        query.stop()
    loaded = read_layer(spark, bronze, BRONZE_COLUMNS)
    expected = raw.filter(raw["source_file"].isin(names[:6])).select(*BRONZE_COLUMNS)
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
