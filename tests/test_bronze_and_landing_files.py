"""Bronze from a CSV tree built here equals the rows it was written from; landing files are filed by name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolake.plans.files import land_files
from aerolake.plans.layers import build_bronze
from aerolake.schemas import BRONZE_COLUMNS, CSV_FIELDS
from aerolake.sources.sinks import open_folders
from aerolake.streaming import autoload


def test_bronze_round_trip(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet").select(*BRONZE_COLUMNS)
    for (year, month, name), pdf in raw.toPandas().groupby(["year", "month", "source_file"]):
        path = os.path.join(tmp_path, "landing", f"year={year}", f"month={month:02d}", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pdf[CSV_FIELDS].to_csv(path, index=False, na_rep="")
    bronze = build_bronze(spark, str(tmp_path / "landing"), str(tmp_path / "bronze"))
    assert bronze.columns == BRONZE_COLUMNS
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0


def test_land_files_by_name(spark, odd_root, tmp_path):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    landed, skipped = land_files(raw, str(tmp_path / "landed"))
    landed_rows = landed.agg(F.sum("rows")).first()[0]
    skipped_rows = skipped.agg(F.sum("rows")).first()[0] or 0
    assert landed_rows + skipped_rows == raw.count()
    assert skipped.filter(F.col("source_file").contains("(1)")).count() == skipped.count()
    back = spark.read.option("header", True).csv(str(tmp_path / "landed"))
    assert back.count() == landed_rows


@pytest.fixture
def unshuffled(spark, monkeypatch):
    """Fails a test that asks for its rows to be dealt out anew."""
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda *args: pytest.fail("whole rows were shuffled"))


def test_landed_files_are_written_where_they_are_read(spark, odd_root, tmp_path, unshuffled):
    raw = spark.read.parquet(f"{odd_root}/ontime_raw.parquet")
    landed, _ = land_files(raw, str(tmp_path / "landed"))
    assert spark.read.option("header", True).csv(str(tmp_path / "landed")).count() == landed.agg(F.sum("rows")).first()[0]


def _monthly_files(folder) -> str:
    for month in (1, 2):
        (folder / f"year=2021/month={month:02d}").mkdir(parents=True)
        (folder / f"year=2021/month={month:02d}/flights.csv").write_text("Origin,Dest\nJFK,LAX\nLAX,JFK\n")
    return str(folder)


def test_bronze_is_written_where_files_are_read(spark, tmp_path, unshuffled):
    bronze = build_bronze(spark, _monthly_files(tmp_path / "landing"), str(tmp_path / "bronze"))
    assert sorted((r.month, r.Origin) for r in bronze.collect()) == [(1, "JFK"), (1, "LAX"), (2, "JFK"), (2, "LAX")]


def test_loader_writes_where_files_are_read(spark, tmp_path, unshuffled):
    bronze = str(tmp_path / "bronze")
    autoload.run_until_done(autoload.start_raw_autoload(spark, _monthly_files(tmp_path / "landing"), bronze, str(tmp_path / "ck")))
    assert spark.read.parquet(bronze).groupBy("month").count().orderBy("month").collect() == [(1, 2), (2, 2)]


def test_open_folders_leaves_the_setting_as_it_was(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), open_folders(spark):
        assert spark.conf.get(name) != before
        raise ValueError
    assert spark.conf.get(name) == before
