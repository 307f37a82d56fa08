"""File readers: airport JSON, strict typed CSV, file listings."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from aerolake.sources.files import count_file_lines, list_files, scan_airports_json, scan_csv_strict
from aerolake.sources.sinks import materialize


def test_airport_json_array(spark, tmp_path):
    # Made-up airport records, one with missing fields.
    records = [
        {"city": "Ford", "code": "KFRD", "country": "US", "elevation": 640, "iata": "FRD", "icao": "KFRD",
         "lat": 41.5, "lon": -90.1, "name": "Ford Field", "state": "IL", "tz": "America/Chicago"},
        {"city": "Ñandú", "code": "XNAN", "country": "AR", "iata": "", "icao": "SANA", "name": "Ñandú Strip"},
    ]
    path = tmp_path / "airports.json"
    path.write_text(json.dumps(records, ensure_ascii=False, indent=2))
    df = scan_airports_json(spark, str(path))
    assert len(df.columns) == 11
    rows = sorted(df.collect(), key=lambda r: r.code)
    assert rows[0].elevation == 640 and rows[0].lat == 41.5
    assert rows[1].city == "Ñandú" and rows[1].elevation is None


def test_strict_csv_fails_on_bad_number(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
    good = tmp_path / "good.csv"
    good.write_text("a,b\n1,2.5\n,3\n")
    assert [tuple(r) for r in scan_csv_strict(spark, str(good), schema).collect()] == [(1, 2.5), (None, 3.0)]
    bad = tmp_path / "bad.csv"
    bad.write_text("a,b\n1,x\n")
    with pytest.raises(Exception):
        scan_csv_strict(spark, str(bad), schema).write.format("noop").mode("overwrite").save()


def test_list_files_reports_size_without_reading(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.csv").write_text("x\n1\n")
    (tmp_path / "d" / "b.txt").write_text("hello")
    got = {r.path.rsplit("/", 1)[-1]: r.size_bytes for r in list_files(spark, str(tmp_path / "d")).collect()}
    assert got == {"a.csv": 4, "b.txt": 5}
    only_csv = list_files(spark, str(tmp_path / "d"), "*.csv").count()
    assert only_csv == 1


def test_count_file_lines(spark, tmp_path):
    (tmp_path / "t" / "year=2021").mkdir(parents=True)
    (tmp_path / "t" / "year=2021" / "a b.csv").write_text("h\n1\n2\n3\n")
    (tmp_path / "t" / "notes.txt").write_text("x\n")
    got = {r.path.rsplit("/", 1)[-1]: r.data_rows for r in count_file_lines(spark, str(tmp_path / "t")).collect()}
    assert got == {"a b.csv": 3}


def test_materialize_view_and_table(spark):
    df = spark.range(3)
    assert materialize(df, "numbers_view").count() == 3
    assert materialize(df, "numbers_table", temp=False).count() == 3


def test_calendar_numbers_and_dates(spark):
    from aerolake.operators.calendar import date_dimension, generate_numbers

    assert [r.num for r in generate_numbers(spark, 3).collect()] == [1, 2, 3]
    cal = date_dimension(spark)
    assert cal.count() == 730
    row = cal.filter("full_date = DATE'2021-01-03'").first()
    assert (row.day_of_week_number, row.weekend_flag, row.year_month, row.month_name, row.season_weather) == (7, True, "2021-01", "Jan", "Winter")
