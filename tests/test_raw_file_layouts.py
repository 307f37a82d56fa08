"""Raw files with other fields than the known ones give the same rows through the batch, stream and archive readers."""

from __future__ import annotations

import os
import zipfile

import pytest

from aerolake.plans.files import land_files
from aerolake.schemas import CSV_FIELDS, MONTHLY_AIRLINE_SCHEMA
from aerolake.sources.archives import scan_zipped_csv
from aerolake.sources.files import header_differences, scan_flights_csv
from aerolake.sources.sinks import load_by_name
from aerolake.streaming import autoload

# A made-up line with a leading space, a quoted comma and quotes in a text.
VALUES = {"Origin": "AAA", "Flight_Number_Reporting_Airline": " 12", "OriginCityName": 'A "B", C', "Extra": "more", "FlightDate": "2021-03-01"}


def test_three_readers_agree(spark, tmp_path):
    fields = ["Year", "Month", "Extra", *reversed(CSV_FIELDS)]
    values = VALUES | {"Year": "2021", "Month": "3"}
    quoted = ['"' + values[f].replace('"', '""') + '"' if f in values else "" for f in fields]
    text = ",".join(fields) + "\n" + ",".join(quoted) + "\n"
    folder = tmp_path / "tree" / "year=2021" / "month=03"
    os.makedirs(folder)
    (folder / "f_2021_3.csv").write_text(text)
    os.makedirs(tmp_path / "zips")
    with zipfile.ZipFile(tmp_path / "zips" / "f_2021_3.zip", "w") as archive:
        archive.writestr("f_2021_3.csv", text)
    stream = autoload.raw_file_stream(spark, str(tmp_path / "tree"))
    query = stream.writeStream.format("memory").queryName("layout_rows").trigger(availableNow=True).start()
    autoload.run_until_done(query)
    batch = scan_flights_csv(spark, str(tmp_path / "tree"))
    for rows in (batch, spark.table("layout_rows"), scan_zipped_csv(spark, str(tmp_path / "zips"))):
        (row,) = rows.select(*VALUES).collect()
        assert row.asDict() == VALUES
    first = batch.first()
    assert (first["year"], first["month"], first["source_file"]) == (2021, 3, "f_2021_3.csv")


def test_landed_rows_keep_their_text(spark, tmp_path):
    row = VALUES | {"source_file": "drop/On_Time_1987_present_2021_3.csv", "year": 2021, "month": 3}
    rows = spark.createDataFrame([tuple(row.get(c) for c in [*CSV_FIELDS, "Extra", "source_file", "year", "month"])],
                                 ", ".join(f"`{c}` string" for c in [*CSV_FIELDS, "Extra", "source_file"]) + ", year int, month int")
    landed, skipped = land_files(rows, str(tmp_path / "landed"))
    assert landed.count() == 1 and skipped.count() == 0
    (back,) = scan_flights_csv(spark, str(tmp_path / "landed")).select(*VALUES, "source_file").collect()
    assert back.asDict() == VALUES | {"source_file": row["source_file"]}


def test_second_load_adds_nothing(spark, tmp_path):
    source, target = str(tmp_path / "gold"), str(tmp_path / "table")
    spark.range(3).selectExpr("cast(id as string) as airline_code").write.parquet(source)
    for _ in range(2):
        assert load_by_name(spark, source, target, MONTHLY_AIRLINE_SCHEMA).count() == 3
    spark.range(2).selectExpr("cast(id as string) as airline_code").write.mode("append").parquet(source)
    assert load_by_name(spark, source, target, MONTHLY_AIRLINE_SCHEMA).count() == 5


def _month(root, month: int, fields: list[str], **values: str) -> None:
    folder = root / "year=2021" / f"month={month:02d}"
    os.makedirs(folder, exist_ok=True)
    (folder / f"f {month}.csv").write_text(",".join(fields) + "\n" + ",".join(values.get(f, "") for f in fields) + "\n")


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    tree, bronze, checkpoint = tmp_path / "tree", str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    _month(tree, 1, CSV_FIELDS, Origin="AAA", Dest="BBB", Div1TailNum="N1")
    _month(tree, 2, [*CSV_FIELDS[::-1], "Remark"], Origin="AAA", Dest="BBB", Div1TailNum="N2", Remark="x")
    expected = {(1, "AAA", "BBB", "N1"), (2, "AAA", "BBB", "N2")}

    def rows(table):
        return set(map(tuple, table.select("month", "Origin", "Dest", "Div1TailNum").collect()))

    autoload.run_until_done(autoload.start_raw_autoload(spark, str(tree), bronze, checkpoint))
    assert rows(spark.read.parquet(bronze)) == rows(scan_flights_csv(spark, str(tree))) == expected

    # A file with yet another header arrives after the loader has begun.
    _month(tree, 3, [c for c in CSV_FIELDS[5:] + CSV_FIELDS[:5] if c != "Div1TailNum"], Origin="CCC", Dest="DDD")
    expected |= {(3, "CCC", "DDD", None)}
    for _ in range(2):
        autoload.run_until_done(autoload.start_raw_autoload(spark, str(tree), bronze, checkpoint))
    assert rows(spark.read.parquet(bronze)) == rows(scan_flights_csv(spark, str(tree))) == expected
    assert spark.read.parquet(bronze).count() == 3

    found = {row["path"].rpartition("/")[2]: (row["missing"], row["unknown"]) for row in header_differences(spark, str(tree)).collect()}
    assert found == {"f 2.csv": ([], ["Remark"]), "f 3.csv": (["Div1TailNum"], [])}


def test_direct_stream_stops_at_another_header(spark, tmp_path):
    _month(tmp_path / "tree", 1, CSV_FIELDS, Origin="AAA")
    stream = autoload.raw_file_stream(spark, str(tmp_path / "tree")).select("Origin", "Dest")
    _month(tmp_path / "tree", 2, CSV_FIELDS[::-1], Origin="AAA", Dest="BBB")
    query = stream.writeStream.format("memory").queryName("other_header").trigger(availableNow=True).start()
    with pytest.raises(Exception, match="f%202.csv"):
        autoload.run_until_done(query)


def test_a_stream_opens_one_file_for_its_header(spark, tmp_path):
    _month(tmp_path / "tree", 1, CSV_FIELDS, Origin="AAA")
    later = tmp_path / "tree" / "year=2021" / "month=02"
    later.mkdir(parents=True)
    (later / "f.csv.gz").write_bytes(b"made up for this test: not a packed file")
    assert "Origin" in autoload.raw_file_stream(spark, str(tmp_path / "tree")).columns


def test_a_stream_passes_over_empty_files_for_its_header(spark, tmp_path):
    (tmp_path / "tree" / "year=2020" / "month=01").mkdir(parents=True)
    (tmp_path / "tree" / "year=2020" / "month=01" / "f.csv").write_text("")
    _month(tmp_path / "tree", 1, ["Extra", *CSV_FIELDS], Origin="AAA")
    assert "Extra" in autoload.raw_file_stream(spark, str(tmp_path / "tree")).columns
