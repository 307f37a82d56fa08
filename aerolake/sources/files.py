"""Raw file readers: the monthly CSV tree, strict typed reads, airport JSON, file listings."""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schemas import AIRPORT_SCHEMA, BRONZE_COLUMNS, BRONZE_SCHEMA, CSV_FIELDS
from aerolake.sources.storage import cut_lineage

#: Fields that come from the folder names and not from the files.
FOLDER_FIELDS = ("year", "month")


def source_file_from_path(path: F.Column) -> F.Column:
    """The file's folder and name below its ``month=`` partition folder, or the name its ``source_file=`` folder gives."""
    named = F.regexp_extract(path, r"/source_file=([^/]+)/", 1)
    return F.when(named != "", F.url_decode(named)).otherwise(F.regexp_extract(path, r"/month=[^/]+/(.*)$", 1))


def header_fields(header: str) -> list[str]:
    """Field names of a header line; a field without a name is called after its place, as ``_c109``."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    return [name or f"_c{i}" for i, name in enumerate(names)]


def as_pattern(path: str) -> str:
    """``path`` for readers that take paths as patterns, in which some characters have a meaning."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def file_headers(spark: SparkSession, *paths: str) -> DataFrame:
    """``path, header``: the first line of every CSV file under ``paths``.

    The lines are read as text and not parsed; only those of a file's first part are compared.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    placed = lines.where("start = 0").withColumn("place", F.monotonically_increasing_id())
    return placed.groupBy("path").agg(F.min_by("value", "place").alias("header"))


def header_differences(spark: SparkSession, path: str) -> DataFrame:
    """``path, missing, unknown``: each file whose header lacks a known field or has another one.

    An empty file has no header and is not listed.
    """
    headers = cut_lineage(file_headers(spark, path))
    known = {c.lower() for c in BRONZE_COLUMNS}
    layouts = []
    for (header,) in headers.select("header").distinct().collect():
        fields = header_fields(header)
        unknown = [c for c in fields if c.lower() not in known]
        layouts.append((header, [c for c in CSV_FIELDS if c not in fields], unknown))
    found = spark.createDataFrame(layouts, "header string, missing array<string>, unknown array<string>")
    differing = headers.join(F.broadcast(found.where("size(missing) > 0 or size(unknown) > 0")), "header")
    return differing.select(F.url_decode("path").alias("path"), "missing", "unknown")


def scan_flights_csv(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """Read a ``year=/month=`` tree of monthly CSVs as text, each file's fields named by its own header.

    Files with the same header are read together, and the groups are put
    together by name, so a field keeps its name wherever it stands. A known
    field that a file lacks is null; fields beyond the known ones follow them.
    No type is inferred: every field stays text. ``year`` and ``month`` come
    from the folder names (as integers; they replace same-named CSV fields)
    and ``source_file`` names the file each row came from, unless the files
    have such a field, or lie in folders named by it. ``files`` limits the
    read to some files of the tree. Without files there are no rows.
    """
    layouts: dict[str, list[str]] = {}
    for row in file_headers(spark, *(files or [path])).collect():
        layouts.setdefault(row["header"], []).append(row["path"])
    groups = [_read_layout(spark, path, header_fields(header), layouts[header]) for header in sorted(layouts)]
    if not groups:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    return rows.select(*BRONZE_COLUMNS, *[f"`{c}`" for c in rows.columns if c not in BRONZE_COLUMNS])


def _read_layout(spark: SparkSession, root: str, fields: list[str], files: list[str]) -> DataFrame:
    """Rows of ``files``, which share one header. Fields are read by place, as names may differ in case only."""
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(fields))])
    reader = spark.read.schema(schema).options(header=True, escape='"', basePath=root)
    rows = reader.csv([as_pattern(unquote(f)) for f in files])
    folders = {c: F.col(c) for c in rows.columns if c not in schema.names}
    return rows.select(*bound_fields(fields, folders))


def bound_fields(fields: list[str], folders: dict[str, F.Column]) -> list[F.Column]:
    """Bronze columns, then other fields, of rows whose columns ``_0``, ``_1``, ... hold ``fields`` in this order."""
    path = F.url_decode(F.col("_metadata.file_path"))
    places = {"source_file": source_file_from_path(path)} | {name: F.col(f"_{i}") for i, name in enumerate(fields)} | folders
    for part in FOLDER_FIELDS:
        places[part] = places[part].cast("int") if part in folders else F.lit(None).cast("int")
    taken = {c.lower() for c in FOLDER_FIELDS}
    extra = [c for c in fields if c not in BRONZE_COLUMNS and c.lower() not in taken]
    return [places.get(c, F.lit(None).cast("string")).alias(c) for c in [*BRONZE_COLUMNS, *extra]]


def scan_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV read that fails on the first value that does not parse."""
    return (
        spark.read.option("header", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def scan_airports_json(spark: SparkSession, path: str) -> DataFrame:
    """The airport list: a multi-line JSON array read with its eleven-column schema."""
    return spark.read.schema(AIRPORT_SCHEMA).option("multiLine", True).json(path)


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path``: its path, size and modification time, contents not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


__all__ = [
    "CSV_FIELDS",
    "count_file_lines",
    "list_files",
    "scan_airports_json",
    "scan_csv_strict",
    "scan_flights_csv",
]


def count_file_lines(spark: SparkSession, path: str, glob: str = "*.csv", header_lines: int = 1) -> DataFrame:
    """Data lines per text file under ``path`` (lines less the header), counted map-side per file."""
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path)
    per_file = lines.groupBy(F.url_decode(F.col("_metadata.file_path")).alias("path")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per_file.select("path", (F.col("lines") - header_lines).alias("data_rows"))
