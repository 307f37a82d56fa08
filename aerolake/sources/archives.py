"""Monthly archives: the first CSV member of each ZIP read as flight rows.

Archives are read with the ``binaryFile`` source, so each archive is one task
(ZIP does not split) and archives spread over executors. Inside a task the
member is decompressed as a stream and handed back to Spark in bounded batches
of lines, then parsed by Spark's CSV parser (``from_csv``) on the JVM side.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import CSV_FIELDS

LINES_PER_BATCH = 50_000


def scan_zipped_csv(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Flight rows of the first CSV member of every archive under ``path``.

    ``source_file`` is the archive's path below ``path`` with ``.zip`` replaced
    by ``.csv``, the name the extracted file is given. Fields stay text and are
    bound by the header, which has to be the same in all archives; known fields
    come first, others after them. Without archives the known fields are empty.
    """
    batch_lines = LINES_PER_BATCH

    def first_header(batches):
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for name in archive.namelist():
                        if name.lower().endswith(".csv"):
                            with archive.open(name) as raw:
                                yield pd.DataFrame({"header": [raw.readline().decode("utf-8-sig").rstrip("\r\n")]})
                            break

    def first_csv_lines(batches):
        # Defined here so it travels to the Python workers with the query.
        for pdf in batches:
            for archive_path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    members = [n for n in archive.namelist() if n.lower().endswith(".csv")]
                    if not members:
                        continue
                    with archive.open(members[0]) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        found = next(text, "").lstrip("\ufeff").rstrip("\r\n")
                        if found != header:
                            raise ValueError(f"{archive_path} has another header than the other archives")
                        chunk = []
                        for line in text:
                            chunk.append(line.rstrip("\r\n"))
                            if len(chunk) >= batch_lines:
                                yield pd.DataFrame({"archive": archive_path, "line": chunk})
                                chunk = []
                        if chunk:
                            yield pd.DataFrame({"archive": archive_path, "line": chunk})

    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(path)
    )
    first = archives.select("content").mapInPandas(first_header, "header string").first()
    header = first["header"] if first else ",".join(CSV_FIELDS)
    fields = [name or f"_c{i}" for i, name in enumerate(next(csv.reader([header])))]
    lines = archives.select("path", "content").mapInPandas(first_csv_lines, "archive string, line string")
    # Fields are named by place: names that differ in case only, as Year and year, would clash.
    schema = ", ".join(f"_{i} string" for i in range(len(fields)))
    full = F.url_decode(F.col("archive"))
    below_root = F.regexp_extract(full, re.escape(path.removeprefix("file:").rstrip("/")) + "/(.*)$", 1)
    relative = F.when(below_root != "", below_root).otherwise(full)
    parsed = lines.select(
        F.regexp_replace(relative, r"\.zip$", ".csv").alias("source_file"),
        F.from_csv(F.col("line"), schema, {"escape": '"'}).alias("r"),
    )
    places = {name: F.col(f"r._{i}") for i, name in enumerate(fields)}
    names = [*CSV_FIELDS, *[c for c in fields if c not in CSV_FIELDS]]
    return parsed.select(*[places.get(c, F.lit(None).cast("string")).alias(c) for c in names], "source_file")
