"""Continuous file ingestion: new monthly CSVs into Bronze, new Gold files into warehouse tables.

Each loader is a file-source stream with its own checkpoint folder. The
checkpoint records which files were taken, so a stopped and restarted loader
resumes where it stopped and never loads a file twice; a micro-batch that is
repeated after a crash replaces what it stored before. ``availableNow`` runs take
everything present and then stop, which is how a backfill is done.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CSV_FIELDS
from aerolake.sources.files import (
    FOLDER_FIELDS,
    as_pattern,
    bound_fields,
    file_headers,
    header_fields,
    list_files,
    scan_flights_csv,
    source_file_from_path,
)
from aerolake.sources.sinks import bind_by_name, write_partitions_dynamic


def raw_file_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Monthly CSVs under a ``year=/month=`` landing tree as a stream of Bronze rows.

    A stream reads all files with one list of fields: that of the files present at
    the start, or the known fields while there is none. A file with another header
    stops the stream with an error that names it; :func:`start_raw_autoload` takes
    such files as well, and :func:`bronze_stream` streams what it stored. Folder year
    and month come from the path, which leaves same-named fields in the files alone.

    A batch may be limited by files or by bytes. Every batch visits the whole state of an
    aggregation, so months that arrive in many small parts are better limited by bytes.
    """
    first = first_header(spark, landing)
    names = next(csv.reader([first])) if first is not None else CSV_FIELDS
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    reader = spark.readStream.schema(schema).options(
        header=True, escape='"', enforceSchema=False, recursiveFileLookup=True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.csv(landing).toDF(*[f"_{i}" for i in range(len(names))])
    path = F.url_decode(F.col("_metadata.file_path"))
    folders = {part: F.regexp_extract(path, f"/{part}=([0-9]+)/", 1) for part in FOLDER_FIELDS}
    return stream.select(*bound_fields(header_fields(first) if first is not None else CSV_FIELDS, folders))


def first_header(spark: SparkSession, folder: str) -> str | None:
    """The header of the first file under ``folder`` that has one; None if there is none or no such folder.

    Packed files can only be read from end to end, so just the first is opened, and the others if it is empty.
    """
    try:
        path = list_files(spark, folder).agg(F.min("path")).first()[0]
    except AnalysisException:
        return None
    if path is None:
        return None
    found = file_headers(spark, as_pattern(path)).first() or file_headers(spark, folder).orderBy("path").first()
    return found["header"] if found else None


def bronze_stream(spark: SparkSession, bronze: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What the loader appends to Bronze, as a stream of Bronze rows."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze).select(*BRONZE_COLUMNS)


def start_raw_autoload(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append newly arrived monthly files to Bronze, partitioned by folder year and month.

    The stream itself only lists files. Each batch of new files is read with every
    file's fields bound by its own header, and stored under the batch's number below
    its months, so a batch repeated after a crash replaces its rows instead of adding
    them. With ``available_now`` the run takes every file not yet loaded and stops by
    itself (a backfill); otherwise it keeps polling every ``processing_time``.
    """

    def load(batch: DataFrame, number: int) -> None:
        files = [row["path"] for row in batch.select("path").collect()]
        if files:
            rows = scan_flights_csv(spark, landing, files).withColumn("load", F.lit(number))
            write_partitions_dynamic(rows, bronze, ["year", "month", "load"], rebalance=False)

    listed = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger)
        .load(landing)
        .select("path")
    )
    writer = listed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish, surfacing its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def start_table_autoload(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append Parquet files landing under ``source`` to the table at ``target``, bound by name."""
    stream = spark.readStream.schema(schema).parquet(source)
    writer = (
        bind_by_name(stream, schema)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


class GenerationalLoader:
    """Feeds one warehouse table from one Gold folder, one loader and checkpoint per target.

    A Gold rewrite replaces every file of its folder, and a file stream would
    take the new files as more rows. Each load therefore records the listing of
    the Gold folder it saw; when a file seen before is gone, the folder was
    rewritten and :meth:`sync` starts a new generation: a fresh target folder
    and a fresh checkpoint, loaded from the rewritten folder. Readers use
    :attr:`target` (the current generation); older generations are left for the
    operator to drop. A new loader goes on with the newest generation stored.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, schema: T.StructType):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.schema = schema
        self.generation = 0
        while self._recorded(self.generation + 1) is not None:
            self.generation += 1

    @property
    def target(self) -> str:
        return f"{self.root}/generation={self.generation:04d}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/generation={self.generation:04d}/_checkpoint"

    def _manifest(self, generation: int) -> str:
        return f"{self.root}/generation={generation:04d}/_manifest"

    def _recorded(self, generation: int) -> DataFrame | None:
        """The Gold files that loads of a generation saw; None if there is no such generation."""
        try:
            return self.spark.read.parquet(self._manifest(generation))
        except AnalysisException:
            return None

    def _listing(self) -> DataFrame:
        return list_files(self.spark, self.source, "*.parquet").select("path")

    def _rewritten(self) -> bool:
        """True when a Gold file recorded by an earlier load of this generation no longer exists."""
        seen = self._recorded(self.generation)
        return seen is not None and not seen.join(self._listing(), "path", "left_anti").isEmpty()

    def load(self) -> DataFrame:
        """Take every Gold file not yet loaded into the current generation; return the table."""
        self._listing().write.mode("append").parquet(self._manifest(self.generation))
        run_until_done(start_table_autoload(self.spark, self.source, self.target, self.checkpoint, self.schema))
        return self.spark.read.schema(self.schema).parquet(self.target)

    def rebuild(self) -> DataFrame:
        """Load the Gold folder again into a new generation with a new checkpoint."""
        self.generation += 1
        return self.load()

    def sync(self) -> DataFrame:
        """Load new Gold files, rebuilding into a new generation first if the folder was rewritten."""
        return self.rebuild() if self._rewritten() else self.load()


def ingest_status_from_files(spark: SparkSession, landing: str, bronze: str) -> DataFrame:
    """Each CSV under the landing tree with the rows Bronze holds for it: 'loaded' or 'pending'.

    The listing reads file metadata only; Bronze is counted per ``source_file``
    with a map-side aggregation, so no file content is read twice.
    """
    files = list_files(spark, landing, "*.csv").select(
        source_file_from_path(F.url_decode(F.col("path"))).alias("source_file"), "size_bytes", "modified_at"
    )
    loaded = spark.read.parquet(bronze).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in_bronze"))
    out = files.join(loaded, "source_file", "left")
    return out.select(
        "source_file",
        "size_bytes",
        "modified_at",
        F.when(F.col("rows_in_bronze") > 0, "loaded").otherwise("pending").alias("status"),
        F.coalesce(F.col("rows_in_bronze"), F.lit(0)).alias("rows_in_bronze"),
    )
