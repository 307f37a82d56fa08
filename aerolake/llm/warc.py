"""WARC archives: written from captures, read back as records, and put together as transactions.

A capture leaves three records: the request, the response (or a revisit, if the same
payload was stored before) and metadata. The latter two name the capture they belong to
by its record id, in ``WARC-Concurrent-To``. Archives are written and read by Spark's
text source, with what parts two records as its line separator, so they can lie in any
store that Spark reaches, and a reader holds one record at a time and not a whole file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.url_trust import url_host
from aerolake.sources.sizing import broadcast_if_small
from aerolake.sources.storage import cut_lineage, run_path
from aerolake.sources.tables import read_table

BREAK = "\r\n"
#: What stands between a record's content and the version number of the next record.
BETWEEN = BREAK * 2 + "WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in base 32, as WARC headers give it."""
    # Five hexadecimal digits are four digits of base 32.
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, capture: Column) -> Column:
    """The same id for the same capture in every run."""
    uuid = F.regexp_replace(F.md5(F.concat(F.lit(kind + " "), capture)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(kind: Column | str, content: Column, content_type: str, **headers: Column) -> Column:
    """A record as text; headers that are null are left out."""
    named = {"WARC-Type": kind if isinstance(kind, Column) else F.lit(kind), **{k.replace("_", "-"): v for k, v in headers.items()}}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK * 2), content)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``captures`` (``capture_id, url, payload``) as gzip-compressed WARC files under ``path``.

    Of captures with equal payloads, the one with the smallest id is stored as a response
    and the others as revisits of it. A null payload counts as empty, and so does a null
    url. Captures that are repeated rows are written each.
    """
    known = captures.select(
        "capture_id",
        F.col("capture_id").cast("string").alias("name"),
        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce("payload", F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    firsts = (
        known.groupBy("digest")
        .agg(F.min("capture_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    firsts = cut_lineage(firsts)
    rows = known.join(broadcast_if_small(firsts), "digest", "left").withColumn(
        "again", F.coalesce(F.col("first") != F.col("capture_id"), F.lit(False))
    )
    own, now = record_id("capture", F.col("name")), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK * 2),
    )
    shared = {"WARC_Date": now, "WARC_Target_URI": F.col("url")}
    beside = shared | {"WARC_Concurrent_To": own}
    request = F.concat(
        F.lit("GET "),
        F.regexp_replace(F.regexp_replace("url", "^[^/]*://[^/?#]*", ""), "^(?!/)", "/"),
        F.lit(f" HTTP/1.1{BREAK}Host: "),
        url_host(F.col("url")),
        F.lit(BREAK * 2),
    )
    records = F.array(
        _record(
            F.when(F.col("again"), "revisit").otherwise("response"),
            F.when(F.col("again"), head).otherwise(F.concat(head, F.col("payload"))),
            "application/http;msgtype=response",
            WARC_Record_ID=own,
            WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
            WARC_Refers_To=F.when(F.col("again"), record_id("capture", F.col("first").cast("string"))),
            WARC_Profile=F.when(F.col("again"), REVISIT_PROFILE),
            **shared,
        ),
        _record("request", request, "application/http;msgtype=request", WARC_Record_ID=record_id("request", F.col("name")), **beside),
        _record(
            "metadata",
            F.concat(F.lit("capture-id: "), F.col("name"), F.lit(BREAK)),
            "application/warc-fields",
            WARC_Record_ID=record_id("metadata", F.col("name")),
            **beside,
        ),
    )
    rows.select(F.explode(records).alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


RECORD_FIELDS = (
    "file string, type string, record_id string, concurrent_to string, refers_to string, url string, date string, "
    "declared_digest string, head string, payload binary, payload_bytes long, payload_digest string, complete boolean"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC archives under ``path``.

    ``head`` holds the HTTP header of requests and responses. ``payload`` is what follows
    it, or the whole content of other records; its size and digest are worked out from it.
    A record that ends before its stated length has ``complete`` false.
    """
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]

    def row(file: str, head: bytes, content: bytes) -> dict:
        headers = {}
        for line in head.decode("utf-8", "replace").split(BREAK)[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), value.strip())
        stated = int(headers.get("content-length") or 0)
        complete, content, http = len(content) >= stated, content[:stated], None
        if headers.get("content-type", "").startswith("application/http"):
            http, _, content = content.partition(b"\r\n\r\n")
        return {
            "file": file,
            "type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "declared_digest": headers.get("warc-payload-digest"),
            "head": None if http is None else http.decode("utf-8", "replace"),
            "payload": content,
            "payload_bytes": len(content),
            "payload_digest": base64.b32encode(hashlib.sha1(content).digest()).decode(),
            "complete": complete,
        }

    def stated_length(head: bytes) -> int:
        for line in head.split(b"\r\n"):
            if line.lower().startswith(b"content-length:"):
                return int(line.partition(b":")[2])
        return 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, head, parts, missing = None, None, [], 0
        kinds = [pa.string()] * 9 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        schema = pa.schema(list(zip(names, kinds)))
        for batch in batches:
            rows = []
            for name, piece in zip(batch["file"].to_pylist(), batch["piece"]):
                piece = piece.as_py()
                if head is not None and missing > 0 and name == file:
                    # The payload itself holds what parts two records.
                    parts += [BETWEEN.encode(), piece]
                    missing -= len(BETWEEN) + len(piece)
                else:
                    if head is not None:
                        rows.append(row(file, head, b"".join(parts)))
                    file, (head, _, content) = name, piece.partition(b"\r\n\r\n")
                    parts, missing = [content], stated_length(head) - len(content)
                while missing < 0:
                    # The text source overlooks a separator after a line break where its read buffer ends between them.
                    content = b"".join(parts)
                    end = content.find(BETWEEN.encode(), len(content) + missing)
                    if end < 0:
                        break
                    rows.append(row(file, head, content[:end]))
                    head, _, content = content[end + len(BETWEEN) :].partition(b"\r\n\r\n")
                    parts, missing = [content], stated_length(head) - len(content)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if head is not None:
            yield pa.RecordBatch.from_pylist([row(file, head, b"".join(parts))], schema)

    pieces = spark.read.option("lineSep", BETWEEN).option("recursiveFileLookup", True).text(path)
    return pieces.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")
    ).mapInArrow(convert, RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row a capture: its own record with the request and metadata that name it.

    Returns ``record_id``, ``capture`` (the response, revisit or resource record),
    ``requests`` and ``metadata`` (lists, since a capture may have several or none). Records
    that name a capture which is not there come with a null ``capture``. Other records,
    such as ``warcinfo``, are no part of a capture.
    """
    main = F.col("type").isin("response", "revisit", "resource")
    beside = F.struct("record_id", "head", "payload", "date")
    grouped = (
        records.where(main | F.col("type").isin("request", "metadata"))
        .groupBy(F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("record_id"))
        .agg(
            F.collect_list(F.when(main, F.struct(*[c for c in records.columns if c not in ("record_id", "concurrent_to")]))).alias("own"),
            F.collect_set(F.when(F.col("type") == "request", beside)).alias("requests"),
            F.collect_set(F.when(F.col("type") == "metadata", beside)).alias("metadata"),
        )
    )
    return grouped.select("record_id", F.explode_outer("own").alias("capture"), "requests", "metadata")


def page_archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's capture holds."""
    path = run_path(spark, "page-archives")
    pages = read_table(spark, root, "pages")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    kind = pages.schema["page_id"].dataType
    # The payloads stay behind: only what the index needs goes through the shuffle.
    light = read_records(spark, path).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    captures = cut_lineage(
        assemble_captures(light).select(
            "record_id",
            F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"capture-id: (-?\d+)", 1).cast(kind).alias("page_id"),
            "capture.type",
            "capture.refers_to",
            "capture.payload_bytes",
            "capture.payload_digest",
            F.substring_index("capture.declared_digest", ":", -1).alias("declared_digest"),
            "capture.url",
        )
    )
    stored = captures.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_id"), F.col("payload_bytes").alias("first_bytes")
    )
    return captures.join(broadcast_if_small(stored.dropDuplicates(["refers_to"])), "refers_to", "left").select(
        "page_id",
        F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("first_id").alias("refers_to"),
        "url",
    )
