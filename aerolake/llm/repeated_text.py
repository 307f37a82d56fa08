"""Removal of passages that an earlier document holds already, byte for byte, by suffix arrays.

A string of ``span`` bytes is a repeat if it also starts in a document with a smaller id.
To find all of them without comparing all texts, each string goes to a shard by the least
hash among its ``GRAM``-byte pieces. Equal strings have the same least hash, so they meet;
neighbouring strings mostly share it too, so they travel as one segment. Segments that are
alike as a whole need no more than their digests. Where others share a piece, a shard sorts
the suffixes of their texts and learns the first document of every string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage, dropped_shuffles
from aerolake.sources.tables import read_table

GRAM = 16
#: Bytes of text that a task looks at, and bytes of segments whose suffixes it sorts, at once. Sorting takes about 100 times as much.
SLICE, CHUNK = 1 << 20, 1 << 20
#: Rows whose texts a task unpacks at once, and segments that it cuts out of them at once.
ROWS, CUTS = 500, 1 << 14
#: Strings that a segment holds at most.
LONGEST_RUN = 4096
#: A segment's place is its begin times this plus its number of strings.
RUN_UNIT = 1 << 13
POWER = np.uint64(0x9E3779B97F4A7C15)

#: Digests of strings in order, and the smallest id that has each.
Seen = tuple[np.ndarray, np.ndarray]
RANGE = ["id", "start", "end"]
PIECES = "key long, id long, start long, strings int, text binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    count = len(data) - GRAM + 1
    words = np.zeros(len(data) - 7, np.uint64)
    for shift in range(8):
        part = data[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        words[shift::8] = part[: len(words[shift::8])]
    mixed = (words[:count] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[GRAM - 8 : GRAM - 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def least_hashes(grams: np.ndarray, span: int) -> np.ndarray:
    """The least hash among the pieces of each string of ``span`` bytes."""
    least, width, wanted = grams, 1, span - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = wanted - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def segments(ids: np.ndarray, texts: list[bytes], begins: np.ndarray, span: int) -> pa.RecordBatch:
    """The segments of some texts, with a digest of each; ``begins`` tells where in its document each text begins.

    A segment that an earlier document here holds alike is a repeat already: it has no digest,
    and a key of its own, so that very common passages do not gather in one place.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    grams = gram_hashes(data)
    least = least_hashes(grams, span)
    document = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    places = np.flatnonzero(np.arange(len(least)) + span <= ends[document])
    new = np.append(True, (least[places[1:]] != least[places[:-1]]) | (np.diff(places) != 1) | (np.diff(document[places]) != 0))
    first = np.flatnonzero(new)
    # Long runs, as of one repeated character, are cut.
    parts = (np.diff(np.append(first, len(places))) - 1) // LONGEST_RUN + 1
    first = np.repeat(first, parts) + LONGEST_RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    strings = np.diff(np.append(first, len(places)))
    at = places[first]

    # Hashes weighted by powers of an odd number: dividing by the first power makes sums comparable.
    powers = np.cumprod(np.full(len(grams) + 1, POWER))
    inverse = np.cumprod(np.full(len(grams) + 1, np.uint64(pow(int(POWER), -1, 1 << 64))))
    sums = np.append(np.uint64(0), np.cumsum(grams * powers[:-1]))
    digests = (sums[at + strings + span - GRAM] - sums[at]) * inverse[at] + strings.astype(np.uint64)
    owner = document[at]
    holders = ids[owner]
    _, alike = np.unique(digests, return_inverse=True)
    earliest = np.full(len(at), np.iinfo(np.int64).max)
    np.minimum.at(earliest, alike, holders)
    copies = holders > earliest[alike]
    start = at - (ends - sizes)[owner] + begins[owner]
    keys = np.where(copies, (at.astype(np.uint64) + digests) * POWER, least[at])
    return pa.RecordBatch.from_arrays(
        # What is alike in neighbouring rows, id and the upper end of place, stands together and packs well.
        [pa.array(holders), pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64), mask=copies), pa.array(start * RUN_UNIT + strings)],
        ["id", "key", "digest", "place"],
    )


def string_ranks(data: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """For each of ``places``, the rank of the ``span`` bytes from there on among all suffixes, equal for equal strings.

    Suffixes are sorted by eight bytes first, then by twice as many in each round: the rank
    of a suffix and that of the one right behind its sorted part order it by both. Only
    suffixes that are still equal to others are sorted again.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    key = np.zeros(len(data), np.uint64)
    for at in range(8):
        key = (key << np.uint64(8)) | padded[at : at + len(data)]
    order, sorted_bytes = np.argsort(key), 8
    ranks = np.empty(len(data), np.int64)
    ranks[order] = _group_starts(key[order])
    while sorted_bytes < span:
        step = min(sorted_bytes, span - sorted_bytes)
        tied = np.flatnonzero(np.bincount(ranks, minlength=len(data))[ranks] > 1)
        if not len(tied):
            break
        # A rank is the number of smaller suffixes, so there is room to part those that share it.
        both = ranks[tied] * len(data) + ranks[np.minimum(tied + step, len(data) - 1)]
        order = np.argsort(both)
        old, both = ranks[tied[order]], both[order]
        ranks[tied[order]] = old + _group_starts(both) - _group_starts(old)
        sorted_bytes += step
    return ranks[places]


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each place in an ordered array, where its run of equal values begins."""
    new = np.append(True, ordered[1:] != ordered[:-1])
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def string_digests(data: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """64-bit digests of the strings at ``places``."""
    digest = np.zeros(len(places), np.uint64)
    for at in range(span):
        digest = (digest ^ data[places + at]) * np.uint64(0x100000001B3)
        digest ^= digest >> np.uint64(31)
    return digest


def repeats(table: pa.Table, span: int, seen: Seen) -> tuple[pa.RecordBatch, Seen]:
    """Ranges of repeats among segments, and the strings of the last key for the part that may go on with it.

    ``seen`` holds the strings that the part before had of its last key. A binary search finds them.
    """
    data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    strings = np.asarray(table["strings"]).astype(np.int64)
    lengths = strings + span - 1
    segment = np.repeat(np.arange(len(strings)), strings)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    places = (np.cumsum(lengths) - lengths)[segment] + within
    ids, start, keys = np.asarray(table["id"])[segment], np.asarray(table["start"])[segment] + within, np.asarray(table["key"])
    ranks = string_ranks(data, places, span)
    order = np.lexsort((ids, ranks))
    first = np.empty(len(ids), np.int64)
    first[order] = ids[order][_group_starts(ranks[order])]
    found = ids > first

    if len(seen[0]):
        going_on = np.flatnonzero(keys[segment] == keys[0])
        digests = string_digests(data, places[going_on], span)
        at = np.minimum(np.searchsorted(seen[0], digests), len(seen[0]) - 1)
        found[going_on] |= (seen[0][at] == digests) & (seen[1][at] < ids[going_on])
    latest = np.flatnonzero(keys[segment] == keys[-1])
    digests, holders = string_digests(data, places[latest], span), ids[latest]
    if keys[0] == keys[-1]:
        digests, holders = np.append(seen[0], digests), np.append(seen[1], holders)
    by_holder = np.argsort(holders, kind="stable")
    digests, one = np.unique(digests[by_holder], return_index=True)

    hit = np.flatnonzero(found)
    edges = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(segment[hit]) != 0))[: len(hit)])
    begin, end = hit[edges], hit[np.append(edges[1:], len(hit))[: len(edges)] - 1]
    ranges = pa.RecordBatch.from_arrays([pa.array(ids[begin]), pa.array(start[begin]), pa.array(start[end] + span)], RANGE)
    return ranges, (digests, holders[by_holder][one])


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``, as texts and what is worked out from them take far more room."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``id, packed``: compressed texts, which take less room on their way to a join."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([zlib.compress(t, 1) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed], ["id", "packed"])

    return docs.where("id is not null").mapInArrow(pack, "id long, packed binary")


def repeated_ranges(docs: DataFrame, packed: DataFrame, span: int) -> DataFrame:
    """``id, start, end``: bytes covered by repeats; ranges may overlap. ``docs`` has ``id`` and binary ``text``.

    Segments are first compared by their digests, which settles all that another document
    holds alike. Only segments that share a key with different ones send their text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, begins, held = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                whole = memoryview(text.as_buffer())
                # Slices overlap, so that every string lies in one of them.
                for at in range(0, len(whole) - span + 1, SLICE):
                    texts.append(bytes(whole[at : at + SLICE + span - 1]))
                    ids.append(doc)
                    begins.append(at)
                    held += len(texts[-1])
                    if held >= SLICE:
                        yield segments(np.array(ids), texts, np.array(begins), span)
                        ids, texts, begins, held = [], [], [], 0
        if held:
            yield segments(np.array(ids), texts, np.array(begins), span)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = [zlib.decompress(t) for t in batch["packed"].to_pylist()]
            owners = np.repeat(np.arange(len(batch)), np.diff(np.asarray(batch["asked"].offsets)))
            ids, places = np.asarray(batch["id"])[owners], np.asarray(batch["asked"].flatten())
            for at in range(0, len(places), CUTS):
                now = slice(at, at + CUTS)
                start, strings = places[now] // RUN_UNIT, places[now] % RUN_UNIT
                pieces = [texts[o][a : a + n + span - 1] for o, a, n in zip(owners[now].tolist(), start.tolist(), strings.tolist())]
                firsts = np.frombuffer(b"".join(p[:span] for p in pieces), np.uint8)
                keys = least_hashes(gram_hashes(firsts), span)[::span].view(np.int64)
                columns = [keys, ids[now], start, strings.astype(np.int32), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "start", "strings", "text"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, key = [], 0, None
        seen = nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def work() -> pa.RecordBatch:
            nonlocal key, seen
            table = pa.Table.from_batches(held)
            ranges, seen = repeats(table, span, seen if table["key"][0].as_py() == key else nothing)
            key = table["key"][-1].as_py()
            return ranges

        for batch in few_rows(batches):
            held.append(batch)
            size += batch["text"].nbytes
            if size >= CHUNK:
                yield work()
                held, size = [], 0
        if held:
            yield work()

    pieces = docs.where(F.col("id").isNotNull() & (F.octet_length("text") >= span)).mapInArrow(cut, "id long, key long, digest long, place long")
    of_key, alike = Window.partitionBy("key"), Window.partitionBy("key", "digest")
    compared = pieces.select(
        "*",
        F.min("id").over(alike).alias("holder"),
        ((F.min("digest").over(of_key) != F.max("digest").over(of_key)) & (F.min("id").over(of_key) != F.max("id").over(of_key))).alias("differing"),
    )
    copy = F.col("digest").isNull() | (F.col("id") > F.col("holder"))
    # Kept by document, so that the segments are compared only once for both uses; copies have negative places.
    settled = F.when(copy, -F.col("place")).otherwise(F.col("place"))
    with dropped_shuffles(docs.sparkSession):
        known = cut_lineage(compared.where(copy | F.col("differing")).groupBy("id").agg(F.collect_list(settled).alias("places")))
    start, strings = F.expr(f"-place div {RUN_UNIT}"), -F.col("place") % RUN_UNIT
    copies = known.select("id", F.explode("places").alias("place")).where("place < 0")
    copies = copies.select("id", start.alias("start"), (start + strings + span - 1).alias("end"))
    asked = known.select("id", F.filter("places", lambda p: p > 0).alias("asked")).where("size(asked) > 0")
    # Sorted by id within a key, so that what the part before had comes from earlier documents.
    shards = packed.join(asked, "id").mapInArrow(take, PIECES).repartition("key").sortWithinPartitions("key", "id")
    return copies.union(shards.mapInArrow(search, "id long, start long, end long"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 50) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept``: every text less the passages that earlier documents hold.

    A byte goes if it lies in a string of ``span`` bytes that also starts in a document with a
    smaller id; strings are judged on the texts as given and never cross documents. ``n_spans``
    counts the runs removed, and ``kept`` is what is left, as bytes, since a cut may part a
    character. A null text is empty. Rows without an id stay whole and remove nothing; an id
    may repeat with the same text only. An empty table gives no rows; other columns play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    given = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    packed = packed_texts(given)
    ranges = repeated_ranges(given, packed, span).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, left, runs = [zlib.decompress(t) for t in batch["packed"].to_pylist()], [], []
            for text, found in zip(texts, batch["ranges"].to_pylist()):
                kept, at, spans = [], 0, 0
                for cut in found or []:
                    if cut["start"] > at or not spans:
                        kept.append(text[at : cut["start"]])
                        spans += 1
                    at = max(at, cut["end"])
                left.append(b"".join([*kept, text[at:]]))
                runs.append(spans)
            sizes = np.array([len(t) for t in texts], np.int64)
            removed = sizes - np.array([len(t) for t in left], np.int64)
            columns = [batch["id"], sizes, removed, pa.array(runs, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    # The search joins the texts by id as well, so one shuffle of them serves both.
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = packed.join(ranges, "id", "left").mapInArrow(remove, schema)
    none = F.lit(0).cast("long")
    unnamed = given.where("id is null").select("id", F.octet_length("text").cast("long"), none, none, "text")
    return cut.union(unnamed)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents less passages of 50 bytes or more that an earlier one holds, with a digest of what is left."""
    found = without_repeats(read_table(spark, root, "documents"), span=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
