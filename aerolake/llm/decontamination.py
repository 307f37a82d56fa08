"""Benchmark decontamination by winnowing.

Texts become sequences of words, and runs of ``GRAM`` words are hashed. Each window of
``SPAN - GRAM + 1`` runs in a row keeps its smallest hash as its fingerprint. A window
makes up ``SPAN`` words, and its fingerprint depends on nothing else, so two texts that
share ``SPAN`` words in a row share a fingerprint there, whatever stands around. A
common fingerprint is extended to the words of its window, which are compared by a
128-bit digest. Items shorter than a window are looked up whole.

The benchmark's fingerprints go into a bitmap of fixed size, which every task tests its
own against. Only what passes is shuffled, so the cost of the join follows the matches
and not the size of the corpus. Equal windows of the benchmark count once, however often
an item repeats them and however many items share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

#: Words in a row that make a passage count as shared.
SPAN = 13
#: Words in a hashed run.
GRAM = 8
#: Bits of the bitmap: 8 MB in each Python worker, whatever the benchmark's size.
BITMAP_BITS = 1 << 26
#: Bytes of text that are hashed at once; bounds the memory of a task.
CHUNK = 1 << 21

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Lower case for A-Z, other bytes as they are; zero for bytes that part words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)

PASSAGES = "array<struct<hash:bigint,words:binary,at:int,length:int>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2^64, and of its inverse."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class WordHasher:
    """Finds the words of a block of bytes and hashes them all at once."""

    def __init__(self) -> None:
        self.up, self.down = _powers(CHUNK + 1)

    def words(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lower-cased bytes, and start, end and hash of each word."""
        letters = _LETTERS[block]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], letters != 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        hashes = np.zeros(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            # As many whole words as fit into a chunk, one at least.
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, "right")))
            low, high = int(starts[first]), int(ends[last - 1])
            if high - low >= len(self.up):
                self.up, self.down = _powers(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(letters[low:high] * self.up[: high - low], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            hashes[first:last] = _mixed((sums[b] - sums[a]) * self.down[a])
            first = last
        return letters, starts, ends, hashes


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; runs of different length never share their hash by design."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k : k + len(total)]
    return _mixed(total + np.uint64(size))


def winnowed(runs: np.ndarray, window: int) -> np.ndarray:
    """The fingerprint of each ``window`` runs in a row: their smallest hash."""
    count = max(0, len(runs) - window + 1)
    least = runs[:count]
    for k in range(1, window):
        least = np.minimum(least, runs[k : k + count])
    return least


def packed_words(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words of a block with one zero byte after each, and where each begins (one more place at the end)."""
    padded = np.append(letters, np.uint8(0))
    used = padded != 0
    used[ends] = True
    return padded[used].tobytes(), np.concatenate(([0], np.cumsum(ends - starts + 1)))


def fingerprinted(texts: DataFrame, id_col: str, short: list[int] | None, bitmap=None) -> DataFrame:
    """``id, n_words, passages`` for every row of ``texts``.

    A passage has a fingerprint, a digest of its words, its place and its length: ``SPAN``
    words, or fewer where ``short`` lists such lengths. None stands for a benchmark: its
    own short items give one passage each. With ``bitmap`` (a broadcast array), passages
    whose fingerprint it lacks are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        known = None
        if bitmap is not None:
            known = np.zeros(BITMAP_BITS // 64, np.uint64)
            known[bitmap.value[0]] = bitmap.value[1]
        for batch in batches:
            texts_here = [t.as_py() or b"" for t in batch["text"]]
            counts = np.zeros(len(texts_here), np.int64)
            none = np.zeros(0, np.int64)
            owners, hashes_found, places, lengths, digests = [none], [none], [none], [none], []
            at = 0
            while at < len(texts_here):
                # Small texts are hashed together; a zero byte between them parts their words.
                upto, size = at + 1, len(texts_here[at])
                while upto < len(texts_here) and size + len(texts_here[upto]) < CHUNK:
                    size += len(texts_here[upto]) + 1
                    upto += 1
                block = np.frombuffer(b"\0".join(texts_here[at:upto]), np.uint8)
                bounds = np.cumsum([0] + [len(t) + 1 for t in texts_here[at:upto]])
                letters, starts, ends, hashes = hasher.words(block)
                first_word = np.searchsorted(starts, bounds)
                counts[at:upto] = np.diff(first_word)
                owner = np.repeat(np.arange(at, upto), np.diff(first_word))
                packed = None
                for length in [SPAN, *(short if short is not None else range(1, SPAN))]:
                    if length == SPAN:
                        values = winnowed(run_hashes(hashes, GRAM), SPAN - GRAM + 1)
                    else:
                        # Marked, so that a short item never shares its hash with a longer passage by design.
                        values = _mixed(run_hashes(hashes, length) ^ _STEP)
                    if not len(values):
                        continue
                    chosen = owner[: len(values)] == owner[length - 1 :]
                    if short is None and length < SPAN:
                        chosen &= counts[owner[: len(values)]] == length
                    if known is not None:
                        bit = values & np.uint64(BITMAP_BITS - 1)
                        chosen &= (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                    where = np.flatnonzero(chosen)
                    if not len(where):
                        continue
                    data, begins = packed = packed or packed_words(letters, starts, ends)
                    cuts = zip(begins[where].tolist(), (begins[where + length] - 1).tolist())
                    digests += [xxhash.xxh3_128_digest(data[i:j]) for i, j in cuts]
                    owners.append(owner[where])
                    hashes_found.append(values[where].view(np.int64))
                    places.append(where - first_word[owner[where] - at])
                    lengths.append(np.full(len(where), length))
                at = upto
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            passages = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(hashes_found)[order]),
                    pa.array(digests, pa.binary()).take(pa.array(order)),
                    pa.array(np.concatenate(places)[order].astype(np.int32)),
                    pa.array(np.concatenate(lengths)[order].astype(np.int32)),
                ],
                ["hash", "words", "at", "length"],
            )
            offsets = np.searchsorted(owner[order], np.arange(len(texts_here) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), passages)],
                ["id", "n_words", "passages"],
            )

    narrow = texts.select(F.col(id_col).alias("id"), F.col("text").cast("binary").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(convert, f"id {kind}, n_words bigint, passages {PASSAGES}")


def shared_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id"):
    """Word counts of all documents, the passages that they share with the benchmark, and whose these are.

    Returns three tables: ``id, n_words`` for every row of ``docs``; ``id, start, until,
    owners`` (word positions, ``until`` excluded) for shared passages; and ``owners, item``
    with the items behind each value of ``owners``. Passages shared by the same items have
    the same owners, so a template in many items costs a document one row a passage. Both
    inputs need a ``text`` column; a null text has no words. Passages overlap; together
    they cover every shared span.
    """
    found = fingerprinted(benchmark, item_col, None).select("id", "n_words", F.explode("passages").alias("p"))
    items = cut_lineage(found.select(F.col("id").alias("item"), "p.hash", "p.words", "p.length").distinct())
    bit = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1))
    one = F.lit(1).cast("bigint")
    cells = (
        items.select(F.shiftright(bit, 6).alias("cell"), F.call_function("shiftleft", one, F.pmod(bit, F.lit(64)).cast("int")).alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bitmap = benchmark.sparkSession.sparkContext.broadcast(
        (cells["cell"].to_numpy(), cells["bits"].to_numpy().view(np.uint64))
    )
    short = [r[0] for r in items.where(F.col("length") < SPAN).select("length").distinct().collect()]
    scanned = cut_lineage(fingerprinted(docs, id_col, short, bitmap))
    # A set of items is known by its size and two hashes over its members.
    members = [F.bit_xor(F.xxhash64(F.lit(seed), F.col("item").cast("string"))) for seed in (1, 2)]
    owners = F.concat_ws(":", F.count(F.lit(1)), *members).alias("owners")
    known = cut_lineage(items.groupBy("hash", "words").agg(owners))
    examples = known.groupBy("owners").agg(F.min(F.struct("hash", "words")).alias("p")).select("owners", "p.*")
    owned = examples.join(items, ["hash", "words"]).select("owners", "item")
    shared = (
        scanned.select("id", F.explode("passages").alias("p"))
        .select("id", "p.*")
        .join(known, ["hash", "words"])
        .select("id", F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("until"), "owners")
    )
    return scanned.select("id", "n_words"), shared, owned


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """How much of each document lies in passages of the benchmark.

    Per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words inside a shared span
    or a whole short item), ``items`` (their ids, as sorted text) and
    ``contaminated``: at least one word hit, and a twentieth of all words or more.
    Rows that share an id get the hits of all of them. Empty tables give no hits.
    """
    counts, found, owned = shared_passages(docs, benchmark, id_col, item_col)
    found = cut_lineage(found.distinct())
    before = Window.partitionBy("id").orderBy("start", "until").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.select("id", "start", "until")
        .distinct()
        .withColumn("seen", F.greatest("start", F.coalesce(F.max("until").over(before), F.lit(0))))
        .groupBy("id")
        .agg(F.sum(F.greatest(F.col("until") - F.col("seen"), F.lit(0))).alias("n_hit"))
    )
    items = (
        found.select("id", "owners")
        .distinct()
        .join(owned, "owners")
        .select("id", F.col("item").cast("string").alias("item"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    hits = covered.join(items, "id")
    return (
        counts.join(hits, "id", "left")
        .select(
            "id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    rows = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
