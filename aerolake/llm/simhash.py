"""SimHash near-duplicates: fingerprints, and exact search within a Hamming distance by vantage points.

A fingerprint sums up the shingles of a text in 64 bits; texts that share most
shingles differ in few bits. To find all fingerprints within ``max_bits`` of
each other without comparing everything, the distinct fingerprints are dealt to
shards by a vantage-point tree: each node holds a fingerprint and a radius, and
sends what lies within the radius one way and the rest the other way. By the
triangle inequality a pair can only be separated if its inner member lies close
to the radius, and such members go both ways. So each linked pair meets in a
shard, where the distances are computed exactly.

Distances over 64 bits hardly vary between unrelated texts, which would send
most fingerprints both ways. The trees therefore measure one half of the bits:
two fingerprints within 3 bits are within 1 bit on one of the halves, so two
trees, one for each half, with a margin of 1 miss nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.id_filter import rows_by_id
from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

SEED = 42
#: Shingles whose bits are counted at once; bounds the memory that a very long text takes.
CHUNK = 1 << 16
#: Fingerprints that are compared with each other directly.
SHARD_ROWS = 4096
#: Fingerprints that a task takes at most in one shard, where it deals them out again in memory.
TASK_ROWS = 1 << 20
#: Fingerprints looked at when the trees are laid out. The bound only moves the borders between shards.
SAMPLE_ROWS = 50_000
HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A-Z count as a-z, words are parted by ASCII white space, and each run of
    ``shingle`` words is hashed (repeats count again). A bit is set when it is
    set in more than half of the hashes. A text of fewer words is one shingle;
    a text without words gives 0.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.append(gaps, len(words))
    if len(starts) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([digest(words[i:j], SEED) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    bits = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (a signed long holding the 64 bits) for every row; a null text counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(convert, f"id {kind}, fingerprint long")


def shard_tree(
    sample: np.ndarray, total: int, half: np.uint64, max_bits: int, block_rows: int = SHARD_ROWS
) -> list[tuple]:
    """Nodes of a vantage-point tree that deals fingerprints to shards of about ``SHARD_ROWS``.

    Where the sample is too small for shards of that size, they stay larger. Fingerprints
    too alike to be parted make one shard, in blocks of about ``block_rows``. The tree measures distances on the bits of ``half`` and goes on with the other
    half where fingerprints are alike in the first. Node 0 is the root. A node is
    ``("split", vantage, mask, radius, margin, inner, outer)``, ``("same", next)``
    or ``("shard", blocks)``.
    """
    nodes: list[tuple] = []
    scale = max(1.0, total / max(1, len(sample)))

    def grow(some: np.ndarray, mask: np.uint64, margin: int) -> int:
        here = len(nodes)
        rows = len(some) * scale
        if rows <= SHARD_ROWS or len(some) <= 16:
            nodes.append(("shard", max(1, int(np.ceil(rows / TASK_ROWS)))))
            return here
        nodes.append(("shard", max(1, int(np.ceil(rows / (2 * block_rows))))))
        choices = []
        for vantage in some[:: max(1, len(some) // 8)][:8]:
            far = np.bitwise_count((some ^ vantage) & mask).astype(np.int64)
            middle = int(np.median(far))
            for radius in (middle - 1, middle):
                sides = int((far <= radius).sum()), int((far > radius - margin).sum())
                choices.append((max(sides) + sum(sides) / 4, min(sides), max(sides), int(vantage), radius))
        _, least, most, vantage, radius = min(choices)
        vantage = np.uint64(vantage)
        if least and most <= 0.9 * len(some):
            far = np.bitwise_count((some ^ vantage) & mask).astype(np.int64)
            inner = grow(some[far <= radius], mask, margin)
            outer = grow(some[far > radius - margin], mask, margin)
            nodes[here] = ("split", vantage, mask, radius, margin, inner, outer)
        elif mask == half:
            nodes[here] = ("same", grow(some, ~half, max_bits))
        return here

    grow(sample, half, max_bits // 2)
    return nodes


def deal_to_shards(nodes: list[tuple], prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shard numbers and fingerprints, a fingerprint once for each shard that it must be compared in."""
    shards, dealt = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    todo = [(0, prints)]
    while todo:
        at, some = todo.pop()
        if not len(some):
            continue
        node = nodes[at]
        if node[0] == "same":
            todo.append((node[1], some))
        elif node[0] == "split":
            _, vantage, mask, radius, margin, inner, outer = node
            far = np.bitwise_count((some ^ vantage) & mask).astype(np.int64)
            todo += [(inner, some[far <= radius]), (outer, some[far > radius - margin])]
        else:
            # A dense shard is cut into blocks, and each two of them are compared on their own.
            blocks = node[1]
            own = (((some * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)
            for other in range(blocks):
                sent = (own != other) | (blocks == 1)
                low, high = np.minimum(own, other)[sent], np.maximum(own, other)[sent]
                shards.append((at << 40) + (low << 20) + high)
                dealt.append(some[sent])
    return np.concatenate(shards), np.concatenate(dealt)


def linked_within(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two ends of links that join up every group of fingerprints linked at ``max_bits`` or less.

    Walks each group from its smallest member through those not reached yet and
    links them to that member, so memory stays in proportion to the shard even
    where all of it is linked.
    """
    left = np.unique(prints)
    roots, members = [], []
    while len(left):
        start, left = left[0], left[1:]
        group, frontier = [], [start]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                group.append(found)
                frontier.extend(found)
        for found in group:
            members.append(found)
            roots.append(np.full(len(found), start))
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(roots or empty), np.concatenate(members or empty)


def links_of_shard(prints: np.ndarray, half: np.uint64, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links as by ``linked_within``; a large shard is first dealt out again by a tree of its own."""
    if len(prints) <= 4 * SHARD_ROWS:
        return linked_within(prints, max_bits)
    sample = np.random.default_rng(SEED).permutation(prints)[:SAMPLE_ROWS]
    shards, dealt = deal_to_shards(shard_tree(sample, len(prints), half, max_bits, len(prints)), prints)
    order = np.argsort(shards, kind="stable")
    parts = np.split(dealt[order], np.flatnonzero(np.diff(shards[order])) + 1)
    roots, members = zip(*[linked_within(part, max_bits) for part in parts])
    return np.concatenate(roots), np.concatenate(members)


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: links that join up all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` holds one distinct fingerprint a row. Within a shard a group is
    linked as a star, so a group of n fingerprints gives about n links, not n².
    """
    total = prints.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.sort(np.array([r[0] for r in drawn.limit(2 * SAMPLE_ROWS).collect()], np.int64)).view(np.uint64)
    np.random.default_rng(SEED).shuffle(sample)
    trees = prints.sparkSession.sparkContext.broadcast([shard_tree(sample, total, half, max_bits) for half in HALVES])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["fingerprint"]).view(np.uint64)
            for number, tree in enumerate(trees.value):
                shards, dealt = deal_to_shards(tree, values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards * 2 + number), pa.array(dealt.view(np.int64))], ["shard", "fingerprint"]
                )

    def compare(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = links_of_shard(values, HALVES[key[0].as_py() % 2], max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        prints.mapInArrow(deal, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that can be reached over links, the row's
    own included. Equal fingerprints are grouped before the search, so exact
    copies cost one comparison however many there are. Null and empty texts have
    fingerprint 0 and are linked like any other. An empty table gives no rows;
    other columns of ``docs`` play no part.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    nodes = connected_components(near_links(firsts.select("fingerprint"), max_bits))
    grouped = firsts.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate group; its columns stay as they are.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    groups = cut_lineage(near_duplicate_groups(docs, id_col, text_col, **search))
    kept = rows_by_id(docs, groups.where("id != component_id"), False, id_col)
    repeated = cut_lineage(groups.where("id = component_id").groupBy("id").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    return rows_by_id(kept, repeated, False, id_col).union(rows_by_id(kept, repeated, True, id_col).dropDuplicates([id_col]))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, max_bits=3)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
