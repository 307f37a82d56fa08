"""The tree of shared conversation openings, held as balanced parentheses.

Conversations are sorted by their turns and dealt to shards. A shard writes its tree as
parentheses: a node opens when its turn first occurs and closes after the last conversation
that has it. The running excess of open over closed ones, with the least value of every
block of it, finds where a node closes; what lies in between is its subtree, so running
totals along the parentheses give the sums over all subtrees at once.

Nodes that a shard shares with its neighbours, the spine, are put together afterwards: there
are only as many of them as the conversations at the borders have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.sources.sizing import broadcast_if_small
from aerolake.sources.storage import cut_lineage

#: Turns that a shard holds in memory at once.
SHARD_TURNS = 400_000
#: Parentheses whose least excess is kept together.
BLOCK = 64
#: Ids written at once for a node whose conversations lie in several shards.
IDS_PER_PART = 500
#: Characters of a turn's digest in a path.
DIGEST = 32

NODE_SCHEMA = (
    "shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ends_sha256 string, key binary, parent_key binary, words long, part int, ids string"
)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each parenthesis opened at ``opens`` closes: the first place after it with a smaller excess.

    First its own block is searched, then the least excesses of whole blocks, which are
    again kept per two, four, ... blocks, and last the block found. All parentheses
    are searched for together.
    """
    size = -(-len(excess) // BLOCK)
    padded = np.full((size + 1) * BLOCK, -2, np.int64)
    padded[: len(excess)] = excess
    levels = [padded.reshape(-1, BLOCK).min(1)]
    while len(levels[-1]) > 1:
        least = levels[-1]
        levels.append(np.minimum(least[::2], np.append(least[1::2], [-2] * (len(least) % 2))))
    below, found = excess[opens], np.full(len(opens), -1)

    def search(which: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Look on from ``start`` to the end of its block; returns those not found."""
        at = start.copy()
        while len(which):
            hit = padded[at] < below[which]
            found[which[hit]] = at[hit]
            on = ~hit & ((at + 1) % BLOCK != 0)
            left = which[~hit & ~on]
            if len(left):
                missing.append(left)
            which, at = which[on], at[on] + 1
        return np.concatenate(missing) if missing else which

    missing: list[np.ndarray] = []
    inside = (opens + 1) % BLOCK != 0
    missing.append(np.flatnonzero(~inside))
    far = search(np.flatnonzero(inside), opens[inside] + 1)
    if len(far):
        block, level = opens[far] // BLOCK + 1, np.zeros(len(far), np.int64)
        going = np.arange(len(far))
        flat, starts = np.concatenate(levels), np.cumsum([0] + [len(least) for least in levels])
        climbing = np.ones(len(far), bool)
        while len(going):
            low = flat[starts[level[going]] + block[going]] < below[far[going]]
            climbing[going[low]] = False
            up, rising = ~low, climbing[going]
            # Nothing here: go to the next block, and to pairs of blocks while none was promising.
            block[going[up]] += 1
            rise = going[up & rising & (block[going] % 2 == 0)]
            block[rise] //= 2
            level[rise] += 1
            down = going[low & (level[going] > 0)]
            block[down] *= 2
            level[down] -= 1
            going = going[~low | (np.isin(going, down))]
        missing.clear()
        search(far, block * BLOCK)
    return found


def shared_depths(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each conversation, how many opening turns it shares with the one before it."""
    shared, same, depth = np.zeros(len(lengths), np.int64), np.arange(1, len(lengths)), 0
    while len(same):
        same = same[np.minimum(lengths[same], lengths[same - 1]) > depth]
        same = same[digests[starts[same] + depth] == digests[starts[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def shard_nodes(shard: int, ids: np.ndarray, paths: list[str], words: np.ndarray, left: int, right: int) -> pa.Table:
    """The nodes of one shard's tree; its conversations are sorted by path, then id.

    ``left`` and ``right`` are the depths to which the first and the last conversation share
    their turns with the neighbouring shards, -1 where there is none. Nodes down to there
    carry a key to be put together by, and leave their own part out of all sums.
    """
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer("".join(paths).encode(), f"S{DIGEST}")
    shared = shared_depths(digests, starts, lengths)
    last, count = int(lengths[-1]), len(ids)

    opened, closed = lengths - shared, np.append(lengths[:-1] - shared[1:], last + 1)
    opened[0] += 1
    runs = np.column_stack([opened, closed]).ravel()
    signs = np.repeat(np.tile([1, -1], count), runs)
    turn_of = np.repeat(np.column_stack([np.arange(count), np.arange(1, count + 1)]).ravel(), runs)
    excess = np.cumsum(signs)
    opens = np.flatnonzero(signs == 1)
    closes = find_close(excess, opens)
    stop = np.searchsorted(opens, closes)

    total, depth = len(opens), excess[opens] - 1
    first, after = turn_of[opens], turn_of[closes]
    members = after - first
    own_words = np.where(depth > 0, words[np.maximum(starts[first] + depth - 1, 0)] if len(words) else 0, 0)
    by_depth = np.lexsort((np.arange(total), depth))
    order = depth[by_depth] * total + by_depth
    parent = by_depth[np.maximum(np.searchsorted(order, (depth - 1) * total + np.arange(total)) - 1, 0)]
    begun = np.arange(total) <= left
    spine = begun | ((after == count) & (depth <= right))
    children = np.bincount(parent[~begun & (depth > 0)], minlength=total)
    ends_in_pair = signs[opens + 1] == -1

    def inside(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(np.where(spine, 0, values)))
        return running[stop] - running[:total]

    least = np.minimum.reduceat(np.append(ids, ids[-1:]), np.column_stack([first, after]).ravel())[::2]
    text = np.array([str(i) for i in ids.tolist()], object)
    end_node = np.cumsum(opened) - 1
    bounds = np.append(np.flatnonzero(np.diff(end_node, prepend=-1)), count)
    hashes, parts = np.full(total, hashlib.sha256(b"").hexdigest(), object), []
    keys = _spine_keys(np.flatnonzero(spine), depth, first, paths)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        node = int(end_node[begin])
        if spine[node]:
            for number, at in enumerate(range(begin, end, IDS_PER_PART)):
                ids_text = ",".join(text[at : min(end, at + IDS_PER_PART)])
                parts.append({"shard": shard, "key": keys[node], "part": number, "ids": ids_text})
        else:
            hashes[node] = hashlib.sha256(",".join(text[begin:end]).encode()).hexdigest()

    above = [keys.get(p) if d else None for p, d in zip(parent.tolist(), depth.tolist())]
    columns = {
        "shard": np.full(total, shard, np.int32), "conv_id": least, "depth": depth, "parent_conv_id": least[parent],
        "n_convs": members, "n_children": children, "n_leaves": inside(ends_in_pair.astype(np.int64)),
        "saved_tokens": inside((members - 1) * own_words), "ends_sha256": hashes,
        "key": [keys.get(v) for v in range(total)], "parent_key": above, "words": own_words,
        "part": [None] * total, "ids": [None] * total,
    }
    kinds = pa.schema([
        (name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
        for name, kind in (field.split() for field in NODE_SCHEMA.split(","))
    ])
    nodes = pa.table({name: pa.array(values, kinds.field(name).type) for name, values in columns.items()}, kinds)
    return pa.concat_tables([nodes, pa.Table.from_pylist(parts, kinds)])


def _spine_keys(nodes: np.ndarray, depth: np.ndarray, first: np.ndarray, paths: list[str]) -> dict[int, bytes]:
    """A key for each spine node that is equal in all shards: the digest of its turns."""
    keys, running, last = {}, hashlib.sha256(), -1
    for node in nodes.tolist():
        path, down = paths[first[node]], int(depth[node])
        # Spine nodes mostly follow each other downwards, so the digest goes on from the one above.
        if down != last + 1 or (down and not path.startswith(above)):
            running = hashlib.sha256(path[: max(down - 1, 0) * DIGEST].encode())
        running.update(path[max(down - 1, 0) * DIGEST : down * DIGEST].encode())
        above, last = path[: down * DIGEST], down
        keys[node] = running.digest()
    return keys


def _common_turns(a: str | None, b: str) -> int:
    """How many turns two paths share from the start; -1 without a first one."""
    if a is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST] == b[: middle * DIGEST] else (low, middle - 1)
    return low


def _borders(sorted_paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard with rows, how many turns it shares with the one before and the one after; -1 for none."""
    ends = sorted_paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = ends.select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    shared = F.udf(_common_turns, "int")("before", "first")
    rows = before.select("shard", shared.alias("shared")).orderBy("shard").collect()
    after = [r["shared"] for r in rows[1:]] + [-1]
    return {r["shard"]: (r["shared"], right) for r, right in zip(rows, after)}


def _hashes_of_parts(parts: DataFrame) -> DataFrame:
    """``key, ends_sha256`` from the ids of spine nodes, which stream through in order."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [running.hexdigest()]})

        for batch in batches:
            for next_key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if next_key != key:
                    if key is not None:
                        yield row()
                    key, running = next_key, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
        if key is not None:
            yield row()

    ordered = parts.repartition("key").sortWithinPartitions("key", "shard", "part").select("key", "ids")
    return ordered.mapInArrow(chain, "key binary, ends_sha256 string")


def _merged_spine(spine: DataFrame, parts: DataFrame) -> DataFrame:
    """One row a spine node, with the sums over its subtree.

    The shards' own sums leave spine nodes out, so these are added here. Those in the subtree
    of a node begin in its own first shard further down, or in a later shard before its last.
    """
    merged = spine.groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.min("shard").alias("first"), F.max("shard").alias("last"),
    )
    own = {"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}
    nodes = cut_lineage(merged.withColumns(own))
    deeper = Window.partitionBy("first").orderBy(F.desc("depth"))
    # One row a shard, so this window over all of them stays small. The root is in every shard.
    upto = Window.orderBy("shard")
    begun = nodes.groupBy(F.col("first").alias("shard")).agg(*[F.sum(c).alias(c) for c in own])
    each = spine.where("depth = 0").select("shard").join(begun, "shard", "left").na.fill(0, list(own))
    totals = each.select(
        "shard", *[F.sum(c).over(upto).alias(c) for c in own], *[(F.sum(c).over(upto) - F.col(c)).alias(f"{c}_before") for c in own]
    )
    totals = broadcast_if_small(cut_lineage(totals))
    placed = nodes.withColumns({f"{c}_below": F.sum(c).over(deeper) for c in own}).alias("n")
    joined = placed.join(totals.alias("b"), F.col("n.first") == F.col("b.shard"))
    joined = joined.join(totals.alias("e"), F.col("n.last") == F.col("e.shard"))

    def whole(name: str, column: str) -> Column:
        later = F.when(F.col("n.last") > F.col("n.first"), F.col(f"e.{column}_before") - F.col(f"b.{column}")).otherwise(0)
        return (F.col(f"n.{name}") + F.col(f"n.{column}_below") + later).alias(name)

    kept = [F.col(f"n.{c}").alias(c) for c in ("key", "parent_key", "depth", "conv_id", "n_convs", "n_children")]
    summed = joined.select(*kept, whole("n_leaves", "leaf"), whole("saved_tokens", "saved"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    hashed = summed.join(_hashes_of_parts(parts), "key", "left")
    return cut_lineage(hashed.withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: each conversation's turns in order, as joined digests and word counts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("step"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["step"].dataType)))
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.array_join("steps.digest", "").alias("path"), F.col("steps.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations: who shares it and what storing it once saves.

    ``turns`` holds ``conv_id, turn, role, text``; turns are taken in order, null first, equal
    ones in a fixed order, and a null role or text counts as empty. ``conversations`` may name
    further ones that have no turns; they belong to the root, the opening of no turns. Returns
    a row per opening: the smallest id of its conversations (``n_convs`` of them), its depth
    in turns, the smallest id of the opening above it, its direct continuations and the
    openings under it that nothing continues, the words saved in its subtree when each turn
    is stored once, and a digest of the ids of conversations that end with it. A null id is
    left out. Without conversations there are no rows; other columns play no part.
    """
    paths = cut_lineage(conversation_paths(turns, conversations).where("conv_id is not null"))
    shards = paths.select(F.ceil(F.sum(F.size("words") + 1) / SHARD_TURNS)).first()[0] or 1
    shards = max(shards, min(paths.sparkSession.sparkContext.defaultParallelism, -(-shards * SHARD_TURNS // 20_000)))
    # Ranges of path and id, so that a very common conversation is spread over shards as well.
    placed = paths.repartitionByRange(int(shards), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    placed = cut_lineage(placed.withColumn("shard", F.spark_partition_id()))
    borders = _borders(placed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            shard = table["shard"][0].as_py()
            words = np.concatenate([np.asarray(c.flatten(), dtype=np.int64) for c in table["words"].chunks])
            nodes = shard_nodes(shard, table["conv_id"].to_numpy(), table["path"].to_pylist(), words, *borders[shard])
            yield from nodes.to_batches(max_chunksize=50_000)

    nodes = cut_lineage(placed.select("shard", F.col("conv_id").cast("long").alias("conv_id"), "path", "words").mapInArrow(build, NODE_SCHEMA))
    spine = _merged_spine(nodes.where("key is not null and part is null"), nodes.where("part is not null"))
    above = broadcast_if_small(spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    result = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("key is null").select("conv_id", "parent_key", "parent_conv_id", *result).unionByName(
        spine.select("conv_id", "parent_key", F.lit(None).cast("long").alias("parent_conv_id"), *result)
    )
    parent = F.when(F.col("depth") > 0, F.coalesce("above", "parent_conv_id")).alias("parent_conv_id")
    return every.join(above, "parent_key", "left").select("conv_id", "depth", parent, *result[1:])
