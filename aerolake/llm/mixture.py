"""Mixing sources to target weights with whole documents.

A source's target, over its size, says how many copies of a document the mix should
hold on average. The whole part of that number is certain. The rest is a chance, and
Pareto order sampling decides it: each document gets a random rank, the odds of a
random number over the odds of its own chance, and the smallest ranks are taken. The
size of the sample is fixed in words, not left to luck. All documents of a source have
the same chance, whatever their length. Where
more than half of a source is wanted, the same draw says what to leave out. A document
longer than what is left of a target is passed over, and the draw goes on behind it
until no document fits any more.

The cut through each source's ranks is found digit by digit from sums, as in a radix
sort, so no source is ever sorted or gathered in one place, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.text import let, words
from aerolake.sources.sizing import broadcast_if_small
from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

#: Copies of a document that a mix may hold at most.
MOST_COPIES = 3
#: Bits of a rank that one pass over the ranks settles, and the number of passes.
DIGIT_BITS, PASSES = 12, 3
#: Every rank is below this.
RANKS = 1 << DIGIT_BITS * PASSES
#: Documents looked at one by one after each cut, before the next cut goes on behind them.
QUEUE = 100
#: Parts that a source's next documents are first looked for in, so that no task gets those of all others.
QUEUE_PARTS = 32


def source_targets(sizes: DataFrame, weights: Column, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size`` with one row a source.

    ``weights`` may use ``place``, the source's place in the order of code points from 0,
    null last. All sizes together are shared out by weight. A target stops at
    ``most_copies`` times its source's size, and what that leaves over is shared out
    again among the others. One window orders the sources, not the documents.
    """
    ordered = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    limits = ordered.withColumn("weight", weights.cast("double")).withColumn(
        "limit", (F.col("source_size") * most_copies).cast("double")
    )
    # Sources reach their limit in the order of limit over weight, as the level of all rises.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    below = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / F.sum(
        "weight"
    ).over(from_here)
    levels = limits.withColumn("level", level)
    # The first source below its limit has the level that holds for all such sources; later rows have less.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("free_level", F.max(free).over(everything)).select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("free_level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def _measures(id_col: str, seed: int) -> list[Column]:
    """``id, source, source_key, size, mark`` of a document; the mark is a hash of its id, or of its text if it has none."""
    mark = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), id_col))
    return [
        F.col(id_col).alias("id"),
        F.col("source"),
        _source_key().alias("source_key"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        mark.alias("mark"),
    ]


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _rank(mark: Column, chance: Column) -> Column:
    """A document's Pareto rank as a whole number of ``DIGIT_BITS * PASSES`` bits, the same in every run.

    The rank r of 0 to infinity is kept as r / (1 + r), which has the same order.
    """
    random = (F.pmod(mark, F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rank = (random / (1 - random)) / (chance / (1 - chance))
    return F.least(F.floor(rank / (1 + rank) * float(RANKS)), F.lit(RANKS - 1)).cast("long")


def _cut(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """``source_key, border, left``: what fits into ``need`` below rank ``border``, and what that leaves of it.

    Only ranks beyond ``after`` count, and only documents that are no longer than ``need``.
    """
    cut = needs.select("source_key", "after", "need", F.lit(0).cast("long").alias("border"), F.col("need").alias("left"))
    for step in range(PASSES):
        shift = DIGIT_BITS * (PASSES - 1 - step)
        inside = ranked.join(broadcast_if_small(cut), "source_key").where("rank > after and size <= need").where(
            F.shiftright("rank", shift + DIGIT_BITS) == F.shiftright("border", shift + DIGIT_BITS)
        )
        sums = inside.groupBy("source_key", "border", "left", F.shiftright("rank", shift).alias("digit")).agg(
            F.sum("size").alias("words")
        )
        # At most 2^DIGIT_BITS sums a source.
        upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("digit"))
        summed = sums.withColumn("upto", upto)
        over = summed.where(F.col("upto") > F.col("left")).groupBy("source_key").agg(
            F.min("digit").alias("digit"), F.min_by(F.col("upto") - F.col("words"), "digit").alias("taken")
        )
        past_all = (((F.shiftright("border", shift + DIGIT_BITS) + 1) * (1 << DIGIT_BITS)) * (1 << shift)).alias("end")
        whole = summed.groupBy("source_key").agg(F.max("upto").alias("whole"))
        cut = cut_lineage(
            cut.join(over, "source_key", "left").join(whole, "source_key", "left").select(
                "source_key",
                "after",
                "need",
                # Nothing goes beyond the need: all of this range is taken, and its end is the border.
                F.coalesce(F.col("digit") * (1 << shift), past_all).cast("long").alias("border"),
                (F.col("left") - F.coalesce("taken", "whole", F.lit(0))).alias("left"),
            )
        )
    return cut.select("source_key", "border", "left")


def _in_draw(rank: Column, size: Column) -> Column:
    """Whether the ``ranges`` and ``picks`` of a document's source take it."""
    ranged = F.exists("ranges", lambda r: (rank > r["after"]) & (rank < r["border"]) & (size <= r["need"]))
    return ranged | F.array_contains("picks", rank)


def _draw(ranked: DataFrame, needs: DataFrame) -> DataFrame:
    """``source_key, ranges, picks``: which ranks fill each source's ``need``, as far as documents fit.

    The outcome is that of going through a source in the order of rank and taking what
    still fits. Documents of equal rank are taken together or not at all.
    """
    drawn = needs.select(
        "source_key",
        F.lit(-1).cast("long").alias("after"),
        "need",
        F.array().cast("array<struct<after:bigint,border:bigint,need:double>>").alias("ranges"),
        F.array().cast("array<bigint>").alias("picks"),
    )
    while not ranked.join(broadcast_if_small(drawn), "source_key").where("rank > after and size <= need").isEmpty():
        cut = drawn.join(_cut(ranked, drawn), "source_key").select(
            "source_key",
            F.col("border").alias("after"),
            F.col("left").alias("need"),
            F.concat("ranges", F.array(F.struct("after", "border", "need"))).alias("ranges"),
            "picks",
        )
        cut = cut_lineage(cut)
        behind = (
            ranked.join(broadcast_if_small(cut.select("source_key", "after", "need")), "source_key")
            .where("rank > after and size <= need")
            .select("source_key", "rank", "size", F.pmod(F.xxhash64("rank"), F.lit(QUEUE_PARTS)).alias("part"))
        )
        for place in (["source_key", "part"], ["source_key"]):
            turn = F.rank().over(Window.partitionBy(*place).orderBy("rank"))
            behind = behind.withColumn("turn", turn).where(F.col("turn") <= QUEUE).drop("turn")
        queue = (
            behind.groupBy("source_key", "rank")
            .agg(F.sum("size").alias("size"))
            .groupBy("source_key")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("queue"))
        )
        fitting = F.aggregate(
            F.coalesce("queue", F.array().cast("array<struct<rank:bigint,size:bigint>>")),
            F.struct("after", "need", "picks"),
            lambda state, doc: F.struct(
                doc["rank"].alias("after"),
                F.when(doc["size"] <= state["need"], state["need"] - doc["size"]).otherwise(state["need"]).alias("need"),
                F.when(doc["size"] <= state["need"], F.concat(state["picks"], F.array(doc["rank"])))
                .otherwise(state["picks"])
                .alias("picks"),
            ),
        )
        drawn = cut_lineage(
            cut.join(queue, "source_key", "left")
            .select("source_key", "ranges", fitting.alias("f"))
            .select("source_key", "f.after", "f.need", "ranges", "f.picks")
        )
    # One more if the source then ends up closer to its target, though above it.
    closest = (
        ranked.join(broadcast_if_small(drawn), "source_key")
        .where((F.col("size") < 2 * F.col("need")) & ~_in_draw(F.col("rank"), F.col("size")))
        .groupBy("source_key", "rank", "need")
        .agg(F.sum("size").alias("size"))
        .where("size < 2 * need")
        .groupBy("source_key")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("need")), "rank"))["rank"].alias("last"))
    )
    picks = F.when(F.col("last").isNull(), F.col("picks")).otherwise(F.concat("picks", F.array("last")))
    return cut_lineage(drawn.join(closest, "source_key", "left").select("source_key", "ranges", picks.alias("picks")))


def _shares(sized: DataFrame, weights: Column, most_copies: int) -> DataFrame:
    """One row a source: its target, the copies all its documents get, and which ranks are drawn."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(totals, weights, most_copies).withColumn("source_key", _source_key()))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    per_source = targets.select(
        "source_key",
        "source_size",
        "target",
        # A target within a billionth of a whole number of copies is that number.
        F.floor(rate + 1e-9).cast("int").alias("whole"),
        F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("rest"),
    ).withColumns({"leave_out": F.col("rest") > 0.5, "drawn": F.least("rest", 1 - F.col("rest"))})
    open_rows = sized.join(broadcast_if_small(per_source), "source_key").where("rest > 0 and size > 0")
    ranked = cut_lineage(open_rows.select("source_key", "size", _rank(F.col("mark"), F.col("drawn")).alias("rank")))
    draws = _draw(ranked, per_source.where("rest > 0").selectExpr("source_key", "drawn * source_size as need"))
    return per_source.join(draws, "source_key", "left")


def _copies() -> Column:
    """Copies of a document, from its measures and its source's shares."""
    rank = _rank(F.col("mark"), F.col("drawn"))
    in_draw = let(rank, lambda r: F.coalesce(_in_draw(r, F.col("size")), F.lit(False)))
    extra = F.when((F.col("size") == 0) | (F.col("rest") == 0), False).otherwise(in_draw != F.col("leave_out"))
    return F.col("whole") + extra.cast("int")


def mix(
    docs: DataFrame, weights: Column, id_col: str = "doc_id", most_copies: int = MOST_COPIES, seed: int = 11
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``id, size, source_size, target, copies`` for every row of ``docs`` (its id,
    ``text`` and ``source``). The size is the number of words; a null text has none and
    is never taken more than its source's whole copies. ``weights`` is described at
    ``source_targets``. The choice depends on ids, sizes and sources only, and on the text
    where there is no id, so reruns and other partitionings agree. Rows that share id,
    source and size share their fate. An empty table gives no rows.
    """
    sized = cut_lineage(docs.select(*_measures(id_col, seed)))
    rows = sized.join(broadcast_if_small(_shares(sized, weights, most_copies)), "source_key")
    return rows.select("id", "size", "source_size", "target", _copies().alias("copies"))


def cycled_weights() -> Column:
    """Weights 1, 2, 3 over the sources in the order of their names, repeating."""
    return F.col("place") % 3 + 1


def mixed_copies(
    docs: DataFrame, weights: Column | None = None, id_col: str = "doc_id", most_copies: int = MOST_COPIES, seed: int = 11
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` takes it, with a column ``copy`` from 1.

    Each row's copies follow from the row and its source's shares, so the texts stay where they are.
    A column of ``docs`` that is called ``copy`` is replaced.
    """
    sized = cut_lineage(docs.select(*_measures(id_col, seed)))
    shares = _shares(sized, cycled_weights() if weights is None else weights, most_copies)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_measures(id_col, seed))
    counted = whole.join(broadcast_if_small(shares), "source_key").select("row", _copies().alias("copies"))
    each = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copy"]
    return counted.select(*columns, F.explode(each).alias("copy"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with cycled source weights takes from every document."""
    rows = mix(read_table(spark, root, "documents"), cycled_weights())
    return rows.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
