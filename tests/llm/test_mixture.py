"""The mix against repeated sharing of the excess, and against its targets."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.llm import mixture


def shared_out(sizes: dict) -> dict:
    """Targets by sharing the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > 3 * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: 3.0 * sizes[s] for s in over}


def made_up_documents(seed, sources=("b", "a", "é", "", None, "z", "tiny", "none")):
    """Invented documents: one source holds a third of them, one a few words, one only null texts."""
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        source = "b" if rng.random() < 0.3 else rng.choice(sources[:6])
        size = int(rng.paretovariate(1.2) * 10) % 4000
        rows.append((i, "w " * size if rng.random() > 0.02 else None, source))
    rows += [(9000, "three small words", "tiny"), (9001, None, "none")]
    return rows


def test_targets_and_words_taken(spark):
    rows = made_up_documents(1)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    got = {r["id"]: r for r in mixture.mix(docs, mixture.cycled_weights()).collect()}
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        size = len((text or "").split())
        assert got[i]["size"] == size and 0 <= got[i]["copies"] <= 3
        sizes[source] += size
        taken[source] += size * got[i]["copies"]
    for source, target in shared_out(sizes).items():
        own = [got[i] for i, _, s in rows if s == source]
        assert all(abs(r["target"] - target) < 1e-6 * (1 + target) and r["source_size"] == sizes[source] for r in own)
        assert abs(taken[source] - target) <= max(2, 0.02 * target), source
    again = {r["id"]: r["copies"] for r in mixture.mix(docs.repartition(7), mixture.cycled_weights()).collect()}
    assert again == {i: r["copies"] for i, r in got.items()}


def test_short_documents_make_up_for_long_ones_that_do_not_fit(spark):
    """Invented sizes: a few documents are longer than thousands of others together."""
    sizes = [(i, 40_000 if i % 1000 == 7 else 20, source) for source in "ab" for i in range(5000)]
    docs = spark.createDataFrame(sizes, "n long, words int, source string").selectExpr(
        "concat(source, n) as doc_id", "repeat('w ', words) as text", "source"
    )
    for seed in (1, 2, 3):
        taken = mixture.mix(docs, mixture.cycled_weights(), seed=seed).selectExpr("target", "size * copies as words")
        got = taken.groupBy("target").sum("words").collect()
        assert len(got) == 2 and all(abs(r["target"] - r["sum(words)"]) <= 10 for r in got), (seed, got)


def test_length_does_not_change_the_chance(spark):
    """Invented sizes: as many short documents as long ones, in sources that need 1.33 and 0.67 copies of each."""
    docs = spark.range(80_000).selectExpr(
        "id as doc_id", "repeat('w ', if(id % 4 < 2, 2, 60)) as text", "if(id % 2 = 0, 'a', 'b') as source"
    )
    means = mixture.mix(docs, mixture.cycled_weights()).groupBy("target").pivot("size", [2, 60]).avg("copies").collect()
    assert len(means) == 2 and all(abs(r["2"] / r["60"] - 1) < 0.03 for r in means), means


def test_draw_equals_a_walk_through_the_ranks(spark):
    """Invented ranks and sizes: take what still fits in the order of rank, then one more if that ends closer."""
    rng = random.Random(5)
    needs = {"=a": 5000.0, "=b": 77.5, "=c": 40_000.0, "=d": 0.4}
    rows = [(rng.choice("abcd"), int(rng.paretovariate(0.9) * 4) % 3000 + 1, rank) for rank in rng.sample(range(mixture.RANKS), 2000)]
    ranked = spark.createDataFrame([("=" + s, size, rank) for s, size, rank in rows], "source_key string, size long, rank long")
    drawn = mixture._draw(ranked, spark.createDataFrame(list(needs.items()), "source_key string, need double"))
    taken = ranked.join(drawn, "source_key").where(mixture._in_draw(F.col("rank"), F.col("size")))
    got = {(r["source_key"], r["rank"]) for r in taken.collect()}
    for key, need in needs.items():
        walk, left = set(), need
        for rank, size in sorted((r, n) for s, n, r in rows if "=" + s == key):
            if size <= left:
                walk.add(rank)
                left -= size
        more = [(abs(n - left), r) for s, n, r in rows if "=" + s == key and r not in walk and n < 2 * left]
        assert {r for k, r in got if k == key} == walk | ({min(more)[1]} if more else set()), key


def test_mixed_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b", "y"), (3, None, "y"), (None, "a b c", "y"), (None, "d", "x")], "doc_id long, text string, source string")
    rows = mixture.mixed_copies(docs)
    assert rows.columns == ["doc_id", "text", "source", "copy"]
    counts = mixture.mix(docs, mixture.cycled_weights()).collect()
    assert rows.count() == sum(r["copies"] for r in counts)
    without_id = sum(r["copies"] for r in counts if r["id"] is None)
    assert rows.where("doc_id is null").count() == without_id > 0
    assert mixture.mix(docs.limit(0), mixture.cycled_weights()).count() == 0
