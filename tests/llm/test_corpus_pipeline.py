"""What each stage keeps, on invented documents without ids, without lengths and with a column named copy."""

from __future__ import annotations

import corpus_pipeline as cp
from aerolake.llm import id_filter


def test_rows_picked_by_id_equal_a_plain_filter(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "BITMAP_BITS", 4096)
    docs = spark.range(3000).selectExpr("if(id % 100 = 7, null, id) as doc_id", "id as hit0", "'x' as cell0")
    ids = spark.range(0, 6000, 3).union(spark.range(0, 9, 3))
    kept = {n for n in range(3000) if n % 100 == 7 or n % 3}
    for most in (12, 1):
        monkeypatch.setattr(id_filter, "MOST_BITMAPS", most)
        for listed in (False, True):
            rows = id_filter.rows_by_id(docs, ids, listed)
            assert rows.columns == docs.columns
            got = [r["hit0"] for r in rows.collect()]
            assert len(got) == len(set(got)) and set(got) == (set(range(3000)) - kept if listed else kept)
    assert id_filter.rows_by_id(docs, ids.limit(0), False).count() == 3000


def test_stages_keep_what_they_should(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    long = " ".join(f"word{i}" for i in range(300))
    texts = [(1, long), (2, long), (3, f"see {item}"), (4, "mail x@y.org about the meeting"), (None, f"no id {item}"), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "a", 5) for i, t in texts], "doc_id long, text string, source string, copy int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    once = cp.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert once.columns == docs.columns
    assert {r["doc_id"] for r in once.collect()} == {1, 3, 4, None, 6}
    clean = cp.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {1, 2, 4, None, 6, 7}
    private = cp.replace_personal_data(spark, docs, str(tmp_path))
    assert private.columns == docs.columns
    changed = {r["doc_id"] for r in private.collect() if r["text"] != dict(texts)[r["doc_id"]]}
    assert changed == {4}
    mixed = cp.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert sorted(r["copy"] for r in mixed.collect()) == [1] * len(texts)
