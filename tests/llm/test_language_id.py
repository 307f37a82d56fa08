"""The byte network on texts it has not seen, and its gradient-free path against a plain loop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm import byte_network, language_id
from aerolake.sources.tables import read_table


def test_prediction_equals_plain_loop():
    rng = np.random.default_rng(3)
    windows = rng.integers(0, 256, (5, byte_network.WINDOW), dtype=np.uint8)
    model = byte_network.fit(windows, np.array([0, 1, 2, 1, 0]), 3, epochs=2)
    got = byte_network.predict(model, windows)
    for window, chances in zip(windows, got):
        pooled = []
        for tables in model["tables"]:
            places = range(len(window) - len(tables) + 1)
            pooled += [max(sum(t[window[p + k], f] for k, t in enumerate(tables)) for p in places) for f in range(byte_network.FILTERS)]
        scores = np.maximum(pooled, 0) @ model["weights"] + model["bias"]
        assert np.allclose(chances, np.exp(scores) / np.exp(scores).sum(), atol=1e-4)


def test_unseen_documents(spark, mid_root):
    docs = read_table(spark, mid_root, "documents")
    found = language_id.identify_languages(docs)
    unseen = found.where("held_out").join(docs, F.col("id") == F.col("doc_id")).collect()
    right = np.mean([r["lang_pred"] == r["lang"] for r in unseen])
    assert len(unseen) > 200 and right > 0.97


def test_odd_rows(spark):
    # Texts made up for the test: two invented languages, texts without letters, and a very long one.
    rows = [(i, ("aba oba iba " if i % 2 else "xyx zyz wyw ") * 9, "one" if i % 2 else "two") for i in range(60)]
    rows += [(100, None, "one"), (101, "", None), (102, "12 _ 3! ²", "two"), (None, "aba oba", None), (103, "xyx zyz " * 400_000, None)]
    rows += [(100, None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["id"]: r["lang_pred"] for r in got}
    assert [by_id[i] for i in (100, 101, 102, 103)] == ["und", "und", "und", "two"]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language_id.identify_languages(docs.limit(0)).count() == 0
    unlabelled = language_id.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}
