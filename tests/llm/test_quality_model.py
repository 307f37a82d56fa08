"""Boosted trees on known functions, and the document classifier on labelled texts it has not seen."""

from __future__ import annotations


import numpy as np
from pyspark.sql import functions as F

from aerolake.llm import boosted_trees, quality_model
from aerolake.sources.tables import read_table


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:3000], y[:3000])
    assert ((boosted_trees.predict(model, x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_flat_walk_equals_walking_each_tree():
    rng = np.random.default_rng(2)
    x = rng.random((300, 3)).astype(np.float32)
    model = boosted_trees.fit(x, (x.sum(1) > 1.5).astype(float), trees=7, depth=3)
    for row, got in zip(x, boosted_trees.predict(model, x)):
        total = float(model["base"])
        for t in range(7):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[model["feature"][t, node]] > model["border"][t, node] else 1)
            total += model["leaf"][t, node - 7]
        assert abs(got - 1 / (1 + np.exp(-total))) < 1e-9


def test_odd_training_sets():
    x = np.ones((10, 2))
    assert np.allclose(boosted_trees.predict(boosted_trees.fit(x[:0], np.zeros(0)), x), 0.5)
    assert (boosted_trees.predict(boosted_trees.fit(x, np.ones(10)), x) > 0.9).all()


def test_unseen_documents(spark, mid_root):
    docs, labels = read_table(spark, mid_root, "documents"), read_table(spark, mid_root, "labels")
    scores = quality_model.quality_scores(docs, labels)
    assert scores.count() == docs.count()
    unseen = scores.where("held_out").join(labels, F.col("id") == F.col("doc_id")).collect()
    right = np.mean([r["predicted"] == r["quality"] for r in unseen])
    assert len(unseen) > 50 and right > 0.9


def test_null_empty_and_repeated_rows(spark):
    # Texts made up for the test, the last one very long.
    rows = [(1, None, 5), (2, "", 5), (3, " \n", 5), (3, " \n", 5), (None, "a word", 5), (4, "long text " * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (99, 0)], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert quality_model.quality_scores(docs.limit(0), labels.limit(0)).count() == 0
