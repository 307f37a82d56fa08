"""Connected components against a union-find on small graphs."""

from __future__ import annotations

import random

from aerolake.llm.components import connected_components


def expected_components(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a)
        label.setdefault(b, b)
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_chains_stars_loops_and_repeats(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    star = [(500, i) for i in range(501, 560)] + [(900, 500)]
    edges = chain + star + [(7, 7), (3, 2), (2, 3), (2, 3), (-5, 3)]
    df = spark.createDataFrame(edges + [(None, 4), (4, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected_components(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
