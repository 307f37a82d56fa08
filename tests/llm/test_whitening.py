"""Whitening against numpy on the same vectors, with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from aerolake.llm.whitening import whitened

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("scale", [1.0, 3e7])
def test_matches_numpy(spark, scale):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * scale + 7).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(good)] + [(i + 1000, v.tolist(), "b") for i, v in enumerate(good[:40])]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [NAN] * 5, [1.0, 2.0, INF, 4.0, 5.0]]
    rows += [(5000 + i, v, "odd") for i, v in enumerate(odd)]
    found = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string"), components=4).collect()
    assert {(r["id"], r["component"]) for r in found} == {(i, c) for i, *_ in rows[:340] for c in (1, 2, 3, 4)}
    assert len(found) == 340 * 4

    steps = np.floor(np.array([v for _, v, _ in rows[:340]], np.float64) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.astype(object).sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    deviation = ((steps.astype(object) * n - sums) ** 2).sum(1)
    got = np.zeros((340, 4))
    place = {i: at for at, (i, *_) in enumerate(rows[:340])}
    for r in found:
        got[place[r["id"]], r["component"] - 1] = r["whitened"]
        exact = deviation[place[r["id"]]]
        assert r["n"] == n and r["deviation"] == (exact if exact < 2**63 else None)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    expected = (steps - (sums / n).astype(float)) @ axes[:, :4] / np.sqrt(values[:4])
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got * signs, expected, atol=1e-6)


def test_nothing_that_varies(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened(same).count() == 0
    assert whitened(same.limit(0)).count() == 0
    # Two vectors differ along one axis only.
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted((r["id"], r["component"], abs(round(r["whitened"], 9))) for r in whitened(line).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]
