"""Winnowed matches against a search for every window of every item."""

from __future__ import annotations

import random
import re

import numpy as np

from aerolake.llm import decontamination as dc


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items):
    out = {}
    for doc, text in docs:
        words = split(text)
        hit, found = set(), set()
        for item, item_text in items:
            needle = split(item_text)
            size = min(13, len(needle))
            for i in range(len(needle) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == needle[i : i + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def made_up_tables():
    """Invented items and documents: shared spans around the limit, short and repeated items, odd characters."""
    rng = random.Random(4)
    draw = lambda n, kinds=300: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    items = [(i, " ".join(draw(rng.randint(14, 60)))) for i in range(12)]
    items += [(20, "tiny item"), (21, "Été ß x9"), (22, None), (23, "--"), (24, items[3][1]), (25, " ".join(draw(12))), (26, "a b a b a b a b a b a b a b a b")]
    docs = [(0, None), (1, ""), (2, "tiny, ITEM tiny item"), (3, "a b " * 20), (4, "été ß x9 Été SS x9 Été ß X9"), (5, "tiny\0item")]
    for i in range(6, 60):
        item = split(rng.choice(items[:12])[1])
        span = rng.choice([11, 12, 13, 14, 30])
        at = rng.randrange(len(item))
        docs.append((i, "; ".join(draw(rng.randint(0, 60)) + [w.upper() for w in item[at : at + span]] + draw(rng.randint(0, 200)))))
    docs.append((60, items[17][1] + " end"))
    docs.append((61, " ".join(draw(30_000) + split(items[5][1]) + draw(100))))
    return docs, items


def test_every_shared_span_is_found(spark, monkeypatch):
    monkeypatch.setattr(dc, "CHUNK", 5000)
    docs, items = made_up_tables()
    d = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_words int, item string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in dc.contamination(d, b).collect()}
    assert got == brute(docs, items)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    assert dc.contamination(d.limit(0), b).count() == 0
    row = dc.contamination(d, b.limit(0)).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (3, 0, [], False)


def test_equal_windows_have_a_common_fingerprint():
    rng = np.random.default_rng(0)
    shared = rng.integers(0, 2**63, 13, dtype=np.uint64)
    for _ in range(50):
        sides = [rng.integers(0, 2**63, int(rng.integers(0, 9)), dtype=np.uint64) for _ in range(4)]
        kept = []
        for left, right in (sides[:2], sides[2:]):
            runs = dc.run_hashes(np.concatenate([left, shared, right]), dc.GRAM)
            kept.append(set(dc.winnowed(runs, dc.SPAN - dc.GRAM + 1).tolist()))
        assert kept[0] & kept[1] & set(dc.run_hashes(shared, dc.GRAM).tolist())


def test_repetitive_texts_and_shared_templates(spark):
    """Invented texts: one word over and over, and items that share a long beginning."""
    opening = " ".join(f"t{i}" for i in range(40))
    items = [(0, "0 " * 10_000)] + [(i, f"{opening} case {i}") for i in range(1, 1001)]
    docs = [(0, "0 " * 100_000), (1, f"so {opening} then"), (2, "0 " * 12), (3, "0 " * 12 + "1 " + "0 " * 13)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    passages = dc.shared_passages(d, b)[1]
    assert passages.where("id = 1").count() == 40 - dc.SPAN + 1
    got = {r["id"]: (r["n_hit"], len(r["items"])) for r in dc.contamination(d, b).collect()}
    assert got == {0: (100_000, 1), 1: (40, 1000), 2: (0, 0), 3: (13, 1)}
