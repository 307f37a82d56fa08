"""SimHash groups against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from aerolake.llm import simhash


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            near = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            if near < label[i]:
                label[i], changed = near, True
    return label


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented texts: unrelated ones, copies, near copies, odd white space, empty and null."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "two words", "a b c", "A B\x0bC", "é É x y"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(40, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            changed = list(base)
            changed[rng.randrange(len(base))] = "other"
            texts.append("  ".join(changed))
    texts.append(" ".join(rng.choice(words) for _ in range(70_000)))
    return [(100 - i if i < 50 else i + 100, t) for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fingerprint int, id string")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = brute_components(prints, 3)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["id"]: r["component_id"] for r in got} == expected
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted((r["id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert [r["doc_id"] for r in simhash.one_per_group(docs).collect()] == [1]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_every_close_pair_meets_in_a_shard(dense, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 3 if dense else 700, dtype=np.uint64)
    prints = [base]
    for _ in range(700 if dense else 3):
        flips = np.zeros(len(base), np.uint64)
        for _ in range(3):
            flips |= np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)
        prints.append(base ^ flips)
    prints = np.unique(np.concatenate(prints))
    met = set()
    for half in simhash.HALVES:
        shards, dealt = simhash.deal_to_shards(simhash.shard_tree(prints, len(prints), half, 3), prints)
        for shard in np.unique(shards):
            here = dealt[shards == shard]
            i, j = np.nonzero(np.bitwise_count(here[:, None] ^ here[None, :]) <= 3)
            met |= set(zip(here[i].tolist(), here[j].tolist()))
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert set(zip(prints[i].tolist(), prints[j].tolist())) == met


def test_large_shard_is_dealt_again_without_losing_a_link(monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 64)
    monkeypatch.setattr(simhash, "SAMPLE_ROWS", 500)
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base[:300] ^ np.uint64(0b111), base[:100] ^ (np.uint64(1) << np.uint64(40))]))
    found = set()
    for half in simhash.HALVES:
        a, b = simhash.links_of_shard(prints, half, 3)
        assert (np.bitwise_count(a ^ b) <= 6).all()
        found |= {frozenset(pair) for pair in zip(a.tolist(), b.tolist())}
    groups = {p: p for p in prints.tolist()}

    def root(p):
        while groups[p] != p:
            p = groups[p]
        return p

    for a, b in found:
        groups[root(a)] = root(b)
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert all(root(a) == root(b) for a, b in zip(prints[i].tolist(), prints[j].tolist()))
    assert len({root(p) for p in groups}) == 3000
