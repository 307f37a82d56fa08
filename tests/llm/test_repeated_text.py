"""Repeats against a plain search through a dictionary of all strings."""

from __future__ import annotations

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import repeated_text


def plain_removal(docs: dict[int, bytes], span: int) -> dict[int, tuple[int, int, bytes]]:
    first: dict[bytes, int] = {}
    for doc in sorted(docs):
        for at in range(len(docs[doc]) - span + 1):
            first.setdefault(docs[doc][at : at + span], doc)
    result = {}
    for doc, text in docs.items():
        gone = bytearray(len(text))
        for at in range(len(text) - span + 1):
            if first[text[at : at + span]] < doc:
                gone[at : at + span] = b"\1" * span
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        result[doc] = (sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return result


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: shared passages around the limit, copies, runs of one character, other scripts, empty ones."""
    rng = random.Random(6)

    def noise(size: int) -> str:
        return "".join(rng.choice("abcdefgh é") for _ in range(size))

    shared = [noise(size) for size in (30, 48, 49, 50, 51, 80, 400)]
    texts: list[str | None] = [None, "", "short", "x" * 49, "x" * 50, "x" * 20_000, "y" + "x" * 300, "é" * 200, "é" * 200]
    for _ in range(150):
        texts.append("".join(noise(rng.randrange(60)) + rng.choice(shared) for _ in range(rng.randrange(1, 6))))
        if rng.random() < 0.3:
            texts.append(texts[-1])
    rng.shuffle(texts)
    return {i * 3 - 50: text for i, text in enumerate(texts)}


@pytest.mark.parametrize("small", [False, True])
def test_matches_plain_search(spark, monkeypatch, small):
    if small:
        for name, size in [("SLICE", 700), ("CHUNK", 3000), ("LONGEST_RUN", 40)]:
            monkeypatch.setattr(repeated_text, name, size)
    texts = made_up_texts()
    rows = [(i, t, 7, "k") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, key string").repartition(3)
    expected = plain_removal({i: (t or "").encode() for i, t in texts.items()}, 50)
    found = repeated_text.without_repeats(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected[row["id"]], row["id"]
        assert row["n_bytes"] == len((texts[row["id"]] or "").encode())


def test_odd_tables(spark):
    same = "the same long passage stands in all of these documents, word for word"
    docs = spark.createDataFrame([(1, same), (1, same), (2, same), (None, same)], "doc_id long, text string")
    found = sorted((r["id"] or 0, r["n_removed"]) for r in repeated_text.without_repeats(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(same))]
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_equal_strings_have_equal_ranks():
    rng = np.random.default_rng(1)
    data = np.tile(rng.integers(0, 3, 300, dtype=np.uint8), 4)
    places = np.arange(len(data) - 50)
    ranks = repeated_text.string_ranks(data, places, 50)
    strings = [data[p : p + 50].tobytes() for p in places]
    assert len(set(zip(ranks.tolist(), strings))) == len(set(strings)) == len(set(ranks.tolist()))
    assert [s for _, s in sorted(zip(ranks.tolist(), strings))] == sorted(strings)


def test_a_part_of_a_shard_takes_little_memory():
    rng = np.random.default_rng(2)
    count, strings = repeated_text.CHUNK // 67, 18
    table = pa.table({
        "key": np.arange(count) // 3,
        "id": np.arange(count),
        "start": np.zeros(count, np.int64),
        "strings": np.full(count, strings, np.int32),
        "text": pa.array([rng.bytes(strings + 49) for _ in range(count)], pa.binary()),
    })
    tracemalloc.start()
    repeated_text.repeats(table, 50, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


def test_segments_leave_no_shuffle_files(spark):
    """The shuffle of all segments is larger than the texts, so it has to go once they are compared."""
    same = "this passage of more than fifty bytes stands in every one of the documents "
    docs = spark.createDataFrame([(i, f"{same}{i}") for i in range(40)], "id long, text string")
    docs = docs.select("id", docs.text.cast("binary").alias("text"))
    folder = Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    before = set(folder.rglob("shuffle_*.data"))
    repeated_text.repeated_ranges(docs, repeated_text.packed_texts(docs), 50)
    assert set(folder.rglob("shuffle_*.data")) <= before
