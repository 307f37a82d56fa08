"""The rule ledger against a plain count of each measurement."""

from __future__ import annotations

import random
import re
from collections import Counter

from aerolake.llm import quality_rules as rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def made_up_texts():
    """Invented texts with repeated runs and lines, odd white space, symbols, and one very long text."""
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "one\x0btwo three four", "a b c d e a b c d e", "x " * 30, "é|ß <<>> 𝒳 # \n\n é|ß"]
    for _ in range(60):
        some = [rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.randint(1, 60))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in some))
    texts += ["same line here\n" * 4 + "other", "SHOUTING ALL THE WAY THROUGH THIS TEXT WITH TEN WORDS OR MORE"]
    texts.append(" ".join(str(rng.randint(0, 200)) for _ in range(100_000)))
    return texts


def test_measurements(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in rules.ledger(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text), i


def test_word_length_where_scripts_have_no_spaces(spark):
    lines = [f"第{i}天我们沿着河边慢慢走，看见许多鸟儿在水面上飞来飞去，大家都觉得非常高兴。" for i in range(12)]
    thai = [f"วันที่{i}เราเดินเล่นริมแม่น้ำและเห็นนกมากมายบินอยู่เหนือผิวน้ำ" for i in range(12)]
    texts = ["\n".join(lines), "\n".join(thai), "\n".join(line + "x" * 50 for line in lines), "x" * 50 + " y" * 1, ("x" * 30 + " ") * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rules.ledger(docs).orderBy("doc_id").collect()
    bit = 1 << list(rules.RULES).index("odd_word_length")
    assert [r["failed"] & bit != 0 for r in rows] == [False, False, True, True, True]
    assert [r["failed"] for r in rows[:2]] == [0, 0]


def test_policies_and_ablation(spark):
    plain = "ten quite common words make up this rather short text here"
    texts = [plain, plain, "too short", "### " + plain + " ***** $$$$$", plain.upper(), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rules.ledger(docs)
    kept = [r[0] for r in rows.where(rules.passes("strict-1")).select("doc_id").collect()]
    assert sorted(kept) == [0, 1]
    assert rows.where(rules.passes("base-1")).count() == 4
    cost = {r["rule"]: (r["failed"], r["only_this_rule"], r["documents"]) for r in rules.ablation(rows, "strict-1").collect()}
    assert cost["few_words"] == (2, 2, 6)
    assert cost["many_symbols"] == (1, 1, 6)
    assert cost["mostly_capitals"] == (1, 1, 6)
    empty = rules.ablation(rules.ledger(docs.limit(0)), "base-1").collect()
    assert [r["failed"] for r in empty] == [0, 0]
