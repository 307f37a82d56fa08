"""Quality rules as a ledger: every rule is evaluated once, and policies are read off the stored bits.

A ledger row holds what was measured on a document and a bitmask of the rules it
fails. Choosing other rules later, comparing two policies or asking what a single
rule costs needs only bit operations on the ledger, never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import WHITE_SPACE, let, words
from aerolake.sources.tables import read_table

SYMBOL = "[#*$%&|<>]"
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\u3000-\u303F\u30FC\uFF00-\uFF65]"
#: Words in a run that counts as repeated when it is found again.
RUN = 5

#: Rules in the order of their bits; each is true for a document that fails it. Append only: stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "n_dup_lines >= 2 and 10 * n_dup_lines > 3 * n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or spaced_chars > 20 * n_spaced_words)",
}

#: Policies by version: the rules that a kept document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "strict-1": tuple(RULES),
}


def repeated_word_count(word_list: Column, run: int = RUN) -> Column:
    """Words that lie in a run of ``run`` words found twice or more, its first occurrence included.

    Runs are compared by a 64-bit hash. Only texts that hold a repeated run pay
    for sorting them.
    """

    def covered(starts: Column) -> Column:
        """Words under the runs that begin at ``starts`` (ascending), overlaps counted once."""
        first = F.struct(F.lit(0).alias("until"), F.lit(0).alias("count"))
        return F.aggregate(
            starts,
            first,
            lambda seen, at: F.struct(
                (at + run).alias("until"), (seen["count"] + F.least(F.lit(run), at + run - seen["until"])).alias("count")
            ),
            lambda seen: seen["count"],
        )

    def repeated_starts(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run_hash, at: F.struct(run_hash.alias("run"), at.alias("at"))))
        return let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda here, i: F.struct(
                                here["at"].alias("at"),
                                (
                                    F.coalesce(F.get(p, i - 1)["run"] == here["run"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["run"] == here["run"], F.lit(False))
                                ).alias("again"),
                            ),
                        ),
                        lambda x: x["again"],
                    ),
                    lambda x: x["at"],
                )
            ),
        )

    def count(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - run),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(run)]),
        )
        return let(
            runs,
            lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(repeated_starts(r))),
        )

    hashed = F.transform(word_list, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.when(F.size(h) < run, F.lit(0)).otherwise(count(h)))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failed`` (one bit a rule, in the order of ``RULES``) for every row of ``docs``.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words``,
    ``n_capitals`` (A-Z), ``n_spaced_words`` and ``spaced_chars`` (words and their length
    without what is written in scripts that have no spaces) and ``failed``. A null text has no words. Repeated rows
    are judged one by one; an empty table gives no rows.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    spaced = F.when(
        text.rlike(UNSPACED),
        let(
            words(F.regexp_replace(text, UNSPACED + "+", " ")),
            lambda w: F.struct(F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars")),
        ),
    )
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    per_line = let(lines, lambda kept: F.struct(F.size(kept).alias("n"), F.size(F.array_distinct(kept)).alias("unlike")))
    measured = narrow.select(
        id_col,
        let(
            words(F.col("_text")),
            lambda w: F.struct(
                F.size(w).alias("n"),
                F.char_length(F.array_join(w, "")).alias("chars"),
                repeated_word_count(w).alias("again"),
            ),
        ).alias("_w"),
        per_line.alias("_l"),
        spaced.alias("_s"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    counts = measured.select(
        id_col,
        F.col("_w.n").cast("long").alias("n_words"),
        F.col("_w.chars").cast("long").alias("word_chars"),
        "n_symbols",
        F.col("_l.n").cast("long").alias("n_lines"),
        (F.col("_l.n") - F.col("_l.unlike")).cast("long").alias("n_dup_lines"),
        F.col("_w.again").cast("long").alias("n_repeat_words"),
        "n_capitals",
        F.coalesce("_s.n", "_w.n").cast("long").alias("n_spaced_words"),
        F.coalesce("_s.chars", "_w.chars").cast("long").alias("spaced_chars"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return counts.withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: Column | str = "failed") -> Column:
    """Whether a ledger row fails none of the rules of ``policy``."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """One row a rule of ``policy``: documents that fail it, and documents that would stay without it.

    Columns ``rule``, ``failed``, ``only_this_rule``, ``documents``. Counted in one
    aggregation of the stored bits; an empty ledger gives zeros.
    """
    names, mask = list(RULES), policy_mask(policy)
    under = F.col("failed").bitwiseAND(F.lit(mask).cast("long"))
    sums = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << names.index(rule)).cast("long")
        sums += [F.count_if(under.bitwiseAND(bit) != 0).alias(f"{rule}_failed"), F.count_if(under == bit).alias(f"{rule}_only")]
    total = ledger_rows.agg(F.count(F.lit(1)).alias("documents"), *sums)
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_only").alias("only_this_rule"))
        for r in POLICIES[policy]
    ]
    return total.select("documents", F.inline(F.array(*rows))).select("rule", "failed", "only_this_rule", "documents")


def document_rule_ledger(spark: SparkSession, root: str, policy: str = "strict-1") -> DataFrame:
    """The rule ledger of every document with the verdicts of the base policy and of ``policy``."""
    rows = ledger(read_table(spark, root, "documents"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(policy)).alias("kept"),
        "failed",
        "n_lines",
        "n_capitals",
    )
