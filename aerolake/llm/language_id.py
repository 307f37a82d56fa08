"""Language identification of whole texts with a byte network learnt from labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm import byte_network
from aerolake.llm.quality_model import held_out
from aerolake.sources.tables import read_table

#: Documents that each language is learnt from at most, drawn by a hash of the id.
DOCS_PER_LANGUAGE = 400
#: Windows taken from each of them, spread evenly over the text.
WINDOWS_PER_DOC = 6
#: Result for texts without a letter.
UNDETERMINED = "und"
#: Windows that are scored at once; bounds the memory that a very long text takes.
CHUNK = 4096

# Letters, and a few signs such as superscript digits that are told apart by isalpha().
_LETTER = re.compile(r"[^\W\d_]")
# Bytes that belong to letters: a-z, A-Z and everything beyond ASCII.
_LETTERS = np.zeros(256, np.float32)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = 1


def labelled_windows(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Byte windows, class numbers and languages of a bounded sample of ``docs`` (``doc_id, text, lang``).

    Rare languages are sampled as fully as frequent ones. Rows with a null language or
    a null or blank text teach nothing.
    """
    size = byte_network.WINDOW
    known = docs.where("lang is not null and trim(text) != ''")
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return np.zeros((0, size), np.uint8), np.zeros(0, np.int64), []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    # Twice the rows needed, so that the exact choice below has enough to choose from.
    limits = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, 2 * DOCS_PER_LANGUAGE / n) * (1 << 30)))])
    data = F.col("text").cast("binary")
    step = F.greatest(F.lit(1), F.octet_length("text") / WINDOWS_PER_DOC).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOC - 1)), lambda k: F.substring(data, k * step + 1, F.lit(size)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "pieces"))
    drawn = (
        known.select("lang", "doc_id", draw.alias("draw"), pieces.alias("pieces"))
        .where(F.col("draw") < limits[F.col("lang")])
        .withColumn("rank", rank)
        .where(F.col("rank") <= DOCS_PER_LANGUAGE)
        .orderBy("lang", "rank")
        .select("lang", "pieces")
        .collect()
    )
    names = sorted({r["lang"] for r in drawn})
    pairs = [(bytes(p), names.index(r["lang"])) for r in drawn for p in r["pieces"] if len(p)]
    windows = np.concatenate([byte_network.cut(p) for p, _ in pairs]) if pairs else np.zeros((0, size), np.uint8)
    return windows, np.array([c for _, c in pairs], np.int64), names


def predict_language(docs: DataFrame, model: byte_network.Model, names: list[str], id_col: str = "doc_id") -> DataFrame:
    """``id, lang_pred, score`` for every row of ``docs``, from all of its ``text``.

    The text is cut into windows, and each window's chances count by the letters in it.
    ``score`` is the mean chance of the language named. A text that is null or has no
    letter gives ``und`` with score 0, and so does every text if nothing was learnt.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((len(batch), max(1, len(names))))
            pending, owners, rows = [], [], 0

            def score() -> None:
                windows, owner = np.concatenate(pending), np.concatenate(owners)
                letters = _LETTERS.take(windows).sum(1)
                np.add.at(totals, owner, byte_network.predict(model, windows) * letters[:, None])

            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                if not names or text is None or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
                    continue
                windows = byte_network.cut(text.encode("utf-8", "replace"))
                for at in range(0, len(windows), CHUNK):
                    pending.append(windows[at : at + CHUNK])
                    owners.append(np.full(len(pending[-1]), i))
                    rows += len(pending[-1])
                    if rows >= CHUNK:
                        score()
                        pending, owners, rows = [], [], 0
            if pending:
                score()
            weight = totals.sum(1)
            best = totals.argmax(1)
            chance = np.where(weight > 0, totals.max(1) / np.maximum(weight, 1e-9), 0.0)
            found = [names[b] if w > 0 else UNDETERMINED for b, w in zip(best, weight)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(found, pa.string()), pa.array(np.clip(chance, 0, 1))], ["id", "lang_pred", "score"]
            )

    narrow = docs.select(F.col(id_col).alias("id"), "text")
    return narrow.mapInArrow(convert, f"id {narrow.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """``id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    A third of the ids is never learnt from, to measure the network on. The column
    ``lang`` is read for learning only. Repeated rows are judged one by one and an
    empty table gives no rows.
    """
    windows, classes, names = labelled_windows(docs.where(~held_out("doc_id", 3, 1)))
    model = byte_network.fit(windows, classes, len(names)) if names else {}
    return predict_language(docs, model, names).select("id", held_out("id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the documents' own labels."""
    return identify_languages(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
