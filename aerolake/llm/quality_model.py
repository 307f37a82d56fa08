"""A document quality classifier: boosted trees over statistics of the whole text.

The statistics of all documents are taken in one pass and stored as a narrow table.
The trees are fitted on the labelled rows of that table and score all of it, so no
text is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import boosted_trees
from aerolake.sources.storage import cut_lineage
from aerolake.sources.tables import read_table

#: Labelled rows that the trees are fitted on, drawn by a hash of the id. More labels do not change the driver's load.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
THRESHOLD = 0.3

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "beyond_ascii",
    "white_space",
    "repeated_next",
    "distinct_words",
    "repeated_lines",
    "words_a_line",
)

# Kinds of bytes: 0 other, 1 a-z, 2 A-Z, 3 digit, 4 symbol, 5 exclamation or question mark, 6 punctuation, 7 white space, 8 beyond ASCII.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(
    (
        b"abcdefghijklmnopqrstuvwxyz",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b"#*$%&|<>{}[]\\^~_=+@/",
        b"!?",
        b".,;:'\"()-",
        b" \t\n\x0b\f\r",
        bytes(range(128, 256)),
    ),
    1,
):
    _KINDS[list(_bytes)] = _kind


def text_statistics(text: bytes) -> list[float]:
    """The values named by ``STATISTICS`` for one UTF-8 text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    count = len(words)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=9)
    solid = len(text) - kinds[7]
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        np.log1p(count),
        solid / count,
        kinds[2] / max(1, kinds[1] + kinds[2]),
        kinds[3] / solid,
        kinds[4] / solid,
        kinds[5] / solid,
        kinds[6] / solid,
        kinds[8] / solid,
        kinds[7] / len(text),
        sum(map(bytes.__eq__, words, words[1:])) / count,
        len(set(words)) / count,
        1 - len(set(lines)) / len(lines),
        count / len(lines),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, x``: the statistics of every row's whole text as an array; a null text counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py() or b"") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(rows, pa.list_(pa.float32()))], ["id", "x"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(convert, f"id {narrow.schema['id'].dataType.simpleString()}, x array<float>")


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Trees fitted on at most ``max_rows`` labelled documents.

    ``labels`` has ``id`` and ``label`` (1 good, 0 bad); null labels and ids without a
    document are left out. Without any label every document scores one half.
    """
    known = labels.where("label is not null").select("id", F.col("label").cast("double").alias("y"))
    drawn = statistics.join(known, "id").orderBy(F.xxhash64("id"), "id", "y").limit(max_rows).select("x", "y").toArrow()
    x = np.array(drawn["x"].to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    return boosted_trees.fit(x, drawn["y"].to_numpy())


def score_quality(statistics: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``id, score`` with the chance (0 to 1) that each document is good."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(boosted_trees.predict(model, x))], ["id", "score"])

    return statistics.mapInArrow(convert, f"id {statistics.schema['id'].dataType.simpleString()}, score double")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, held_out, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality``. A fifth of the ids is never learnt from,
    to measure the model on. Repeated rows are scored one by one; an empty table gives
    no rows; other columns play no part.
    """
    statistics = cut_lineage(document_statistics(docs))
    learnt = labels.where(~held_out("doc_id", 5, 0)).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scores = score_quality(statistics, fit_quality(statistics, learnt))
    return scores.select(
        "id", held_out("id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the label table."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.withColumnRenamed("id", "doc_id")
