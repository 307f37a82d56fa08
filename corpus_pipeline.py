"""From raw documents to a training mix, in stages that each store what they keep.

A stage takes ``(spark, docs, root)``: the documents that the stage before it kept, and
the folder of the tables that it may need besides. All but the last return the columns
of the documents. ``run`` writes each stage's result as Parquet and reads it back, so a
failure never costs more than one stage. Documents are judged by their id; those without
one pass the stages that drop documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.decontamination import contamination
from aerolake.llm.id_filter import rows_by_id
from aerolake.llm.mixture import mixed_copies
from aerolake.llm.pseudonyms import pseudonymise, session_key
from aerolake.llm.quality_model import quality_scores
from aerolake.llm.simhash import one_per_group
from aerolake.sources.storage import run_path
from aerolake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return rows_by_id(docs, quality_scores(docs, read_table(spark, root, "labels")).where("predicted = 0"), listed=False)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return one_per_group(docs, shingle=3, max_bits=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    return rows_by_id(docs, contamination(docs, read_table(spark, root, "benchmark")).where("contaminated"), listed=False)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms; the length, if there is one, follows the new text."""
    changed = pseudonymise(docs, session_key(spark))
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_copies(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix made from the documents under ``root``."""
    docs, folder = read_table(spark, root, "documents"), run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
