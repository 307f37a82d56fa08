"""Arrival delay risk: the chance that a flight arrives 15 or more minutes late.

A logistic regression over facts known before departure only: carrier,
origin and destination airports, scheduled departure and arrival hours,
month, day of week and distance. Delays, actual times, causes and the label
itself never enter the features. Training and scoring are Spark ML stages, so
both run distributed; airport codes become sparse one-hot vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.numbers import decimal_text_to_double, decimal_text_to_int, iso_text_to_date
from aerolake.schemas import FLIGHT_KEY

CATEGORICAL = ["carrier", "origin_airport", "dest_airport", "dep_hour", "arr_hour", "month_of_year", "weekday"]
NUMERIC = ["log_distance"]


def labelled_flights(raw: DataFrame) -> DataFrame:
    """Flights that flew and arrived (not cancelled, not diverted) with a known 15-minute label."""
    typed = raw.select(
        *FLIGHT_KEY,
        "source_file",
        iso_text_to_date(F.col("FlightDate")).alias("flight_date"),
        F.upper(F.col("IATA_CODE_Reporting_Airline")).alias("carrier"),
        F.col("Origin").alias("origin_airport"),
        F.col("Dest").alias("dest_airport"),
        decimal_text_to_int(F.col("CRSDepTime")).alias("crs_dep"),
        decimal_text_to_int(F.col("CRSArrTime")).alias("crs_arr"),
        decimal_text_to_double(F.col("Distance")).alias("distance"),
        decimal_text_to_int(F.col("Cancelled")).alias("cancelled"),
        decimal_text_to_int(F.col("Diverted")).alias("diverted"),
        decimal_text_to_int(F.col("ArrDel15")).alias("arr_del15"),
    )
    kept = typed.filter(
        F.coalesce(F.col("cancelled") != 1, F.lit(True))
        & F.coalesce(F.col("diverted") != 1, F.lit(True))
        & F.col("arr_del15").isNotNull()
    )
    return kept.select(
        *FLIGHT_KEY,
        "source_file",
        "flight_date",
        (F.col("arr_del15") == 1).cast("double").alias("label"),
        F.coalesce(F.col("carrier"), F.lit("?")).alias("carrier"),
        F.coalesce(F.col("origin_airport"), F.lit("?")).alias("origin_airport"),
        F.coalesce(F.col("dest_airport"), F.lit("?")).alias("dest_airport"),
        F.coalesce((F.floor(F.col("crs_dep") / 100) % 24).cast("string"), F.lit("?")).alias("dep_hour"),
        F.coalesce((F.floor(F.col("crs_arr") / 100) % 24).cast("string"), F.lit("?")).alias("arr_hour"),
        F.coalesce(F.month("flight_date").cast("string"), F.lit("?")).alias("month_of_year"),
        F.coalesce(F.dayofweek("flight_date").cast("string"), F.lit("?")).alias("weekday"),
        F.log1p(F.coalesce(F.col("distance"), F.lit(0.0))).alias("log_distance"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Index and one-hot the categorical facts, assemble, and fit a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit(train: DataFrame) -> PipelineModel:
    return risk_pipeline().fit(train)


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Flights with ``delay_probability``, the model's chance of a 15-minute arrival delay."""
    scored = model.transform(flights)
    return scored.withColumn("delay_probability", vector_to_array(F.col("probability")).getItem(1))


def evaluate(scored: DataFrame) -> DataFrame:
    """One row of figures: area under the ROC curve, mean probability, label rate, rows."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    stats = scored.agg(
        F.avg("delay_probability").alias("mean_probability"),
        F.avg("label").alias("label_rate"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stats.select(F.lit(auc).alias("area_under_roc"), "mean_probability", "label_rate", "rows")
