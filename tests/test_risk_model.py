"""The arrival delay risk model ranks held-out flights better than chance and is calibrated."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aerolake.operators import risk_model
from aerolake.plans.model_jobs import arrival_delay_risk_model
from aerolake.schemas import FLIGHT_KEY


def test_held_out_year_quality(spark, mid_root):
    scored = arrival_delay_risk_model(spark, mid_root)
    assert scored.columns == [*FLIGHT_KEY, "source_file", "delay_probability"]
    raw = spark.read.parquet(f"{mid_root}/ontime_raw.parquet")
    labelled = risk_model.labelled_flights(raw).filter(F.year("flight_date") == 2022)
    assert scored.count() == labelled.count()
    assert scored.filter((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0
    # Score and label side by side, from the same rows.
    model_rows = risk_model.score(risk_model.fit(risk_model.labelled_flights(raw).filter(F.year("flight_date") < 2022)), labelled)
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(model_rows)
    mean_p, rate = model_rows.agg(F.avg("delay_probability"), F.avg("label")).first()
    assert auc >= 0.58
    assert abs(mean_p - rate) <= 0.05


def test_features_use_only_pre_departure_facts():
    pipeline = risk_model.risk_pipeline()
    assembler = pipeline.getStages()[-2]
    used = set(assembler.getInputCols())
    for banned in ["ArrDelayMinutes", "DepDelay", "ArrDel15", "CarrierDelay", "label"]:
        assert not any(banned.lower() in c.lower() for c in used)
