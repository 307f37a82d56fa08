"""Arrival delay risk model job: train on past years, score the last, keep model and figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import risk_model
from aerolake.schemas import FLIGHT_KEY
from aerolake.sources.sinks import write_overwrite
from aerolake.sources.storage import cut_lineage, table_path
from aerolake.sources.tables import ontime_raw


def arrival_delay_risk_model(
    spark: SparkSession, root: str, train_years: tuple[int, ...] = (2020, 2021), score_year: int = 2022
) -> DataFrame:
    """Fit on flights of ``train_years``, score every flight of ``score_year``.

    The fitted pipeline is saved under ``models/arrival_delay_risk`` and the
    evaluation figures (area under ROC, mean probability, label rate) under
    ``models/arrival_delay_risk_evaluation``.
    """
    flights = cut_lineage(risk_model.labelled_flights(ontime_raw(spark, root)))
    year = F.year("flight_date")
    train = flights.filter(year.isin(*train_years))
    model = risk_model.fit(train)
    model.write().overwrite().save(table_path(spark, "models", "arrival_delay_risk"))
    scored = cut_lineage(risk_model.score(model, flights.filter(year == score_year)))
    write_overwrite(risk_model.evaluate(scored), table_path(spark, "models", "arrival_delay_risk_evaluation"))
    return scored.select(*FLIGHT_KEY, "source_file", "delay_probability")
