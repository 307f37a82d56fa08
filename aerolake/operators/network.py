"""The weight of airports in the network of flown routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage

#: Share of its importance that an airport hands on over its departures.
DAMPING = 0.85
#: Largest relative change of any airport's importance at which the rounds stop.
TOLERANCE = 1e-10
MOST_ROUNDS = 200


def airport_importance(flights: DataFrame) -> DataFrame:
    """``airport_code, departures, arrivals, importance`` of every airport in ``flights``.

    ``flights`` has ``origin_code``, ``destination_code`` and ``is_cancelled``; cancelled
    flights and those without a code at either end are left out. An airport's importance
    is what the airports with flights to it hand on, in proportion to those flights, plus
    an equal share of all that is not handed on over flights, which includes what airports
    without departures hold. All of them sum to 1.

    Flights are counted per route first, so every round joins routes and not flights.
    """
    flown = flights.where("not is_cancelled and origin_code is not null and destination_code is not null")
    routes = cut_lineage(flown.groupBy("origin_code", "destination_code").agg(F.count(F.lit(1)).alias("rows")))
    ends = F.array(
        F.struct(F.col("origin_code").alias("airport_code"), F.col("rows").alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("destination_code").alias("airport_code"), F.lit(0).alias("departures"), F.col("rows").alias("arrivals")),
    )
    airports = cut_lineage(
        routes.select(F.inline(ends))
        .groupBy("airport_code")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    count = max(1, airports.count())
    parts = cut_lineage(
        routes.join(airports.select(F.col("airport_code").alias("origin_code"), "departures"), "origin_code").select(
            "origin_code", "destination_code", (DAMPING * F.col("rows") / F.col("departures")).alias("part")
        )
    )
    # Most routes are flown both ways, so arrivals come near the solution.
    near = DAMPING * F.col("arrivals") / F.lit(max(1, airports.agg(F.sum("arrivals")).first()[0] or 0))
    scores = airports.select("airport_code", (near + (1 - DAMPING) / count).alias("importance"))
    for _ in range(MOST_ROUNDS):
        handed = (
            parts.join(scores, F.col("origin_code") == F.col("airport_code"))
            .groupBy(F.col("destination_code").alias("airport_code"))
            .agg(F.sum(F.col("part") * F.col("importance")).alias("handed"))
        )
        step = cut_lineage(scores.join(handed, "airport_code", "left").na.fill(0.0, ["handed"]))
        rest = (1 - (step.agg(F.sum("handed")).first()[0] or 0.0)) / count
        change = step.agg(F.max(F.abs((F.col("handed") + rest) / F.col("importance") - 1))).first()[0]
        scores = step.select("airport_code", (F.col("handed") + rest).alias("importance"))
        if change is None or change < TOLERANCE:
            break
    return airports.join(scores, "airport_code").select("airport_code", "departures", "arrivals", "importance")
