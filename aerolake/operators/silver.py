"""Silver: every Bronze row typed, checked and enriched into the 72 stored columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import codes
from aerolake.operators import features, quality
from aerolake.operators.airports import add_distance, join_coordinates
from aerolake.schemas import SILVER_COLUMNS


def silver_rows(bronze: DataFrame, airports: DataFrame) -> DataFrame:
    """Bronze rows as Silver: one output row per input row, nothing dropped or merged.

    ``airports`` holds one row per IATA code (US only), so the two left joins,
    both broadcast after a size check, keep the row count.
    """
    typed = features.cast_flights(bronze)
    flagged = quality.add_quality_flags(typed, F.col("FlightDate"), F.col("DepDelay"))
    derived = flagged.withColumns(
        {
            **features.schedule_clock(),
            **features.status_flags(),
            "arrival_delay_category_bucket": features.delay_bucket(),
            **features.date_parts(),
            **features.standard_codes(),
            "cancellation_reason": codes.cancellation_reason(F.col("CancellationCode")),
        }
    )
    return add_distance(join_coordinates(derived, airports)).select(*SILVER_COLUMNS)
