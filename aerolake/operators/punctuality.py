"""Punctuality over time: delay quantiles of any span of months, and lasting breaks in a route's record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a delay sketch: its quantiles are off by about 0.13 % of the ranks, and exact for fewer values.
SKETCH_SIZE = 4096
#: Scores closer than this are equal.
TOLERANCE = 1e-9


def monthly_delay_sketches(flights: DataFrame) -> DataFrame:
    """One mergeable summary of ``ArrDelayMinutes`` per ``airline_code`` and ``month``, months counted from year 0."""
    known = flights.where("FlightDate is not null and ArrDelayMinutes is not null")
    month = (F.year("FlightDate") * 12 + F.month("FlightDate") - 1).alias("month")
    return known.groupBy("airline_code", month).agg(F.kll_sketch_agg_double("ArrDelayMinutes", SKETCH_SIZE).alias("sketch"))


def rolling_delay_quantiles(sketches: DataFrame, spans: tuple[int, ...] = (3, 12)) -> DataFrame:
    """Delay quantiles of the last months up to each month in which an airline has values, from its monthly summaries.

    Each summary is handed on to the months whose span it lies in, and those of a month are
    merged. Months without a summary of their own get no row.
    """
    ahead = F.array(*[F.struct(F.lit(span).alias("span_months"), F.lit(i).alias("ahead")) for span in spans for i in range(span)])
    handed = sketches.select("airline_code", "month", "sketch", F.inline(ahead))
    merged = (
        handed.groupBy("airline_code", (F.col("month") + F.col("ahead")).alias("month"), "span_months")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.min("ahead").alias("latest"))
        .where("latest = 0")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"delay_p{q}") for q in (50, 90, 99)]
    return merged.select(
        "airline_code",
        F.expr("cast(month div 12 as int)").alias("flight_year"),
        (F.col("month") % 12 + 1).cast("int").alias("flight_month"),
        "span_months",
        F.kll_sketch_get_n_double("sketch").alias("measured_flights"),
        *quantiles,
    )


def eras(months: list[tuple[str, int, int]], threshold: float) -> list[tuple[str, str, int, int]]:
    """Split a series of ``(month, flights, on time)`` where its on-time share changed most, then each part likewise.

    The score of a split is the chi-squared statistic of flights and on-time flights before and
    after it. A part stays whole when no split scores ``threshold``; of equal scores the earliest counts.
    """
    todo, found = [(0, len(months))], []
    while todo:
        begin, end = todo.pop()
        flights, on_time = (sum(m[i] for m in months[begin:end]) for i in (1, 2))
        best, split, n1, k1 = 0.0, None, 0, 0
        for at in range(begin + 1, end):
            n1, k1 = n1 + months[at - 1][1], k1 + months[at - 1][2]
            n2, k2 = flights - n1, on_time - k1
            varied = n1 * n2 * on_time * (flights - on_time)
            score = flights * (k1 * n2 - k2 * n1) ** 2 / varied if varied else 0.0
            if score > best + TOLERANCE:
                best, split = score, at
        if split is not None and best >= threshold - TOLERANCE:
            todo += [(begin, split), (split, end)]
        else:
            found.append((months[begin][0], months[end - 1][0], flights, on_time))
    return sorted(found)


def route_eras(flights: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Each route's history in parts between lasting changes of its on-time share.

    Flights are counted per month first, so what a split looks at is a route's months.
    """
    known = flights.where("origin_code is not null and destination_code is not null and FlightDate is not null")
    month = F.date_format("FlightDate", "yyyy-MM").alias("month")
    counted = known.groupBy("route", month).agg(F.count(F.lit(1)).alias("flights"), F.sum("on_time_flight").alias("on_time"))
    series = counted.groupBy("route").agg(F.sort_array(F.collect_list(F.struct("month", "flights", "on_time"))).alias("months"))
    kind = "array<struct<first_month: string, last_month: string, flights: long, on_time_flights: long>>"
    split = F.udf(lambda months: eras([tuple(m) for m in months], threshold), kind)
    return series.select("route", F.inline(split("months")))
