"""A profile of every column of a table, taken in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of the entries of a distinct-value sketch: 2^14 keep its error near 1%, in some 10 KB a column.
SKETCH_SIZE = 14


def column_profile(table: DataFrame) -> DataFrame:
    """One row per column of ``table``: what is filled, how many distinct values, their range and longest text.

    Numbers are compared as numbers and written as text; text is compared by code point
    and taken as it stands. Distinct values are estimated. All columns are measured in one
    scan, and each task sends one row on. A column without values, as in an empty table,
    has 0 distinct values and no range.
    """
    measures, rows = [F.count(F.lit(1)).alias("rows")], []
    for place, name in enumerate(table.columns):
        value = F.col(f"`{name}`")
        # Hashes stand for the values, since a sketch takes no notice of empty text.
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE)
        measures += [
            F.struct(
                F.count(value).alias("filled"),
                F.hll_sketch_estimate(sketch).alias("distinct_values"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
                F.max(F.char_length(value.cast("string"))).alias("longest_value"),
            ).alias(f"_{place}")
        ]
        found = F.col(f"_{place}")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                found["filled"].alias("filled"),
                (F.col("rows") - found["filled"]).alias("missing"),
                *[found[c].alias(c) for c in ("distinct_values", "min_value", "max_value", "longest_value")],
            )
        )
    return table.agg(*measures).select(F.inline(F.array(*rows)))
