"""Size checks that decide when a join side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be copied to every executor.
# At about 100 bytes a row this keeps a broadcast near 25 MB. Airport lists
# (tens of thousands of rows at most), airline dimensions, batch stages and the
# calendar stay far below it; beyond it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting at most ``max_rows + 1`` of its rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
