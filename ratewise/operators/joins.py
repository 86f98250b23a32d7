"""Join helpers that broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task. Factor tables
# of rank 10 cost about 60 bytes a row, so this stays far below executor memory.
BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit`` rows.

    ``rows`` is a known upper bound on its size; without it the rows are
    counted in one pass. Above the limit the join falls back to a shuffle
    join, where adaptive execution splits skewed partitions.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df
