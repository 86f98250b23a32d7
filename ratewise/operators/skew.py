"""Joins that stay balanced when one key holds a large share of the rows.

A product can hold a tenth of all reviews and one user many of the
requests; in a shuffle join every row of such a key lands in one task.
:func:`skew_join` splits the big side instead: keys holding at least
``share`` of its rows (so at most ``1 / share`` keys) are joined against a
broadcast of their few matching rows of the small side, without moving
the big side, and only the remaining rows are shuffle-joined. The hot
keys come from one sketch pass and reach the driver as a list of at most
``1 / share`` keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is hot when it holds at least this share of the big side's rows ...
HOT_SHARE = 0.001
# ... and at least this many rows, so small inputs never split.
HOT_MIN_ROWS = 100_000
# Keys tracked by the frequent-items sketch that finds hot keys; its count
# estimates are within 3.5 / HOT_TRACKED of the rows.
HOT_TRACKED = 10000


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE, min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Keys with about ``max(min_rows, share * rows)`` rows or more; at most ``1 / share`` of them.

    One pass builds a frequent-items sketch and counts the rows. The
    estimates only decide which join path a key takes, and both paths are
    exact, so a key near the threshold may go either way without changing
    the result.
    """
    limit = max(1, math.ceil(1 / share))
    row = big.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{key}`, {limit}, {max(HOT_TRACKED, 2 * limit)})").alias("top"),
    ).first()
    threshold = max(min_rows, math.ceil(share * row["n"]), 1)
    hot = [(t["item"],) for t in (row["top"] or []) if t["item"] is not None and t["count"] >= threshold]
    schema = T.StructType([T.StructField(key, big.schema[key].dataType, True)])
    return big.sparkSession.createDataFrame(hot, schema)


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    share: float = HOT_SHARE,
    min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``small`` must hold at most one row per key (a dictionary, a vector
    table, an answer per user), which bounds the broadcast part by the
    number of hot keys. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot_keys(big, key, share, min_rows))
    hot_small = F.broadcast(small.join(hot, key, "left_semi"))
    hot_part = big.join(hot, key, "left_semi").join(hot_small, key, how)
    cold_part = big.join(hot, key, "left_anti").join(small, key, how)
    return hot_part.unionByName(cold_part)
