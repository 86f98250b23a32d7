"""Gapless row numbers in a global order, computed without a single-partition window.

A global ``row_number()`` moves every row into one task. Here the rows are
range-partitioned by the order, checkpointed so the partition boundaries
cannot move between the jobs that read them, and each row's number is its
partition's offset plus its position inside the partition. Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import shared_root


def number_rows(df: DataFrame, order: list[Column], name: str = "index") -> tuple[DataFrame, int]:
    """``df`` plus a bigint column ``name`` numbering rows 0, 1, 2 ... in ``order``; and the row count.

    ``order`` must be a total order (ties broken) for the numbers to be repeatable.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    cols = ordered.columns
    tagged = ordered.select(
        *cols,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = {
        r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    if not sizes:
        return tagged.select(*cols, F.lit(0).cast("bigint").alias(name)).limit(0), 0
    offsets, running = [], 0
    for pid in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.select(*cols, (offset + position).alias(name)), running
