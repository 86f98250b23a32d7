"""An upsert sink for streaming results that change over time.

Spark's file sinks only append, so running counts and latest events are merged
into a :class:`~ratewise.sources.merged.MergedTable` by ``foreachBatch``: per key, the row of
the newest micro-batch stays. A batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.merged import MergedTable

BATCH_COLUMN = "batch_id"


class Upserts:
    """``foreachBatch`` target that keeps the newest row of each key under ``path``."""

    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = MergedTable(batch.sparkSession, self.path, self.keys, [BATCH_COLUMN])
        table.merge(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")))


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows of an upserted result: per key, the row of the newest batch."""
    rows = MergedTable(spark, path, keys, [BATCH_COLUMN]).read()
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH_COLUMN)
