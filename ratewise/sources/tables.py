"""Named input tables, stored as one Parquet file or folder per table.

A data folder holds the raw inputs of the recommender:

* ``review_export``: the review CSV export, one row per exported line;
* ``review_messages``: records of the ``reviews`` topic in the broker's
  record shape (topic, partition, offset, timestamp, key, value);
* ``log_lines``: files of streamed event-log folders, one row per line;
* ``model_vectors`` and ``id_labels``: a saved factor model and its id
  dictionaries;
* ``store_docs``: versions of exported recommendation stores;
* ``api_requests``: requests made to the lookup service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "review_export",
    "review_messages",
    "log_lines",
    "model_vectors",
    "id_labels",
    "store_docs",
    "api_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
