"""Intermediate tables in the shared folder: they cut the lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared scratch root and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
