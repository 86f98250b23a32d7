"""UTC days and epoch seconds that do not depend on the session time zone.

Tables store UTC wall-clock values as ``timestamp_ntz``; Kafka records carry
a ``timestamp`` (an instant). Converting either through the session zone
would move days at midnight, so each type gets a zone-free expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _is_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.TimestampNTZType)


def epoch_seconds(df: DataFrame, column: str) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    if _is_ntz(df, column):
        return F.expr(f"timestampdiff(SECOND, {EPOCH_NTZ}, `{column}`)")
    return F.floor(F.unix_micros(F.col(column)) / 1_000_000).cast("bigint")


def utc_date(df: DataFrame, column: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    if _is_ntz(df, column):
        return F.to_date(F.col(column))
    return days_from_epoch_seconds(F.floor(F.unix_micros(F.col(column)) / 1_000_000))


def days_from_epoch_seconds(seconds: Column) -> Column:
    """The UTC date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def as_instant(df: DataFrame, column: str) -> Column:
    """The column as a ``timestamp`` instant (watermarks need one); UTC wall clock for ``timestamp_ntz``."""
    if _is_ntz(df, column):
        return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, `{column}`)"))
    return F.col(column)
