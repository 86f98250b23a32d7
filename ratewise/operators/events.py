"""Review events on the message topic: encoding, decoding and auditing payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.clock import epoch_seconds, utc_date
from ratewise.functions.events import encode_event_json, event_outcome, parse_event_json

def encode_payloads(events: DataFrame) -> DataFrame:
    """Events plus ``value``: the UTF-8 JSON payload of the four fields."""
    value = encode_event_json(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time"))
    return events.select("user_id", "product_id", "score", "time", value.alias("value"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Topic records decoded into the four event fields, keeping their topic position.

    Works on a batch table or a stream of broker records alike.
    """
    event = parse_event_json(F.col("value")).alias("event")
    return records.select("topic", "partition", "offset", "timestamp", event).select(
        "topic", "partition", "offset", "timestamp", "event.*"
    )


def complete(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("score").isNotNull()
        & F.col("time").isNotNull()
    )


def with_outcome(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "outcome", event_outcome(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time"))
    )


def parse_quality(events: DataFrame) -> DataFrame:
    return with_outcome(events).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct complete event with its first topic position and number of copies.

    Copies of a rerun payload are combined map-side, so a payload sent many
    times costs one partial row per task.
    """
    first = F.min(F.struct("partition", "offset"))
    agg = complete(events).groupBy("user_id", "product_id", "score", "time").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "user_id",
        "product_id",
        "score",
        "time",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
    )


def arrival_lags(events: DataFrame) -> DataFrame:
    """``day, lag`` for timed records: broker seconds since the epoch minus event time."""
    seconds = epoch_seconds(events, "timestamp")
    return events.where(F.col("time").isNotNull()).select(
        utc_date(events, "timestamp").alias("day"), (seconds - F.col("time")).alias("lag")
    )


def event_arrival_lag(events: DataFrame) -> DataFrame:
    """Per broker day: messages, timed messages, lags within an hour, future times, largest lag."""
    lag = epoch_seconds(events, "timestamp") - F.col("time")
    return (
        events.withColumn("day", utc_date(events, "timestamp"))
        .withColumn("_lag", lag)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("_lag").alias("timed"),
            F.count(F.when((F.col("_lag") >= 0) & (F.col("_lag") <= 3600), True)).alias("within_hour"),
            F.count(F.when(F.col("_lag") < 0, True)).alias("future"),
            F.max("_lag").alias("max_lag"),
        )
    )


def stream_overlap(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Complete streamed events split into repeats of export reviews and new ones.

    A message repeats a review when some clean review has the same user,
    product and time and a score that truncates to the message's score. Both
    sides are reduced to distinct match keys first (messages with their
    copy counts), so a payload resent many times or a review exported many
    times is one row in the join.
    """
    key = ["user_id", "product_id", "time", "score"]
    keys = (
        clean.select("user_id", "product_id", "time", F.col("score").cast("int").alias("score"))
        .distinct()
        .withColumn("_in", F.lit(True))
    )
    sent = complete(events).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    marked = sent.join(keys, key, "left")
    outcome = F.when(F.col("_in"), F.lit("in_export")).otherwise(F.lit("new"))
    return marked.groupBy(outcome.alias("outcome")).agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count_distinct("user_id").alias("distinct_users")
    )
