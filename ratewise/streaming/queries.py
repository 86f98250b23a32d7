"""Stateful and stream-static queries over the review topic.

Running results are kept with Spark's state store and emitted in update
mode to :class:`~ratewise.streaming.sinks.Upserts`, so the state
survives restarts through the checkpoint and the output is exactly-once.
Streaming aggregations combine rows map-side before the state shuffle, so
a very active product or user costs one partial row per task and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions.clock import as_instant, days_from_epoch_seconds, utc_date
from ratewise.functions.events import event_outcome
from ratewise.functions.vectors import dot
from ratewise.operators.events import complete, parse_messages
from ratewise.operators.joins import small_side
from ratewise.operators.recommend import new_user_top_n
from ratewise.sources.merged import MergedTable
from ratewise.sources.model import FactorModel
from ratewise.streaming.sinks import Upserts


def _events(records: DataFrame) -> DataFrame:
    return parse_messages(records)


def _upsert(df: DataFrame, keys: list[str], path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(Upserts(path, keys))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_partitioned(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every record with its topic position to a Parquet table partitioned by broker day."""
    ev = _events(records)
    rows = ev.withColumn("day", utc_date(ev, "timestamp")).select(
        "topic", "partition", "offset", "timestamp", "day", "user_id", "product_id", "score", "time"
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parse_quality_counts(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running number of records per decode outcome, keyed by ``outcome``."""
    ev = _events(records)
    outcome = event_outcome(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time"))
    counts = ev.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    return _upsert(counts, ["outcome"], path, checkpoint, available_now)


def product_activity(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running event count and mean score per product, keyed by ``product_id``."""
    ev = _events(records).where(F.col("product_id").isNotNull() & F.col("score").isNotNull())
    agg = ev.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"), F.avg(F.col("score").cast("double")).alias("avg_score")
    )
    return _upsert(agg, ["product_id"], path, checkpoint, available_now)


def hourly_arrivals(
    records: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str | None = None,
) -> StreamingQuery:
    """Per hour of broker time and complete-event user: records and complete events.

    Keying the state by (hour, user of a complete event) keeps the distinct
    user count exact: :func:`hourly_arrivals_result` sums the counts per hour
    and counts the user keys. By default there is no watermark, so no record
    is dropped as late and the state keeps every hour; ``lateness`` (e.g.
    ``"2 hours"``) lets Spark expire closed hours at the cost of dropping
    records that arrive later than that.
    """
    ev = _events(records)
    arrival = "timestamp"
    if lateness:
        # Watermarks need an instant; broker wall-clock values are converted as UTC.
        ev = ev.withColumn("_arrival", as_instant(ev, "timestamp")).withWatermark("_arrival", lateness)
        arrival = "_arrival"
    is_complete = (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("score").isNotNull()
        & F.col("time").isNotNull()
    )
    keyed = ev.select(
        F.window(arrival, "1 hour").alias("w"),
        F.when(is_complete, F.col("user_id")).alias("user_key"),
        is_complete.cast("int").alias("is_complete"),
    )
    agg = keyed.groupBy(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_key"
    ).agg(F.count(F.lit(1)).alias("messages"), F.sum("is_complete").alias("complete"))
    return _upsert(agg, ["window_start", "window_end", "user_key"], path, checkpoint, available_now)


def hourly_arrivals_result(state: DataFrame) -> DataFrame:
    return state.groupBy("window_start", "window_end").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("complete").cast("bigint").alias("complete"),
        F.count("user_key").alias("distinct_users"),
    )


def dedupe_events(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each distinct complete event once, with the position of its earliest record.

    The state holds one row per distinct event with no watermark, so a
    repeat is recognised however late it arrives.
    """
    ev = complete(_events(records))
    first = ev.groupBy("user_id", "product_id", "score", "time").agg(
        F.min(F.struct("partition", "offset")).alias("first")
    )
    return _upsert(first, ["user_id", "product_id", "score", "time"], path, checkpoint, available_now)


def latest_event_per_user(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per user, the complete event with the largest time (ties: larger partition, then offset)."""
    ev = complete(_events(records))
    latest = ev.groupBy("user_id").agg(
        F.max(F.struct("time", "partition", "offset", "product_id", "score")).alias("latest"),
        F.count(F.lit(1)).alias("events"),
    )
    return _upsert(latest, ["user_id"], path, checkpoint, available_now)


RATING_KEYS = ("user_id", "product_id")
RATING_ORDER = ("time", "rating")


def _ratings(records: DataFrame) -> DataFrame:
    """Complete events with a score from 1 to 5."""
    return complete(_events(records)).where(F.col("score").between(1, 5)).select("user_id", "product_id", "score", "time")


def _each_batch(df: DataFrame, action, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(action).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_ratings(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge streamed reviews into the ratings table at ``path``: per user and product, the latest counts.

    The table may already hold ratings, such as those of the export. Of reviews at the same time the higher rating stays.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        MergedTable(batch.sparkSession, path, RATING_KEYS, RATING_ORDER).merge(batch)

    ratings = _ratings(records).select("user_id", "product_id", F.col("score").cast("float").alias("rating"), "time")
    return _each_batch(ratings, merge, checkpoint, available_now)


def new_user_recommendations(
    records: DataFrame, model: FactorModel, path: str, checkpoint: str, n: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Keep a personal top ``n`` for every streamed user whom the model doesn't know.

    ``<path>/events`` holds each distinct event once, so messages that are sent again change
    nothing. Each batch lists the users it names anew from all their events, and merges
    the lists into ``<path>/lists``, where the list made from the most events stays.
    """

    def recommend(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = MergedTable(spark, f"{path}/events", ("user_id", "product_id", "score", "time"), ())
        events.merge(batch)
        named = events.read().join(batch.select("user_id").distinct(), "user_id", "left_semi")
        lists = new_user_top_n(model, named.select("user_id", "product_id", F.col("score").alias("rating")), n)
        MergedTable(spark, f"{path}/lists", ("user_id",), ("ratings",)).merge(lists)

    return _each_batch(_ratings(records), recommend, checkpoint, available_now)


def score_events(
    records: DataFrame, model: FactorModel, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score each incoming event with the model (stream-static join), dropping cold ids.

    Each factor table is broadcast when its counted size allows; a larger
    one is joined by shuffle against each micro-batch.
    """
    ev = _events(records)
    users = small_side(
        model.users().select(F.col("label").alias("user_id"), F.col("features").alias("_u")),
        rows=model.side_rows("user"),
    )
    products = small_side(
        model.products().select(F.col("label").alias("product_id"), F.col("features").alias("_p")),
        rows=model.side_rows("product"),
    )
    scored = ev.join(products, "product_id").join(users, "user_id").select(
        "partition",
        "offset",
        "user_id",
        "product_id",
        "score",
        "time",
        dot(F.col("_u"), F.col("_p")).cast("float").alias("prediction"),
    )
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_time_windows(
    records: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily review counts by event time; events later than ``delay`` behind the watermark are dropped.

    The watermark trails the largest review time seen by ``delay``; Spark
    drops a row when it is older than the watermark of the previous
    micro-batch, and closed days leave the state store.
    """
    ev = complete(_events(records)).where((F.col("time") >= 0) & (F.col("time") < 253402300800))
    timed = ev.withColumn("event_time", F.timestamp_seconds("time"))
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(days_from_epoch_seconds(F.unix_seconds(F.col("w.start"))).alias("day"), "reviews")
    )
    return _upsert(counts, ["day"], path, checkpoint, available_now)
