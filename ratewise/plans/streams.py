"""Streaming jobs run over the exported topic records in a data folder.

Each job streams ``review_messages.parquet`` from the folder with the file
source (the offline stand-in for the Kafka topic), runs until everything
available is processed, and returns its sink read back as a batch table.
Sinks and checkpoints live in a fresh run folder under the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.recommend import NEW_USER_SCHEMA
from ratewise.plans.messages import PARSED_MESSAGES_SQL
from ratewise.plans.model import LABELLED_SQL, model
from ratewise.plans.reviews import CLEAN_REVIEWS_SQL, clean
from ratewise.session import run_dir
from ratewise.sources.merged import MergedTable
from ratewise.sources.topic import read_record_table_stream
from ratewise.streaming import ingest as ing
from ratewise.streaming import queries as sq
from ratewise.streaming.sinks import read_latest

TOPIC_FILE = "review_messages.parquet"

COMPLETE_SQL = "user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND time IS NOT NULL"


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_record_table_stream(spark, data_dir, TOPIC_FILE)


def ingest_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous ingest, run until it has caught up, then the log read back."""
    root = run_dir(spark, "ingest")
    ing.ingest_until_idle(topic_stream(spark, data_dir), f"{root}/log", f"{root}/checkpoint")
    return ing.read_log(spark, f"{root}/log")


def ingest_available_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ingest pass over everything in the topic, then the log read back."""
    root = run_dir(spark, "ingest")
    ing.ingest_available(topic_stream(spark, data_dir), f"{root}/log", f"{root}/checkpoint")
    return ing.read_log(spark, f"{root}/log")


def stream_ingest_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its topic position, in a table partitioned by broker day."""
    root = run_dir(spark, "partitioned")
    sq.ingest_partitioned(topic_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    table = spark.read.parquet(f"{root}/table")
    return table.select(
        "topic", "partition", "offset", "timestamp", "day", "user_id", "product_id", "score", "time"
    )


def stream_parse_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running counts of records per decode outcome."""
    root = run_dir(spark, "quality")
    sq.parse_quality_counts(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_latest(spark, f"{root}/out", ["outcome"], "outcome string, messages bigint")


def stream_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running event count and mean score per product."""
    root = run_dir(spark, "activity")
    sq.product_activity(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_latest(
        spark, f"{root}/out", ["product_id"], "product_id string, events bigint, avg_score double"
    )


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, complete events and distinct users per one-hour window of broker time."""
    root = run_dir(spark, "hourly")
    sq.hourly_arrivals(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    state = read_latest(
        spark,
        f"{root}/out",
        ["window_start", "window_end", "user_key"],
        "window_start timestamp_ntz, window_end timestamp_ntz, user_key string, messages bigint, complete bigint",
    )
    return sq.hourly_arrivals_result(state)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct complete event once, at its first topic position."""
    root = run_dir(spark, "dedupe")
    sq.dedupe_events(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    latest = read_latest(
        spark,
        f"{root}/out",
        ["user_id", "product_id", "score", "time"],
        "user_id string, product_id string, score int, time bigint, first struct<partition:int, offset:bigint>",
    )
    return latest.select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        "user_id",
        "product_id",
        "score",
        "time",
    )


def stream_latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted table of each user's most recent complete event."""
    root = run_dir(spark, "latest")
    sq.latest_event_per_user(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    latest = read_latest(
        spark,
        f"{root}/out",
        ["user_id"],
        "user_id string, latest struct<time:bigint, partition:int, offset:bigint, product_id:string, score:int>, "
        "events bigint",
    )
    return latest.select(
        "user_id",
        F.col("latest.product_id").alias("product_id"),
        F.col("latest.score").alias("score"),
        F.col("latest.time").alias("time"),
        F.col("latest.partition").alias("partition"),
        F.col("latest.offset").alias("offset"),
        "events",
    )


def upsert_ratings_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and product: the export's reviews, with the streamed ones merged in."""
    root = run_dir(spark, "ratings")
    table = MergedTable(spark, f"{root}/table", sq.RATING_KEYS, sq.RATING_ORDER)
    table.merge(clean(spark, data_dir).select("user_id", "product_id", F.col("score").alias("rating"), "time"))
    sq.upsert_ratings(topic_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return table.read()


def stream_new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five of every streamed user whom the given model has no vector for, from their reviews."""
    root = run_dir(spark, "new-users")
    records = topic_stream(spark, data_dir)
    sq.new_user_recommendations(records, model(spark, data_dir), root, f"{root}/checkpoint").awaitTermination()
    lists = MergedTable(spark, f"{root}/lists", ("user_id",), ("ratings",)).read()
    if lists is None:
        lists = spark.createDataFrame([], NEW_USER_SCHEMA)
    return lists.select("user_id", F.explode("recommendations").alias("entry")).select("user_id", "entry.*")


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming event scored with the model in the data folder."""
    root = run_dir(spark, "scored")
    sq.score_events(
        topic_stream(spark, data_dir), model(spark, data_dir), f"{root}/out", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/out").select(
        "partition", "offset", "user_id", "product_id", "score", "time", "prediction"
    )


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review counts by event time under a two-day watermark."""
    root = run_dir(spark, "event-time")
    sq.event_time_windows(topic_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_latest(spark, f"{root}/out", ["day"], "day date, reviews bigint")


# --- reference SQL of the final stream results ------------------------------------------

INGESTED_EVENTS_SQL = f"SELECT user_id, product_id, score, time FROM ({PARSED_MESSAGES_SQL})"

STREAM_INGEST_PARTITIONED_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", CAST("timestamp" AS DATE) AS day,
       user_id, product_id, score, time
FROM ({PARSED_MESSAGES_SQL})
"""

STREAM_PRODUCT_ACTIVITY_SQL = f"""
SELECT product_id, count(*) AS events, avg(CAST(score AS DOUBLE)) AS avg_score
FROM ({PARSED_MESSAGES_SQL}) WHERE product_id IS NOT NULL AND score IS NOT NULL GROUP BY product_id
"""

STREAM_HOURLY_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE {COMPLETE_SQL}) AS complete,
       count(DISTINCT user_id) FILTER (WHERE {COMPLETE_SQL}) AS distinct_users
FROM ({PARSED_MESSAGES_SQL}) GROUP BY 1, 2
"""

STREAM_DEDUPE_EVENTS_SQL = f"""
SELECT arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset",
       user_id, product_id, score, time
FROM ({PARSED_MESSAGES_SQL}) WHERE {COMPLETE_SQL} GROUP BY user_id, product_id, score, time
"""

STREAM_LATEST_EVENT_PER_USER_SQL = f"""
SELECT user_id,
       arg_max(product_id, (time, "partition", "offset")) AS product_id,
       arg_max(score, (time, "partition", "offset")) AS score,
       max(time) AS time,
       arg_max("partition", (time, "partition", "offset")) AS "partition",
       arg_max("offset", (time, "partition", "offset")) AS "offset",
       count(*) AS events
FROM ({PARSED_MESSAGES_SQL}) WHERE {COMPLETE_SQL} GROUP BY user_id
"""

UPSERT_RATINGS_SQL = f"""
WITH r AS (
  SELECT user_id, product_id, CAST(score AS FLOAT) AS rating, time FROM ({CLEAN_REVIEWS_SQL})
  UNION ALL
  SELECT user_id, product_id, CAST(score AS FLOAT), time FROM ({PARSED_MESSAGES_SQL})
  WHERE {COMPLETE_SQL} AND score BETWEEN 1 AND 5
)
SELECT user_id, product_id, arg_max(rating, (time, rating)) AS rating, max(time) AS time FROM r GROUP BY user_id, product_id
"""

STREAM_SCORE_EVENTS_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')})
SELECT m."partition", m."offset", m.user_id, m.product_id, m.score, m.time,
       CAST(list_dot_product(u.f, p.f) AS FLOAT) AS prediction
FROM ({PARSED_MESSAGES_SQL}) m JOIN u ON m.user_id = u.label JOIN p ON m.product_id = p.label
"""
