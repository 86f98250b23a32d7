"""Jobs over the records of the ``reviews`` topic.

Records carry the broker's position (topic, partition, offset), its append
timestamp and a JSON payload of the four event fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import events as ev
from ratewise.operators import sketches
from ratewise.plans.reviews import CLEAN_REVIEWS_SQL, clean
from ratewise.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_messages")


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_messages(records(spark, data_dir))


# Payload decoding in DuckDB: only a single JSON object yields fields; a string
# field accepts a JSON string or number (as its text), score and time only
# JSON integers.
PARSED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN json_type(j, '$.user_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract_string(j, '$.user_id') END AS user_id,
  CASE WHEN json_type(j, '$.product_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
       THEN json_extract_string(j, '$.product_id') END AS product_id,
  CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.score') AS INTEGER) END AS score,
  CASE WHEN json_type(j, '$.time') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) END AS time
FROM (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j
  FROM (SELECT *, decode(value) AS v FROM review_messages)
)
"""


def parse_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the four event fields, with its topic position."""
    return parsed(spark, data_dir).drop("timestamp")


PARSE_REVIEW_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", user_id, product_id, score, time FROM ({PARSED_MESSAGES_SQL})
"""


def message_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by decode outcome: complete, partial or empty."""
    return ev.parse_quality(parsed(spark, data_dir))


OUTCOME_SQL = (
    "CASE WHEN user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND time IS NOT NULL "
    "THEN 'complete' WHEN user_id IS NULL AND product_id IS NULL AND score IS NULL AND time IS NULL "
    "THEN 'empty' ELSE 'partial' END"
)

MESSAGE_PARSE_QUALITY_SQL = f"""
SELECT {OUTCOME_SQL} AS outcome, count(*) AS messages FROM ({PARSED_MESSAGES_SQL}) GROUP BY 1
"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct complete event with its first topic position and copies."""
    return ev.dedupe_events(parsed(spark, data_dir))


DEDUPE_EVENTS_SQL = f"""
SELECT user_id, product_id, score, time,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       count(*) AS copies
FROM ({PARSED_MESSAGES_SQL})
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: how far event times trail arrival times."""
    return ev.event_arrival_lag(parsed(spark, data_dir))


EVENT_ARRIVAL_LAG_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS messages, count(lag) AS timed,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 3600) AS within_hour,
       count(*) FILTER (WHERE lag < 0) AS future, max(lag) AS max_lag
FROM (SELECT *, epoch_us("timestamp") // 1000000 - time AS lag FROM ({PARSED_MESSAGES_SQL}))
GROUP BY 1
"""


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: timed records and approximate median and p99 lag."""
    return sketches.approx_arrival_lag_quantiles(ev.arrival_lags(parsed(spark, data_dir)))


def reviews_vs_stream_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events that repeat export reviews, and those that are new."""
    return ev.stream_overlap(parsed(spark, data_dir), clean(spark, data_dir))


REVIEWS_VS_STREAM_OVERLAP_SQL = f"""
WITH m AS (
  SELECT * FROM ({PARSED_MESSAGES_SQL})
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND time IS NOT NULL
), k AS (
  SELECT DISTINCT user_id, product_id, time, CAST(trunc(score) AS INTEGER) AS score FROM ({CLEAN_REVIEWS_SQL})
)
SELECT CASE WHEN k.user_id IS NOT NULL THEN 'in_export' ELSE 'new' END AS outcome,
       count(*) AS messages, count(DISTINCT m.user_id) AS distinct_users
FROM m LEFT JOIN k ON m.user_id = k.user_id AND m.product_id = k.product_id
                  AND m.time = k.time AND m.score = k.score
GROUP BY 1
"""
