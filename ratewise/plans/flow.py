"""The producer job and the scheduled refresh flow.

The producer turns every usable export review into one keyless JSON
message on the ``reviews`` topic. The refresh flow runs, in order and
stopping at the first failure: check that the export exists, publish its
events, train and export recommendations, then one ingest pass over the
topic.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.events import EVENT_FIELDS, encode_event_json, parse_event_json
from ratewise.operators.cleaning import cap_rows, to_events
from ratewise.operators.events import encode_payloads
from ratewise.plans.reviews import REVIEWS_TO_EVENTS_SQL
from ratewise.plans.training import export_path, read_export, train_recommender
from ratewise.session import run_dir
from ratewise.sources.export import read_review_export
from ratewise.sources.topic import (
    DEFAULT_TOPIC,
    RECORD_TABLE_SCHEMA,
    publish_in_order,
    read_record_table_stream,
    write_record_files,
    write_topic,
)
from ratewise.streaming.ingest import ingest_available, read_log

FLOW_SCHEMA = "step int, name string, ok boolean, rows bigint, seconds double, detail string"


def review_payloads(export: DataFrame, limit: int | None = None) -> DataFrame:
    """``user_id, product_id, score, time, value`` for each usable export row (all rows by default)."""
    return encode_payloads(cap_rows(to_events(export), limit))


def publish_review_events(
    spark: SparkSession,
    csv_or_table: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_server: str | None = None,
    limit: int | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Publish payloads to Kafka (``bootstrap_server``) or as record files in ``records_dir``.

    Rows that cannot be parsed are dropped rather than aborting the run.
    Returns the published payloads.
    """
    payloads = review_payloads(read_export(spark, csv_or_table), limit)
    if bootstrap_server:
        write_topic(payloads, bootstrap_server, topic)
    elif records_dir:
        write_record_files(payloads, records_dir, topic)
    else:
        raise ValueError("give a bootstrap server or a records folder to publish to")
    return payloads


def decode_records(records: DataFrame) -> DataFrame:
    """Published records decoded back to the four fields, with the raw payload."""
    e = parse_event_json(F.col("value")).alias("e")
    return records.select(e, "value").select("e.*", "value")


def publish_review_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every usable export review as record files; return the records decoded back."""
    folder = f"{run_dir(spark, 'topic')}/records"
    publish_review_events(spark, export_path(data_dir), records_dir=folder)
    return decode_records(spark.read.parquet(folder))


def resume_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's reviews in order, with a stop after a quarter of them; return the topic's messages."""
    events = to_events(read_review_export(spark, export_path(data_dir)))
    value = encode_event_json(*(F.col(c) for c in EVENT_FIELDS))
    payloads = events.select("review_id", value.alias("value"))
    path = run_dir(spark, "ordered-topic")
    quarter = max(1, payloads.count() // 4)
    publish_in_order(payloads, path, quarter, most_batches=1)
    publish_in_order(payloads, path, quarter)
    publish_in_order(payloads, path, quarter)
    records = spark.read.schema(RECORD_TABLE_SCHEMA).parquet(f"{path}/records")
    return records.select(F.col("offset").alias("position"), parse_event_json(F.col("value")).alias("e")).select("position", "e.*")


RESUME_PUBLISHING_SQL = f"""
SELECT row_number() OVER (ORDER BY review_id) - 1 AS position, user_id, product_id, score, time FROM ({REVIEWS_TO_EVENTS_SQL})
"""


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def refresh_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four refresh steps in order, failing fast; one row per step that ran."""
    root = run_dir(spark, "refresh")
    topic_dir = f"{root}/topic"
    steps: list[tuple] = []

    def run(step: int, name: str, action) -> None:
        start = time.monotonic()
        try:
            rows, detail = action()
        except Exception as exc:
            lines = str(exc).strip().splitlines()
            steps.append((step, name, False, None, time.monotonic() - start, lines[0] if lines else ""))
            raise
        steps.append((step, name, True, rows, time.monotonic() - start, detail))

    def check():
        path = export_path(data_dir)
        if not _exists(spark, path):
            raise FileNotFoundError(f"review export not found: {path}")
        return None, path

    def publish():
        publish_review_events(spark, export_path(data_dir), records_dir=topic_dir)
        return spark.read.parquet(topic_dir).count(), topic_dir

    def train():
        report = train_recommender(
            spark, export_path(data_dir), f"{root}/model", f"{root}/store", f"{root}/report"
        ).first()
        return report["rows"], f"validation_rmse={report['validation_rmse']}"

    def ingest():
        given = read_record_table_stream(spark, data_dir, "review_messages.parquet")
        published = read_record_table_stream(spark, topic_dir)
        ingest_available(given.unionByName(published), f"{root}/log", f"{root}/checkpoint")
        return read_log(spark, f"{root}/log").count(), f"{root}/log"

    try:
        for i, (name, action) in enumerate(
            [("check_export", check), ("publish_events", publish), ("train_and_export", train), ("ingest_once", ingest)],
            start=1,
        ):
            run(i, name, action)
    except Exception:
        # Fail fast: the failed step is recorded with its first error line and
        # no later step runs.
        return spark.createDataFrame(steps, FLOW_SCHEMA)
    return spark.createDataFrame(steps, FLOW_SCHEMA)



# Payloads in DuckDB: the same usable rows, encoded as compact JSON.
PUBLISH_REVIEW_EVENTS_SQL = f"""
SELECT user_id, product_id, score, time,
       encode(json_object('user_id', user_id, 'product_id', product_id, 'score', score, 'time', time)::VARCHAR)
         AS value
FROM ({REVIEWS_TO_EVENTS_SQL})
"""
