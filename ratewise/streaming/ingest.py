"""The ingest stream: topic records -> parsed events -> checkpointed JSON-lines log.

The query is stateless: every record becomes one event row, nothing is
filtered or range-checked, and repeated payloads stay. Exactly-once comes
from the checkpoint (source offsets) together with the file sink's commit
log in ``<output>/_spark_metadata``: a restart resumes from the committed
offsets, and readers that list the folder through the commit log never see
files of failed attempts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions.events import EVENT_FIELDS
from ratewise.operators.events import parse_messages
from ratewise.session import build_session
from ratewise.sources.event_log import read_event_log_dir
from ratewise.sources.topic import DEFAULT_TOPIC, read_record_table_stream, read_topic_stream


def parsed_events(records: DataFrame) -> DataFrame:
    """Records -> the four event fields, one row per record."""
    return parse_messages(records).select(*EVENT_FIELDS)


def start_ingest(
    records: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Start appending parsed events to ``output_path`` as JSON lines.

    With ``available_now`` the query processes everything in the source at
    start and then stops by itself; otherwise it runs micro-batches until
    stopped.
    """
    writer = (
        parsed_events(records)
        .writeStream.format("json")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(records: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Process all input available now, then return once the query has stopped."""
    start_ingest(records, output_path, checkpoint_path, available_now=True).awaitTermination()


def ingest_until_idle(records: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Run the continuous query until it has caught up with the source, then stop it."""
    query = start_ingest(records, output_path, checkpoint_path)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_log(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed log read back as ``user_id, product_id, score, time``."""
    return read_event_log_dir(spark, output_path).select(*EVENT_FIELDS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Ingest review events into a JSON-lines log.")
    parser.add_argument("--bootstrap-servers", help="Kafka servers; omit to stream --records-dir")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--records-dir", help="folder of exported topic records (Parquet)")
    parser.add_argument("--output-path", required=True)
    parser.add_argument("--checkpoint-path", required=True)
    parser.add_argument("--trigger-once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--max-per-trigger", type=int, help="cap a micro-batch: Kafka offsets or record files")
    args = parser.parse_args(argv)
    spark = build_session("ratewise-ingest")
    if args.bootstrap_servers:
        options = {"maxOffsetsPerTrigger": str(args.max_per_trigger)} if args.max_per_trigger else None
        records = read_topic_stream(spark, args.bootstrap_servers, args.topic, options=options)
    elif args.records_dir:
        records = read_record_table_stream(spark, args.records_dir, max_files_per_trigger=args.max_per_trigger)
    else:
        parser.error("give --bootstrap-servers or --records-dir")
    query = start_ingest(records, args.output_path, args.checkpoint_path, available_now=args.trigger_once)
    query.awaitTermination()


if __name__ == "__main__":
    main()
