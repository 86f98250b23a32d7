"""The ``reviews`` topic as a stream of broker records.

Production reads Kafka (the ``spark-sql-kafka-0-10`` connector must be on
the classpath, e.g. ``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2``).
Exported topic records stored as Parquet (``topic, partition, offset,
timestamp, timestamp_type, key, value``) can be streamed instead through the
file source, which tracks processed files in the checkpoint just as Kafka
offsets are tracked. Both give the Kafka record shape used downstream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.numbering import number_rows
from ratewise.session import run_dir

#: Messages per batch of ordered publishing.
ORDERED_BATCH = 10_000_000

KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2"
DEFAULT_TOPIC = "reviews"

RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# Shape of exported topic records, used when a folder has no files yet.
RECORD_TABLE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, "
    "timestamp_type int, key binary, value binary"
)


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic from ``starting_offsets``.

    Extra ``options`` pass through, e.g. ``maxOffsetsPerTrigger`` to bound
    the size of a micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _record_shape(df: DataFrame) -> DataFrame:
    return df.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestamp_type").alias("timestampType"),
    )


def read_record_table_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream exported topic records from the Parquet files in ``folder``, or from its entry ``table`` alone.

    ``table`` may be a single file or a folder of files. New files dropped into the folder later are picked up by the next run
    on the same checkpoint; files already processed are never read again.
    The schema comes from the files present, or is the record shape above
    when the folder is still empty.
    """
    # Streams take a single file only by a pattern; the braces make the name one that matches nothing else.
    path, files = (f"{folder.rstrip('/')}/{{{table}}}", "*") if table else (folder, "*.parquet")
    try:
        schema = spark.read.option("pathGlobFilter", files).parquet(path).schema
    except AnalysisException:
        schema = RECORD_TABLE_SCHEMA
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _record_shape(reader.parquet(path))


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """The same records as a batch DataFrame."""
    return _record_shape(spark.read.parquet(path))


def write_topic(
    payloads: DataFrame,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Publish ``value`` payloads to Kafka with a null key; the write returns once flushed."""
    (
        payloads.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def _next_offset(spark: SparkSession, folder: str) -> int:
    """One past the highest offset already in ``folder`` (0 for a new folder)."""
    try:
        top = spark.read.parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if top is None else top + 1


RESUME_SCHEMA = "position long, review_id long, copies long"


def resume_point(spark: SparkSession, path: str) -> tuple[int, int | None, int]:
    """How far ordered publishing to ``path`` has come: messages sent, the last row's review_id, and how many rows with it."""
    try:
        points = spark.read.schema(RESUME_SCHEMA).json(f"{path}/resume")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return 0, None, 0
    last = points.where("position is not null").orderBy(F.col("position").desc()).first()
    return tuple(last) if last else (0, None, 0)


def publish_in_order(payloads: DataFrame, path: str, batch_rows: int = ORDERED_BATCH, most_batches: int | None = None) -> int:
    """Send ``payloads`` (review_id, value) to a topic with one partition, in order of review_id, and go on where an earlier run stopped.

    Messages get gapless positions from 0. Each batch of ``batch_rows`` becomes a folder of record files under
    ``<path>/records``, and then the resume point moves behind it. A run that stops in between writes
    that batch again, over itself, so nothing is missing or sent twice. New rows are found by their review_id, which must
    be larger than those sent before. ``most_batches`` ends a run early. Returns the number of messages sent.
    """
    spark = payloads.sparkSession
    sent, last_id, copies = resume_point(spark, path)
    pending = payloads.select("review_id", "value")
    if last_id is not None:
        pending = pending.where(F.col("review_id") >= last_id)
    # Rows that share a review_id are copies of each other, so it doesn't matter which of them have been sent.
    numbered, size = number_rows(pending, [F.col("review_id").asc()], "position")
    numbered = numbered.withColumn("position", F.col("position") + F.lit(sent - copies))
    end = sent - copies + size
    starts = range(sent, end, batch_rows)[:most_batches]
    if not starts:
        return 0
    # Sorted files let each batch read only its own rows.
    queue = run_dir(spark, "publish-queue")
    numbered.where(F.col("position") >= sent).write.parquet(queue)
    rows = spark.read.parquet(queue)
    for start in starts:
        batch = rows.where((F.col("position") >= start) & (F.col("position") < start + batch_rows))
        records = batch.select(
            F.lit(DEFAULT_TOPIC).alias("topic"),
            F.lit(0).alias("partition"),
            F.col("position").alias("offset"),
            F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        records.write.mode("overwrite").parquet(f"{path}/records/first={start}")
        done = min(start + batch_rows, end)
        last = batch.agg(F.max("review_id")).first()[0]
        same = rows.where((F.col("review_id") == last) & (F.col("position") < done)).count()
        if last == last_id:
            same += copies
        spark.createDataFrame([(done, last, same)], RESUME_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/resume")
    return done - sent


def write_record_files(payloads: DataFrame, folder: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append payloads to ``folder`` as topic records (null key), for offline runs and replays.

    Each write partition acts as a topic partition; offsets follow the
    payloads' order within it and continue after the highest offset already
    in the folder, so repeated publishes never reuse a position.
    """
    base = _next_offset(payloads.sparkSession, folder)
    in_partition = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    records = payloads.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(base).cast("bigint") + in_partition).alias("offset"),
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    records.write.mode("append").parquet(folder)
