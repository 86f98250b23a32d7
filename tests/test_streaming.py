"""Streaming ingest and stateful queries on small topic records built here."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from ratewise.plans.streams import stream_ingest_partitioned, stream_score_events
from ratewise.sources.topic import read_record_table_stream, write_record_files
from ratewise.streaming import queries as sq
from ratewise.streaming.ingest import ingest_available, read_log
from ratewise.streaming.sinks import read_latest

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp_ntz, "
    "timestamp_type int, key binary, value binary"
)
T0 = dt.datetime(2026, 5, 15, 0, 0, 0)


def payload(user, product, score, time):
    return json.dumps({"user_id": user, "product_id": product, "score": score, "time": time}).encode()


def write_records(spark, folder, rows):
    """rows: (partition, offset, seconds after T0, payload bytes or None)."""
    data = [("reviews", p, o, T0 + dt.timedelta(seconds=s), 0, None, v) for p, o, s, v in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Made-up topic records: a rerun repeats payload a later, one record is junk.
FIRST = [
    (0, 0, 10, payload("u1", "p1", 5, 100)),
    (0, 1, 20, payload("u2", "p1", 3, 200)),
    (0, 2, 30, b"garbage"),
]
SECOND = [
    (0, 3, 4000, payload("u1", "p1", 5, 100)),
    (0, 4, 4010, payload("u1", "p2", 4, 300)),
    (0, 5, 4020, None),
]


def test_ingest_resumes_without_loss_or_repeat(spark, tmp_path):
    topic, log, ck = str(tmp_path / "topic"), str(tmp_path / "log"), str(tmp_path / "ck")
    write_records(spark, topic, FIRST)
    ingest_available(read_record_table_stream(spark, topic), log, ck)
    assert read_log(spark, log).count() == 3
    ingest_available(read_record_table_stream(spark, topic), log, ck)
    assert read_log(spark, log).count() == 3
    write_records(spark, topic, SECOND)
    ingest_available(read_record_table_stream(spark, topic), log, ck)
    # A file left by a failed attempt is in the folder but in no commit file.
    (tmp_path / "log" / "part-99999-stray.json").write_text('{"user_id":"x"}\n')
    rows = read_log(spark, log).collect()
    assert len(rows) == 6
    assert sum(1 for r in rows if r["user_id"] is None) == 2
    assert sum(1 for r in rows if (r["user_id"], r["time"]) == ("u1", 100)) == 2


def _run(spark, tmp_path, query, name, per_trigger=1):
    topic = str(tmp_path / "topic")
    write_records(spark, topic, FIRST)
    write_records(spark, topic, SECOND)
    stream = read_record_table_stream(spark, topic, max_files_per_trigger=per_trigger)
    out, ck = str(tmp_path / name), str(tmp_path / f"{name}-ck")
    query(stream, out, ck).awaitTermination()
    return out


def test_stream_dedupe_keeps_first_position_across_batches(spark, tmp_path):
    out = _run(spark, tmp_path, sq.dedupe_events, "dedupe")
    rows = read_latest(spark, out, ["user_id", "product_id", "score", "time"], "x int").collect()
    first = {(r["user_id"], r["time"]): (r["first"]["partition"], r["first"]["offset"]) for r in rows}
    assert first == {("u1", 100): (0, 0), ("u2", 200): (0, 1), ("u1", 300): (0, 4)}


def test_stream_latest_event_per_user_and_counts(spark, tmp_path):
    out = _run(spark, tmp_path, sq.latest_event_per_user, "latest")
    rows = {r["user_id"]: r for r in read_latest(spark, out, ["user_id"], "x int").collect()}
    assert rows["u1"]["latest"]["time"] == 300 and rows["u1"]["events"] == 3
    assert rows["u2"]["events"] == 1


def test_stream_hourly_windows_count_every_record(spark, tmp_path):
    out = _run(spark, tmp_path, sq.hourly_arrivals, "hourly")
    state = read_latest(spark, out, ["window_start", "window_end", "user_key"], "x int")
    got = {r["window_start"]: (r["messages"], r["complete"], r["distinct_users"])
           for r in sq.hourly_arrivals_result(state).collect()}
    assert got == {T0: (3, 2, 2), T0 + dt.timedelta(hours=1): (3, 2, 1)}


def test_repeated_publishes_never_reuse_a_topic_position(spark, tmp_path):
    folder = str(tmp_path / "records")
    # Made-up payloads published twice into the same folder.
    payloads = spark.createDataFrame([(payload("u1", "p1", 5, i),) for i in range(5)], "value binary")
    write_record_files(payloads, folder)
    write_record_files(payloads, folder)
    rows = spark.read.parquet(folder).select("partition", "offset").collect()
    assert len(rows) == 10 and len({tuple(r) for r in rows}) == 10


def test_hourly_windows_with_a_lateness_bound_keep_in_order_records(spark, tmp_path):
    topic = str(tmp_path / "topic")
    write_records(spark, topic, FIRST)
    write_records(spark, topic, SECOND)
    stream = read_record_table_stream(spark, topic, max_files_per_trigger=1)
    out, ck = str(tmp_path / "late"), str(tmp_path / "late-ck")
    sq.hourly_arrivals(stream, out, ck, lateness="2 hours").awaitTermination()
    state = read_latest(spark, out, ["window_start", "window_end", "user_key"], "x int")
    got = {r["window_start"]: r["messages"] for r in sq.hourly_arrivals_result(state).collect()}
    assert got == {T0: 3, T0 + dt.timedelta(hours=1): 3}


def test_event_time_windows_drop_events_later_than_the_delay(spark, tmp_path):
    day = 86400
    now = 1_779_000_000  # a review time on 2026-05-17
    topic = str(tmp_path / "topic")
    # Made-up events in three files, read oldest first, one file per micro-batch.
    # Spark filters late rows against the previous batch's watermark, so the
    # watermark set by the first file (now - 2 days) applies from the third.
    batches = [
        [(0, 0, 0, payload("u1", "p1", 5, now))],
        [(0, 1, 10, payload("u2", "p2", 5, now))],
        [
            (0, 2, 20, payload("u3", "p1", 4, now - 1 * day)),  # within the delay: counted
            (0, 3, 30, payload("u4", "p1", 3, now - 5 * day)),  # past the delay: dropped
        ],
    ]
    for age, rows in zip((3, 2, 1), batches):
        before = set(os.listdir(topic)) if os.path.isdir(topic) else set()
        write_records(spark, topic, rows)
        stamp = time.time() - age * 3600
        for f in set(os.listdir(topic)) - before:
            os.utime(os.path.join(topic, f), (stamp, stamp))
    stream = read_record_table_stream(spark, topic, max_files_per_trigger=1)
    out, ck = str(tmp_path / "days"), str(tmp_path / "days-ck")
    sq.event_time_windows(stream, out, ck, delay="2 days").awaitTermination()
    got = {r["day"]: r["reviews"] for r in read_latest(spark, out, ["day"], "day date, reviews bigint").collect()}
    assert got == {dt.date(2026, 5, 17): 2, dt.date(2026, 5, 16): 1}


def test_stream_dedupe_state_survives_a_restart(spark, tmp_path):
    topic, out, ck = str(tmp_path / "topic"), str(tmp_path / "dedupe"), str(tmp_path / "dedupe-ck")
    write_records(spark, topic, FIRST)
    sq.dedupe_events(read_record_table_stream(spark, topic), out, ck).awaitTermination()
    write_records(spark, topic, SECOND)
    sq.dedupe_events(read_record_table_stream(spark, topic), out, ck).awaitTermination()
    rows = read_latest(spark, out, ["user_id", "product_id", "score", "time"], "x int").collect()
    first = {(r["user_id"], r["time"]): (r["first"]["partition"], r["first"]["offset"]) for r in rows}
    assert first == {("u1", 100): (0, 0), ("u2", 200): (0, 1), ("u1", 300): (0, 4)}


def test_partitioned_ingest_restarts_without_duplicates(spark, tmp_path):
    topic, table, ck = str(tmp_path / "topic"), str(tmp_path / "table"), str(tmp_path / "table-ck")
    write_records(spark, topic, FIRST)
    sq.ingest_partitioned(read_record_table_stream(spark, topic), table, ck).awaitTermination()
    sq.ingest_partitioned(read_record_table_stream(spark, topic), table, ck).awaitTermination()
    write_records(spark, topic, SECOND)
    sq.ingest_partitioned(read_record_table_stream(spark, topic), table, ck).awaitTermination()
    rows = spark.read.parquet(table).select("partition", "offset", "day").collect()
    assert sorted((r["partition"], r["offset"]) for r in rows) == [(0, i) for i in range(6)]
    assert {r["day"] for r in rows} == {T0.date()}


def test_topic_table_may_be_a_folder_or_a_single_file(spark, tmp_path):
    many, one = tmp_path / "many", tmp_path / "one"
    write_records(spark, str(many / "review_messages.parquet"), FIRST)
    write_records(spark, str(many / "review_messages.parquet"), SECOND)
    write_records(spark, str(many / "other.parquet"), FIRST)
    write_records(spark, str(tmp_path / "part"), FIRST)
    one.mkdir()
    next((tmp_path / "part").glob("*.parquet")).rename(one / "review_messages.parquet")
    assert sorted(r["offset"] for r in stream_ingest_partitioned(spark, str(many)).collect()) == [0, 1, 2, 3, 4, 5]
    assert sorted(r["offset"] for r in stream_ingest_partitioned(spark, str(one)).collect()) == [0, 1, 2]


def test_events_of_a_folder_table_are_scored(spark, tmp_path):
    write_records(spark, f"{tmp_path}/review_messages.parquet", FIRST)
    write_records(spark, f"{tmp_path}/review_messages.parquet", SECOND)
    vectors = [("user", 0, [1.0, 2.0]), ("product", 0, [3.0, 0.5]), ("product", 1, [0.0, 1.0])]
    labels = [("user", "u1", 0), ("product", "p1", 0), ("product", "p2", 1)]
    spark.createDataFrame(vectors, "side string, vec_id bigint, features array<float>").write.parquet(f"{tmp_path}/model_vectors.parquet")
    spark.createDataFrame(labels, "side string, label string, vec_id bigint").write.parquet(f"{tmp_path}/id_labels.parquet")
    scored = stream_score_events(spark, str(tmp_path)).select("offset", "prediction").collect()
    assert sorted(map(tuple, scored)) == [(0, 4.0), (3, 4.0), (4, 2.0)]
