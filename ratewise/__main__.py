"""Command line: ``python -m ratewise <job> [options]`` (or through ``spark-submit``).

Jobs:

* ``train``   - clean, index, split, fit, evaluate, save model and store, write the report;
* ``publish`` - send every usable export review to the ``reviews`` topic;
* ``ingest``  - stream the topic into the checkpointed JSON-lines event log;
* ``refresh`` - check, publish, train and ingest once, in order, failing fast;
* ``lookup``  - print one user's recommendations from the store;
* ``recent``  - print the newest events of the log.
"""

from __future__ import annotations

import argparse
import json
import sys

from ratewise.session import build_session


def _train(argv: list[str]) -> None:
    from ratewise.plans.training import train_recommender

    p = argparse.ArgumentParser(prog="ratewise train", description="Train the recommender.")
    p.add_argument("--data", required=True, help="review export: a .csv file or a Parquet table")
    p.add_argument("--model-path", required=True)
    p.add_argument("--recommendations-path", required=True)
    p.add_argument("--metrics-path", required=True)
    p.add_argument("--limit", type=int, default=0, help="optional row cap; 0 or less means all rows")
    p.add_argument("--rank", type=int, default=10)
    p.add_argument("--max-iter", type=int, default=10)
    p.add_argument("--reg-param", type=float, default=0.1)
    p.add_argument("--top-n", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--blocks", type=int, help="ALS user and product blocks; default: the setting spark.ratewise.als.blocks, or 10")
    a = p.parse_args(argv)
    spark = build_session("ratewise-train")
    report = train_recommender(
        spark,
        a.data,
        a.model_path,
        a.recommendations_path,
        a.metrics_path,
        limit=a.limit,
        rank=a.rank,
        max_iter=a.max_iter,
        reg_param=a.reg_param,
        top_n=a.top_n,
        seed=a.seed,
        blocks=a.blocks,
    )
    print(report.toJSON().first())


def _publish(argv: list[str]) -> None:
    from ratewise.plans.flow import publish_review_events

    p = argparse.ArgumentParser(prog="ratewise publish", description="Publish reviews as topic messages.")
    p.add_argument("--csv", required=True, help="review export: a .csv file or a Parquet table")
    p.add_argument("--topic", default="reviews")
    p.add_argument("--bootstrap-server", help="Kafka bootstrap server")
    p.add_argument("--records-dir", help="write records as Parquet here instead of Kafka")
    p.add_argument("--limit", type=int, default=0, help="optional row cap; 0 or less means all rows")
    a = p.parse_args(argv)
    spark = build_session("ratewise-publish")
    publish_review_events(
        spark, a.csv, a.topic, bootstrap_server=a.bootstrap_server, limit=a.limit, records_dir=a.records_dir
    )


def _ingest(argv: list[str]) -> None:
    from ratewise.streaming.ingest import main

    main(argv)


def _refresh(argv: list[str]) -> None:
    from ratewise.plans.flow import refresh_flow

    p = argparse.ArgumentParser(prog="ratewise refresh", description="Run the refresh flow once.")
    p.add_argument("--data-dir", required=True, help="folder holding review_export and review_messages")
    a = p.parse_args(argv)
    spark = build_session("ratewise-refresh")
    steps = refresh_flow(spark, a.data_dir).collect()
    for s in steps:
        print(f"{s['step']} {s['name']}: {'ok' if s['ok'] else 'FAILED'} {s['detail'] or ''}")
    if not all(s["ok"] for s in steps):
        sys.exit(1)


def _lookup(argv: list[str]) -> None:
    from ratewise.sources.store import lookup_user, read_store

    p = argparse.ArgumentParser(prog="ratewise lookup", description="Print one user's recommendations, best first.")
    p.add_argument("--recommendations-path", required=True, help="store written by the train job")
    p.add_argument("--user-id", required=True)
    a = p.parse_args(argv)
    found = lookup_user(read_store(build_session("ratewise-lookup"), a.recommendations_path), a.user_id).first()
    if found is None:
        sys.exit(f"no recommendations for user {a.user_id}")
    print(json.dumps({"user_id": a.user_id, "recommendations": found["recommendations"]}))


def _recent(argv: list[str]) -> None:
    from ratewise.operators.log import check_limit, recent_events_in_folder
    from ratewise.sources.event_log import read_newest_events

    p = argparse.ArgumentParser(prog="ratewise recent", description="Print the newest events of a log, one JSON object a line.")
    p.add_argument("--log-path", required=True, help="event log written by the ingest job")
    p.add_argument("--limit", type=int, default=20)
    a = p.parse_args(argv)
    newest = read_newest_events(build_session("ratewise-recent"), a.log_path, check_limit(a.limit))
    events = recent_events_in_folder(newest, a.limit)
    for line in events.orderBy("rank").drop("rank", "file_path").toJSON().collect():
        print(line)


JOBS = {
    "train": _train,
    "publish": _publish,
    "ingest": _ingest,
    "refresh": _refresh,
    "lookup": _lookup,
    "recent": _recent,
}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in JOBS:
        print(__doc__)
        sys.exit(2)
    JOBS[argv[0]](argv[1:])


if __name__ == "__main__":
    main()
