"""Streaming jobs: the final sink contents against reference SQL over the same records."""

import pytest

from ratewise.plans import messages as M
from ratewise.plans import streams as ST
from tests.compare import assert_same

CASES = [
    (ST.ingest_review_stream, ST.INGESTED_EVENTS_SQL),
    (ST.ingest_available_now, ST.INGESTED_EVENTS_SQL),
    (ST.stream_ingest_partitioned, ST.STREAM_INGEST_PARTITIONED_SQL),
    (ST.stream_parse_quality_counts, M.MESSAGE_PARSE_QUALITY_SQL),
    (ST.stream_product_activity, ST.STREAM_PRODUCT_ACTIVITY_SQL),
    (ST.stream_hourly_arrivals, ST.STREAM_HOURLY_ARRIVALS_SQL),
    (ST.stream_dedupe_events, ST.STREAM_DEDUPE_EVENTS_SQL),
    (ST.stream_latest_event_per_user, ST.STREAM_LATEST_EVENT_PER_USER_SQL),
    (ST.stream_score_events, ST.STREAM_SCORE_EVENTS_SQL),
    (ST.upsert_ratings_from_stream, ST.UPSERT_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_event_time_windows_count_only_complete_timed_events(spark, sf_dir, duck):
    out = ST.stream_event_time_windows(spark, sf_dir)
    total = sum(r["reviews"] for r in out.collect())
    complete = duck.execute(
        f"SELECT count(*) FROM ({M.PARSED_MESSAGES_SQL}) WHERE {ST.COMPLETE_SQL}"
    ).fetchall()[0][0]
    assert 0 < total <= complete
