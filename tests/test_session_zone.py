"""Day and month boundaries do not move with the session time zone."""

from datetime import UTC, datetime, timedelta

import pytest

from ratewise.plans import messages as M
from ratewise.plans import reviews as R
from ratewise.plans import stores as S
from ratewise.sources.topic import read_record_table, write_record_files
from tests.compare import assert_same

CASES = [
    (R.monthly_review_volume, R.MONTHLY_REVIEW_VOLUME_SQL),
    (M.event_arrival_lag, M.EVENT_ARRIVAL_LAG_SQL),
    (S.request_hit_rate, S.REQUEST_HIT_RATE_SQL),
]


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_utc_days_in_a_non_utc_session(pacific, sf_dir, duck, job, sql):
    assert_same(job(pacific, sf_dir), duck, sql)


def test_record_clock_is_utc(pacific, tmp_path):
    write_record_files(pacific.createDataFrame([("{}",)], "value string"), str(tmp_path / "records"))
    row = read_record_table(pacific, str(tmp_path / "records")).first()
    now = datetime.now(UTC).replace(tzinfo=None)
    assert abs(now - row["timestamp"]) < timedelta(minutes=10)
