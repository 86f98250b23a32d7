"""Store, lookup and producer jobs against their reference SQL."""

import pytest

from ratewise.plans import flow as FL
from ratewise.plans import model as MD
from ratewise.plans import stores as S
from tests.compare import assert_same

CASES = [
    (S.lookup_user, S.LOOKUP_USER_SQL),
    (S.serve_recommendation_lookups, S.SERVE_RECOMMENDATION_LOOKUPS_SQL),
    (S.request_hit_rate, S.REQUEST_HIT_RATE_SQL),
    (S.store_version_diff, S.STORE_VERSION_DIFF_SQL),
    (S.store_catalog_coverage, S.STORE_CATALOG_COVERAGE_SQL),
    (MD.upsert_recommendation_store, MD.UPSERT_RECOMMENDATION_STORE_SQL),
    (S.store_json_document, S.STORE_JSON_DOCUMENT_SQL),
    (S.serve_with_popularity_fallback, S.SERVE_WITH_POPULARITY_FALLBACK_SQL),
    (FL.resume_publishing, FL.RESUME_PUBLISHING_SQL),
    (FL.publish_review_events_job, FL.PUBLISH_REVIEW_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
