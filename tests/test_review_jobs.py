"""Review-export jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from ratewise.plans import reviews as R
from tests.compare import assert_same

CASES = [
    (R.typed_review_scan, R.TYPED_REVIEW_SCAN_SQL),
    (R.drop_incomplete_reviews, R.DROP_INCOMPLETE_REVIEWS_SQL),
    (R.parse_review_scores, R.PARSE_REVIEW_SCORES_SQL),
    (R.filter_score_range, R.FILTER_SCORE_RANGE_SQL),
    (R.clean_reviews, R.CLEAN_REVIEWS_SQL),
    (R.quarantine_bad_reviews, R.QUARANTINE_BAD_REVIEWS_SQL),
    (R.cap_reviews, R.CAP_REVIEWS_SQL),
    (R.dedupe_review_export, R.DEDUPE_REVIEW_EXPORT_SQL),
    (R.cross_posted_reviews, R.CROSS_POSTED_REVIEWS_SQL),
    (R.profile_reviews, R.PROFILE_REVIEWS_SQL),
    (R.product_rating_summary, R.PRODUCT_RATING_SUMMARY_SQL),
    (R.user_activity_summary, R.USER_ACTIVITY_SUMMARY_SQL),
    (R.score_distribution, R.SCORE_DISTRIBUTION_SQL),
    (R.monthly_review_volume, R.MONTHLY_REVIEW_VOLUME_SQL),
    (R.helpfulness_by_score, R.HELPFULNESS_BY_SCORE_SQL),
    (R.review_length_by_score, R.REVIEW_LENGTH_BY_SCORE_SQL),
    (R.rating_matrix_density, R.RATING_MATRIX_DENSITY_SQL),
    (R.reviews_per_user_histogram, R.REVIEWS_PER_USER_HISTOGRAM_SQL),
    (R.top_products_by_reviews, R.TOP_PRODUCTS_BY_REVIEWS_SQL),
    (R.split_ratings, R.SPLIT_RATINGS_SQL),
    (R.mean_baseline_rmse, R.MEAN_BASELINE_RMSE_SQL),
    (R.reviews_to_events, R.REVIEWS_TO_EVENTS_SQL),
    (R.user_dictionary, R.USER_DICTIONARY_SQL),
    (R.product_dictionary, R.PRODUCT_DICTIONARY_SQL),
    (R.ratings_matrix, R.RATINGS_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
