"""Jobs over the review export: typed scans, cleaning stages, profiles and sketches.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame. Beside each job sits its
reference SQL (DuckDB dialect, over the raw tables registered as views),
which states the same result declaratively and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.reviews import is_clean, parse_score
from ratewise.operators import cleaning, profiling, sketches
from ratewise.operators.events import encode_payloads
from ratewise.operators.indexing import build_id_dictionary, encode_ids, to_ratings
from ratewise.operators.scoring import mean_baseline_rmse as _mean_baseline
from ratewise.operators.scoring import split_ratings as _split_ratings
from ratewise.session import run_dir
from ratewise.sources.tables import read_table


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_export")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(export(spark, data_dir))


# --- reference SQL building blocks -------------------------------------------------

PRESENT_FOUR_SQL = (
    "user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL AND product_id <> '' "
    "AND score IS NOT NULL AND score <> '' AND time IS NOT NULL AND time <> ''"
)
SCORE_FLOAT_SQL = (
    "CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(score) AS FLOAT) WHEN lower(trim(score)) = 'nan' THEN CAST('NaN' AS FLOAT) END"
)
TIME_WHOLE_SQL = (
    "CASE WHEN regexp_full_match(trim(time), '[+-]?[0-9]+') THEN TRY_CAST(trim(time) AS BIGINT) END"
)

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, user_id, product_id, score, time FROM (
  SELECT review_id, user_id, product_id, {SCORE_FLOAT_SQL} AS score, {TIME_WHOLE_SQL} AS time
  FROM review_export WHERE {PRESENT_FOUR_SQL}
) WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 1 AND 5 AND time IS NOT NULL
"""

CLEAN_WITH_TEXT_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, product_id, {SCORE_FLOAT_SQL} AS score, {TIME_WHOLE_SQL} AS time,
         helpfulness_numerator, helpfulness_denominator, text
  FROM review_export WHERE {PRESENT_FOUR_SQL}
) WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 1 AND 5 AND time IS NOT NULL
"""

# --- cleaning stages ---------------------------------------------------------------


def typed_review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row typed by column name, before any filtering."""
    return cleaning.typed_reviews(export(spark, data_dir))


TYPED_REVIEW_SCAN_SQL = f"""
SELECT review_id, NULLIF(user_id, '') AS user_id, NULLIF(product_id, '') AS product_id,
       {SCORE_FLOAT_SQL} AS score, {TIME_WHOLE_SQL} AS time
FROM review_export
"""


def drop_incomplete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all of user, product, score and time present, fields still text."""
    return cleaning.drop_incomplete(export(spark, data_dir))


DROP_INCOMPLETE_REVIEWS_SQL = f"""
SELECT review_id, user_id, product_id, score, time FROM review_export WHERE {PRESENT_FOUR_SQL}
"""


def parse_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with a numeric score as float; no range check yet."""
    return cleaning.parse_scores(export(spark, data_dir))


PARSE_REVIEW_SCORES_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, product_id, {SCORE_FLOAT_SQL} AS score, time
  FROM review_export WHERE {PRESENT_FOUR_SQL}
) WHERE score IS NOT NULL AND NOT isnan(score)
"""


def filter_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerically scored complete rows with 1 <= score <= 5; time not yet checked."""
    return cleaning.filter_score_range(export(spark, data_dir))


FILTER_SCORE_RANGE_SQL = f"""
SELECT * FROM (
  SELECT review_id, user_id, product_id, {SCORE_FLOAT_SQL} AS score, time
  FROM review_export WHERE {PRESENT_FOUR_SQL}
) WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 1 AND 5
"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table the training job uses."""
    return clean(spark, data_dir)


def quarantine_bad_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table and, beside it, every rejected row with its first failing rule.

    Returns the quarantine table read back.
    """
    target = out_dir or run_dir(spark, "cleaning")
    cleaning.split_clean_and_quarantine(export(spark, data_dir), f"{target}/clean", f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


QUARANTINE_BAD_REVIEWS_SQL = f"""
SELECT review_id, reason FROM (
  SELECT review_id,
    CASE WHEN NOT ({PRESENT_FOUR_SQL}) OR ({PRESENT_FOUR_SQL}) IS NULL THEN 'missing_field'
         WHEN s IS NULL OR isnan(s) THEN 'bad_score'
         WHEN NOT (s BETWEEN 1 AND 5) THEN 'score_out_of_range'
         WHEN t IS NULL THEN 'bad_time' END AS reason
  FROM (SELECT *, {SCORE_FLOAT_SQL} AS s, {TIME_WHOLE_SQL} AS t FROM review_export)
) WHERE reason IS NOT NULL
"""


def cap_reviews(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """A repeatable first ``n`` clean reviews (all of them when ``n <= 0``)."""
    return cleaning.cap_reviews(clean(spark, data_dir), n)


CAP_REVIEWS_SQL = f"""
SELECT * FROM ({CLEAN_REVIEWS_SQL})
ORDER BY user_id, product_id, score, time, review_id LIMIT 5000
"""


def dedupe_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One export row per review id."""
    return cleaning.dedupe_export(export(spark, data_dir))


DEDUPE_REVIEW_EXPORT_SQL = """
SELECT review_id, any_value(product_id) AS product_id, any_value(user_id) AS user_id,
       any_value(profile_name) AS profile_name,
       any_value(helpfulness_numerator) AS helpfulness_numerator,
       any_value(helpfulness_denominator) AS helpfulness_denominator,
       any_value(score) AS score, any_value(time) AS time, any_value(summary) AS summary,
       any_value(text) AS text
FROM (SELECT DISTINCT * FROM review_export) GROUP BY review_id
"""


def cross_posted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of one user's identical reviews (same time and text) posted to several products."""
    return profiling.cross_posted_reviews(export(spark, data_dir))


CROSS_POSTED_REVIEWS_SQL = """
SELECT user_id, time, min(review_id) AS first_review_id,
       count(DISTINCT product_id) AS product_count, count(DISTINCT review_id) AS review_count
FROM review_export
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND time IS NOT NULL AND text IS NOT NULL
GROUP BY user_id, time, text HAVING count(DISTINCT product_id) > 1
"""

# --- profiles -------------------------------------------------------------------


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows, distinct users and distinct products."""
    return profiling.profile_reviews(clean(spark, data_dir))


PROFILE_REVIEWS_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT product_id) AS distinct_products
FROM ({CLEAN_REVIEWS_SQL})
"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: clean reviews, distinct reviewers and score statistics."""
    return profiling.product_rating_summary(clean(spark, data_dir))


PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       avg(CAST(score AS DOUBLE)) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY product_id
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: clean reviews, distinct products, mean score, first and last time."""
    return profiling.user_activity_summary(clean(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products,
       avg(CAST(score AS DOUBLE)) AS avg_score, min(time) AS first_time, max(time) AS last_time
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY user_id
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per parsed score value and their share."""
    return profiling.score_distribution(clean(spark, data_dir))


SCORE_DISTRIBUTION_SQL = f"""
SELECT score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY score
"""


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews, reviewers and mean score per UTC month of review time."""
    return profiling.monthly_review_volume(clean(spark, data_dir))


MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp(time * 1000000)) AS DATE) AS month,
       count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       avg(CAST(score AS DOUBLE)) AS avg_score
FROM ({CLEAN_REVIEWS_SQL}) WHERE time >= 0 AND time < 253402300800 GROUP BY 1
"""


def helpfulness_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score: reviews, total and helpful votes, and their ratio."""
    ex = export(spark, data_dir)
    rows = ex.where(is_clean(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time")))
    rows = rows.select(
        parse_score("score").alias("score"), "helpfulness_numerator", "helpfulness_denominator"
    )
    return profiling.helpfulness_by_score(rows)


HELPFULNESS_BY_SCORE_SQL = f"""
SELECT score, count(*) AS reviews, sum(helpfulness_denominator) AS votes,
       sum(helpfulness_numerator) AS helpful,
       CASE WHEN sum(helpfulness_denominator) <> 0
            THEN sum(helpfulness_numerator) / sum(helpfulness_denominator) END AS helpful_ratio
FROM ({CLEAN_WITH_TEXT_SQL}) GROUP BY score
"""


def review_length_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score: reviews, mean and longest body length in code points."""
    ex = export(spark, data_dir)
    rows = ex.where(is_clean(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time")))
    return profiling.review_length_by_score(rows.select(parse_score("score").alias("score"), "text"))


REVIEW_LENGTH_BY_SCORE_SQL = f"""
SELECT score, count(*) AS reviews, avg(CAST(length(text) AS DOUBLE)) AS avg_length,
       CAST(max(length(text)) AS BIGINT) AS max_length
FROM ({CLEAN_WITH_TEXT_SQL}) GROUP BY score
"""


def rating_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sparsity of the user-by-product rating matrix."""
    return profiling.rating_matrix_density(clean(spark, data_dir))


RATING_MATRIX_DENSITY_SQL = f"""
WITH c AS ({CLEAN_REVIEWS_SQL}), p AS (SELECT user_id, product_id, count(*) AS n FROM c GROUP BY 1, 2)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT product_id) AS products, count(*) AS pairs,
       count(*) FILTER (WHERE n > 1) AS repeated_pairs,
       CASE WHEN count(DISTINCT user_id) > 0 AND count(DISTINCT product_id) > 0
            THEN count(*) / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT product_id)) END
         AS density
FROM p
"""


def reviews_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with exactly k clean reviews, for each k."""
    return profiling.reviews_per_user_histogram(clean(spark, data_dir))


REVIEWS_PER_USER_HISTOGRAM_SQL = f"""
SELECT reviews, count(*) AS users
FROM (SELECT user_id, count(*) AS reviews FROM ({CLEAN_REVIEWS_SQL}) GROUP BY user_id)
GROUP BY reviews
"""


def top_products_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-reviewed products, the popularity fallback for cold users."""
    return profiling.top_products_by_reviews(clean(spark, data_dir), 20)


TOP_PRODUCTS_BY_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, product_id) AS INTEGER) AS rank,
       product_id, reviews
FROM (SELECT product_id, count(*) AS reviews FROM ({CLEAN_REVIEWS_SQL}) GROUP BY product_id)
ORDER BY reviews DESC, product_id LIMIT 20
"""

# --- sketches -------------------------------------------------------------------


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows, and estimated distinct users and products."""
    return sketches.approx_distinct_counts(clean(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exact reviews and estimated distinct reviewers."""
    return sketches.approx_product_reach(clean(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: approximate median and 90th-percentile score."""
    return sketches.approx_score_quantiles(clean(spark, data_dir))


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products drawing at least 1% of clean reviews, from a frequent-items sketch."""
    return sketches.approx_popular_products(clean(spark, data_dir), 0.01)


# --- dictionaries, matrix and split ---------------------------------------------------


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean review with its train, validation or test split."""
    return _split_ratings(clean(spark, data_dir))


SPLIT_BUCKET_SQL = (
    "CAST(CAST('0x' || substr(md5('42|' || user_id || '|' || product_id || '|' || CAST(time AS VARCHAR)), 1, 8)"
    " AS BIGINT) % 100 AS INTEGER)"
)
SPLIT_NAME_SQL = (
    f"CASE WHEN {SPLIT_BUCKET_SQL} < 80 THEN 'train' WHEN {SPLIT_BUCKET_SQL} < 90 THEN 'validation' "
    "ELSE 'test' END"
)

SPLIT_RATINGS_SQL = f"""
SELECT review_id, user_id, product_id, time, score AS rating, {SPLIT_NAME_SQL} AS split
FROM ({CLEAN_REVIEWS_SQL})
"""


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the training mean for every held-out review."""
    return _mean_baseline(clean(spark, data_dir))


MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS (SELECT score, {SPLIT_NAME_SQL} AS split FROM ({CLEAN_REVIEWS_SQL})),
m AS (SELECT avg(CAST(score AS DOUBLE)) AS train_mean FROM s WHERE split = 'train'),
names AS (SELECT * FROM (VALUES ('validation'), ('test')) t(split))
SELECT names.split, count(s.score) AS rows, m.train_mean,
       sqrt(avg(power(CAST(s.score AS DOUBLE) - m.train_mean, 2))) AS rmse
FROM names CROSS JOIN m LEFT JOIN s ON s.split = names.split
GROUP BY names.split, m.train_mean
"""

# --- events from reviews -------------------------------------------------------------


def reviews_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable export rows as events with string ids and integer score and time."""
    return cleaning.to_events(export(spark, data_dir))


DECIMAL_DOUBLE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)

REVIEWS_TO_EVENTS_SQL = f"""
SELECT review_id, user_id, product_id, CAST(trunc(s) AS INTEGER) AS score, CAST(trunc(t) AS BIGINT) AS time
FROM (SELECT *, {DECIMAL_DOUBLE_SQL.format(c='score')} AS s, {DECIMAL_DOUBLE_SQL.format(c='time')} AS t
      FROM review_export WHERE {PRESENT_FOUR_SQL})
WHERE s IS NOT NULL AND t IS NOT NULL
"""


def encode_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of usable reviews with their UTF-8 JSON payloads."""
    return encode_payloads(cleaning.to_events(export(spark, data_dir)))


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users numbered from 0, most frequent first, ties by binary id order."""
    return build_id_dictionary(clean(spark, data_dir), "user_id").frame


USER_DICTIONARY_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS index,
       count(*) AS frequency
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY user_id
"""


def product_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products numbered from 0, most frequent first, ties by binary id order."""
    return build_id_dictionary(clean(spark, data_dir), "product_id").frame


PRODUCT_DICTIONARY_SQL = f"""
SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS INTEGER) AS index,
       count(*) AS frequency
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY product_id
"""


def ratings_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews as (user_index, product_index, rating) triples."""
    c = clean(spark, data_dir)
    users = build_id_dictionary(c, "user_id")
    products = build_id_dictionary(c, "product_id")
    return to_ratings(encode_ids(c, users, products))


RATINGS_MATRIX_SQL = f"""
WITH c AS ({CLEAN_REVIEWS_SQL}),
u AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS ui FROM c GROUP BY 1),
p AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS pi FROM c GROUP BY 1)
SELECT CAST(ui AS INTEGER) AS user_index, CAST(pi AS INTEGER) AS product_index, score AS rating
FROM c JOIN u USING (user_id) JOIN p USING (product_id)
"""

