"""Jobs over exported recommendation stores and the lookup requests they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import stores as st
from ratewise.plans.reviews import CLEAN_REVIEWS_SQL, clean
from ratewise.session import run_dir
from ratewise.sources.store import current_store, lookup_user as _lookup, read_store_documents, write_store_documents
from ratewise.sources.tables import read_table


def store_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_docs")


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_store(store_docs(spark, data_dir))


def read_recommendation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current store: one row per user with the ordered product list."""
    return store(spark, data_dir)


# The current store in DuckDB: latest version per file, its body entries, then
# the latest-written (greatest path) file per user. DuckDB returns the first
# value of a repeated key, so this SQL assumes bodies do not repeat keys.
CURRENT_STORE_SQL = """
WITH latest AS (
  SELECT path, written_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC) AS v FROM store_docs
  ) WHERE v = 1
), entries AS (
  SELECT path, written_at, k.key AS user_id, k.pos AS pos,
         CAST(json_extract(body, '$."' || replace(k.key, '"', '\\"') || '"') AS VARCHAR[]) AS recs
  FROM latest, (SELECT unnest(json_keys(body)) AS key, generate_subscripts(json_keys(body), 1) AS pos) k
)
SELECT user_id, recs AS recommendations FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, path DESC, pos DESC) AS w
  FROM entries
) WHERE w = 1
"""


def most_requested_user(requests: DataFrame) -> str | None:
    """The user id named by the most recommendations requests (ties: smallest id)."""
    top = (
        requests.where((F.col("route") == "recommendations") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("user_id").asc())
        .limit(1)
        .first()
    )
    return None if top is None else top["user_id"]


def lookup_user(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Exact lookup of one user's list in the current store; no rows means not found.

    Without ``user_id`` the most requested user of the request log is looked up.
    """
    if user_id is None:
        user_id = most_requested_user(read_table(spark, data_dir, "api_requests"))
    return _lookup(store(spark, data_dir), user_id if user_id is not None else "")


def serve_recommendation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged recommendations request from the current store."""
    requests = read_table(spark, data_dir, "api_requests")
    return st.serve_recommendation_lookups(requests, store(spark, data_dir))


def popular_products(reviews: DataFrame, n: int = 5) -> list[str]:
    """The ``n`` products with the most reviews, ties by id."""
    counts = reviews.groupBy("product_id").agg(F.count("*").alias("reviews"))
    return [r["product_id"] for r in counts.orderBy(F.col("reviews").desc(), "product_id").limit(n).collect()]


def serve_with_popularity_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged recommendations request, with the most-reviewed products for users without a list."""
    requests = read_table(spark, data_dir, "api_requests")
    return st.serve_with_fallback(requests, store(spark, data_dir), popular_products(clean(spark, data_dir)))


def store_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current store written as JSON documents of up to 50 users, read back."""
    path = run_dir(spark, "store-documents")
    write_store_documents(store(spark, data_dir), path, most_users=50)
    return read_store_documents(spark, path)


STORE_JSON_DOCUMENT_SQL = f"""
SELECT CAST((row_number() OVER (ORDER BY user_id) - 1) // 50 AS INTEGER) AS document, user_id, recommendations
FROM ({CURRENT_STORE_SQL})
"""


def request_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of recommendations requests the current store can answer."""
    requests = read_table(spark, data_dir, "api_requests")
    return st.request_hit_rate(requests, store(spark, data_dir))


def store_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users added, removed, changed or unchanged between a file's two latest versions."""
    return st.store_version_diff(store_docs(spark, data_dir))


def store_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue the current store recommends, and how concentrated it is."""
    return st.store_catalog_coverage(store(spark, data_dir))


LOOKUP_USER_SQL = f"""
WITH u AS (
  SELECT user_id FROM api_requests WHERE route = 'recommendations' AND user_id IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT s.user_id, s.recommendations FROM ({CURRENT_STORE_SQL}) s JOIN u ON s.user_id = u.user_id
"""

SERVE_RECOMMENDATION_LOOKUPS_SQL = f"""
SELECT r.request_id, r.user_id, s.user_id IS NOT NULL AS found, s.recommendations
FROM api_requests r LEFT JOIN ({CURRENT_STORE_SQL}) s ON r.user_id = s.user_id
WHERE r.route = 'recommendations'
"""

SERVE_WITH_POPULARITY_FALLBACK_SQL = f"""
WITH popular AS (
  SELECT list(product_id ORDER BY n DESC, product_id) AS products FROM (
    SELECT product_id, count(*) AS n FROM ({CLEAN_REVIEWS_SQL}) GROUP BY product_id ORDER BY n DESC, product_id LIMIT 5
  )
)
SELECT r.request_id, r.user_id, CASE WHEN s.recommendations IS NULL THEN 'popular' ELSE 'store' END AS source,
       coalesce(s.recommendations, (SELECT products FROM popular), []) AS recommendations
FROM api_requests r LEFT JOIN ({CURRENT_STORE_SQL}) s ON r.user_id = s.user_id
WHERE r.route = 'recommendations'
"""

REQUEST_HIT_RATE_SQL = f"""
SELECT CAST(r.requested_at AS DATE) AS day, count(*) AS requests, count(s.user_id) AS found,
       count(s.user_id) / count(*) AS hit_rate
FROM api_requests r LEFT JOIN ({CURRENT_STORE_SQL}) s ON r.user_id = s.user_id
WHERE r.route = 'recommendations' GROUP BY 1
"""

# Entries of one store version. DuckDB returns the first value of a repeated
# key, so this SQL assumes store bodies do not repeat keys.
_VERSION_ENTRIES_SQL = """
SELECT path, v, k.key AS user_id,
       CAST(json_extract(body, '$."' || replace(k.key, '"', '\\"') || '"') AS VARCHAR[]) AS recs
FROM versions, (SELECT unnest(json_keys(body)) AS key) k
"""

STORE_VERSION_DIFF_SQL = f"""
WITH versions AS (
  SELECT path, body, v FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY written_at DESC) AS v,
           count(*) OVER (PARTITION BY path) AS n
    FROM (SELECT DISTINCT path, written_at, body FROM store_docs)
  ) WHERE v <= 2 AND n >= 2
), e AS ({_VERSION_ENTRIES_SQL}),
n AS (SELECT DISTINCT path, user_id, recs FROM e WHERE v = 1),
o AS (SELECT DISTINCT path, user_id, recs FROM e WHERE v = 2)
SELECT coalesce(n.path, o.path) AS path, coalesce(n.user_id, o.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed'
            WHEN n.recs = o.recs THEN 'same' ELSE 'changed' END AS change
FROM n FULL OUTER JOIN o ON n.path = o.path AND n.user_id = o.user_id
"""

STORE_CATALOG_COVERAGE_SQL = f"""
WITH s AS ({CURRENT_STORE_SQL}),
l AS (SELECT user_id, unnest(recommendations) AS product_id, generate_subscripts(recommendations, 1) AS pos FROM s),
n AS (SELECT count(*) AS users FROM s WHERE len(recommendations) > 0)
SELECT product_id, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE pos = 1) AS first_place,
       count(DISTINCT user_id) / any_value(n.users) AS share
FROM l, n GROUP BY product_id
"""
