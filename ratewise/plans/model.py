"""Jobs that use a given factor model: rankings, predictions, errors and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import recommend as rc
from ratewise.operators import scoring as sc
from ratewise.operators.indexing import extend_dictionary, ranked_lists
from ratewise.operators.stores import upsert_store
from ratewise.plans.reviews import CLEAN_REVIEWS_SQL, SPLIT_NAME_SQL, clean
from ratewise.plans.stores import CURRENT_STORE_SQL, store
from ratewise.session import run_dir
from ratewise.sources.model import PRODUCT, USER, FactorModel, save_model_bundle as _save_bundle
from ratewise.sources.store import read_store, write_store
from ratewise.sources.tables import read_table


def model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel(read_table(spark, data_dir, "model_vectors"), read_table(spark, data_dir, "id_labels"))


# Labelled vectors in DuckDB, as double lists.
LABELLED_SQL = """
SELECT l.label, v.vec_id, CAST(v.features AS DOUBLE[]) AS f
FROM id_labels l JOIN model_vectors v ON l.side = v.side AND l.vec_id = v.vec_id
WHERE l.side = '{side}'
"""

LABELLED_TOP5_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')}),
s AS (
  SELECT u.label AS user_id, p.label AS product_id, p.vec_id AS pv, list_dot_product(u.f, p.f) AS score
  FROM u, p
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(score AS FLOAT) AS predicted_score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, pv) AS rank FROM s
) WHERE rank <= 5
"""


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every user vector, the best five product vectors by dot product."""
    return rc.recommend_top_n(read_table(spark, data_dir, "model_vectors"), n)


RECOMMEND_TOP_N_SQL = """
WITH u AS (SELECT vec_id, CAST(features AS DOUBLE[]) AS f FROM model_vectors WHERE side = 'user'),
p AS (SELECT vec_id, CAST(features AS DOUBLE[]) AS f FROM model_vectors WHERE side = 'product'),
s AS (SELECT u.vec_id AS user_vec_id, p.vec_id AS product_vec_id, list_dot_product(u.f, p.f) AS score FROM u, p)
SELECT user_vec_id, CAST(rank AS INTEGER) AS rank, product_vec_id, CAST(score AS FLOAT) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_vec_id ORDER BY score DESC, product_vec_id) AS rank FROM s
) WHERE rank <= 5
"""


def decode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per labelled user, in long form with ids instead of model indexes."""
    return rc.labelled_top_n(model(spark, data_dir), 5)


DECODE_RECOMMENDATIONS_SQL = LABELLED_TOP5_SQL


def export_recommendation_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the store of every labelled user's top five, replacing the old store; return it read back."""
    target = path or run_dir(spark, "store")
    lists = ranked_lists(rc.labelled_top_n(model(spark, data_dir), 5))
    write_store(lists, target)
    return read_store(spark, target)


EXPORT_RECOMMENDATION_STORE_SQL = f"""
SELECT user_id, list(product_id ORDER BY rank) AS recommendations FROM ({LABELLED_TOP5_SQL}) GROUP BY user_id
"""


def top_users_for_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled product, the five labelled users predicted to rate it highest."""
    return rc.top_users_for_product(model(spark, data_dir), 5)


TOP_USERS_FOR_PRODUCT_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')}),
s AS (
  SELECT p.label AS product_id, u.label AS user_id, u.vec_id AS uv, list_dot_product(u.f, p.f) AS score
  FROM u, p
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, user_id, CAST(score AS FLOAT) AS predicted_score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, uv) AS rank FROM s
) WHERE rank <= 5
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled product, the ten most similar other products by cosine."""
    return rc.similar_products(model(spark, data_dir), 10)


SIMILAR_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT * FROM ({LABELLED_SQL.format(side='product')}) WHERE list_dot_product(f, f) > 0
), s AS (
  SELECT a.label AS product_id, b.label AS similar_product_id, b.vec_id AS bv,
         list_dot_product(a.f, b.f) / sqrt(list_dot_product(a.f, a.f) * list_dot_product(b.f, b.f)) AS similarity
  FROM p a, p b WHERE a.vec_id <> b.vec_id
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, similar_product_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, bv) AS rank FROM s
) WHERE rank <= 10
"""


def recommend_for_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five only for users named in logged recommendations requests."""
    m = model(spark, data_dir)
    users = rc.requested_users(m, read_table(spark, data_dir, "api_requests"))
    return rc.labelled_top_n(m, 5, users=users)


RECOMMEND_FOR_REQUESTED_USERS_SQL = f"""
SELECT * FROM ({LABELLED_TOP5_SQL})
WHERE user_id IN (SELECT user_id FROM api_requests WHERE route = 'recommendations' AND user_id IS NOT NULL)
"""


def recommend_excluding_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per labelled user among products the user has not reviewed."""
    return rc.labelled_top_n(model(spark, data_dir), 5, exclude_pairs=clean(spark, data_dir))


RECOMMEND_EXCLUDING_RATED_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')}),
r AS (SELECT DISTINCT user_id, product_id FROM ({CLEAN_REVIEWS_SQL})),
s AS (
  SELECT u.label AS user_id, p.label AS product_id, p.vec_id AS pv, list_dot_product(u.f, p.f) AS score
  FROM u, p WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.label AND r.product_id = p.label)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(score AS FLOAT) AS predicted_score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, pv) AS rank FROM s
) WHERE rank <= 5
"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review the model can score, with its unclipped prediction."""
    return sc.predict_ratings(clean(spark, data_dir), model(spark, data_dir))


PREDICT_RATINGS_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')})
SELECT c.review_id, c.user_id, c.product_id, c.score AS rating,
       CAST(list_dot_product(u.f, p.f) AS FLOAT) AS prediction
FROM ({CLEAN_REVIEWS_SQL}) c JOIN u ON c.user_id = u.label JOIN p ON c.product_id = p.label
"""


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the model on each split, over scorable clean reviews."""
    return sc.evaluate_rmse(clean(spark, data_dir), model(spark, data_dir))


EVALUATE_RMSE_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')}),
e AS (
  SELECT {SPLIT_NAME_SQL} AS split, CAST(c.score AS DOUBLE) - list_dot_product(u.f, p.f) AS err
  FROM ({CLEAN_REVIEWS_SQL}) c JOIN u ON c.user_id = u.label JOIN p ON c.product_id = p.label
), names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) t(split))
SELECT names.split, count(e.err) AS scored_rows, sqrt(avg(e.err * e.err)) AS rmse
FROM names LEFT JOIN e ON e.split = names.split GROUP BY names.split
"""


def rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's error on each held-out split could move by chance."""
    return sc.rmse_interval(clean(spark, data_dir), model(spark, data_dir))


def extend_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's id dictionaries, with the users and products it doesn't know numbered after the known ones."""
    labels, reviews = read_table(spark, data_dir, "id_labels"), clean(spark, data_dir)
    users, products = (
        extend_dictionary(labels.where(F.col("side") == side), reviews, f"{side}_id").select(F.lit(side).alias("side"), "*")
        for side in (USER, PRODUCT)
    )
    return users.unionByName(products)


EXTEND_ID_DICTIONARIES_SQL = f"""
WITH seen AS (
  SELECT 'user' AS side, user_id AS label FROM ({CLEAN_REVIEWS_SQL})
  UNION ALL SELECT 'product', product_id FROM ({CLEAN_REVIEWS_SQL})
), fresh AS (
  SELECT side, label, count(*) AS n FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM id_labels l WHERE l.side = s.side AND l.label = s.label) GROUP BY side, label
), ends AS (SELECT side, max(vec_id) AS last FROM id_labels GROUP BY side)
SELECT side, label, vec_id, false AS is_new FROM id_labels
UNION ALL
SELECT f.side, f.label, coalesce(e.last, -1) + row_number() OVER (PARTITION BY f.side ORDER BY f.n DESC, f.label), true
FROM fresh f LEFT JOIN ends e ON f.side = e.side
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the clean data the model can score, and how much is cold."""
    return sc.cold_start_report(clean(spark, data_dir), model(spark, data_dir))


COLD_START_REPORT_SQL = f"""
WITH u AS ({LABELLED_SQL.format(side='user')}), p AS ({LABELLED_SQL.format(side='product')}),
c AS (
  SELECT c.user_id, c.product_id, u.label IS NOT NULL AS hu, p.label IS NOT NULL AS hp
  FROM ({CLEAN_REVIEWS_SQL}) c LEFT JOIN u ON c.user_id = u.label LEFT JOIN p ON c.product_id = p.label
)
SELECT count(*) AS rows, count(*) FILTER (WHERE hu AND hp) AS scorable,
       count(*) FILTER (WHERE NOT hu AND hp) AS cold_user_only,
       count(*) FILTER (WHERE hu AND NOT hp) AS cold_product_only,
       count(*) FILTER (WHERE NOT hu AND NOT hp) AS cold_both,
       count(DISTINCT user_id) FILTER (WHERE NOT hu) AS cold_users,
       count(DISTINCT product_id) FILTER (WHERE NOT hp) AS cold_products
FROM c
"""


def already_rated_in_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user: top-five list size and how many of those products the user reviewed."""
    top = rc.labelled_top_n(model(spark, data_dir), 5)
    return sc.already_rated_in_top_n(top, clean(spark, data_dir))


ALREADY_RATED_IN_TOP_N_SQL = f"""
WITH t AS ({LABELLED_TOP5_SQL}), r AS (SELECT DISTINCT user_id, product_id FROM ({CLEAN_REVIEWS_SQL}))
SELECT t.user_id, CAST(count(*) AS INTEGER) AS list_size, CAST(count(r.user_id) AS INTEGER) AS already_rated
FROM t LEFT JOIN r ON t.user_id = r.user_id AND t.product_id = r.product_id GROUP BY t.user_id
"""


def precision_at_5_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user with a test review: top-five products reviewed in test, and hits / 5."""
    m, reviews = model(spark, data_dir), clean(spark, data_dir)
    tested = sc.with_split(reviews).where("split = 'test'").select(F.col("user_id").alias("label")).distinct()
    top = rc.labelled_top_n(m, 5, users=m.users().join(tested, "label", "left_semi"))
    return sc.precision_at_n(top, reviews, 5)


PRECISION_AT_5_ON_TEST_SQL = f"""
WITH t AS ({LABELLED_TOP5_SQL}),
x AS (SELECT DISTINCT user_id, product_id FROM ({CLEAN_REVIEWS_SQL}) WHERE {SPLIT_NAME_SQL} = 'test')
SELECT t.user_id, CAST(count(x.user_id) AS INTEGER) AS hits, count(x.user_id) / 5.0 AS precision
FROM t LEFT JOIN x ON t.user_id = x.user_id AND t.product_id = x.product_id
WHERE t.user_id IN (SELECT user_id FROM x) GROUP BY t.user_id
"""


def save_model_bundle(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the model's factors and both dictionaries under one path; report whether it worked."""
    return _save_bundle(model(spark, data_dir), path or run_dir(spark, "model"))


def upsert_recommendation_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the model's fresh top-five lists into the current store and write the merged version."""
    fresh = ranked_lists(rc.labelled_top_n(model(spark, data_dir), 5))
    merged = upsert_store(store(spark, data_dir), fresh)
    target = path or run_dir(spark, "store")
    write_store(merged, target)
    return spark.read.parquet(target).select("user_id", "recommendations", "source")



UPSERT_RECOMMENDATION_STORE_SQL = f"""
WITH fresh AS (
  SELECT user_id, list(product_id ORDER BY rank) AS recommendations FROM ({LABELLED_TOP5_SQL}) GROUP BY user_id
)
SELECT user_id, recommendations, 'model' AS source FROM fresh
UNION ALL
SELECT user_id, recommendations, 'store' AS source FROM ({CURRENT_STORE_SQL})
WHERE user_id NOT IN (SELECT user_id FROM fresh)
"""
