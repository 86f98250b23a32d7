"""Approximate profiles computed with mergeable sketches in one pass.

Each sketch is built per task and merged, so memory per group is bounded
by the sketch size rather than by the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts; 1% keeps
# every estimate well inside a 5% error budget.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000

# Frequent-items sketch size; its estimate error is at most 3.5 / size of the
# rows, i.e. 0.035% of the rows here.
FREQUENT_ITEMS_TRACKED = 10000

# Sketches of 2^14 cells are off by 0.8% on average.
REACH_SKETCH_BITS = 14


def approx_distinct_counts(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_users"),
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("est_products"),
    )


def approx_product_reach(clean: DataFrame) -> DataFrame:
    """Per product: exact review count and estimated distinct reviewers.

    The sketch lists its members until it is worth summarising them, so
    products with few reviewers are counted nearly exactly in little memory.
    """
    return clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(REACH_SKETCH_BITS))).cast("double").alias("est_reviewers"),
    )


def approx_score_quantiles(clean: DataFrame) -> DataFrame:
    """Per product: approximate median and 90th-percentile score, each an observed score."""
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return agg.select(
        "product_id",
        "reviews",
        F.col("q")[0].cast("float").alias("p50"),
        F.col("q")[1].cast("float").alias("p90"),
    )


def approx_popular_products(
    clean: DataFrame, support: float = 0.01, max_items: int = 1000
) -> DataFrame:
    """Products with at least ``support`` of all rows, from a frequent-items sketch.

    One aggregation builds the sketch and counts the rows. The sketch's
    estimates are within 0.035% of the row count, so keeping items whose
    estimate reaches 95% of the support threshold returns every product at
    or above ``support`` and none below 90% of it. ``max_items`` bounds the
    reported list; at most ``1 / (0.9 * support)`` products can qualify.
    """
    agg = clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(
            f"approx_top_k(product_id, {int(max_items)}, {FREQUENT_ITEMS_TRACKED})"
        ).alias("top"),
    )
    items = agg.select("n", F.explode("top").alias("t"))
    est = F.col("t")["count"]
    return items.where(est >= F.col("n") * (support * 0.95)).select(
        F.col("t")["item"].alias("product_id"), est.cast("double").alias("est_reviews")
    )


def approx_arrival_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Per broker day: number of timed records and approximate median and p99 lag."""
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    agg = lags.groupBy("day").agg(F.count(F.lit(1)).alias("timed"), q.alias("q"))
    return agg.select(
        "day",
        "timed",
        F.col("q")[0].cast("bigint").alias("p50_lag"),
        F.col("q")[1].cast("bigint").alias("p99_lag"),
    )


# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def load_sketches(clean: DataFrame) -> DataFrame:
    """One row of mergeable sketches for one load of clean reviews.

    Keep one row per load; :func:`merge_load_sketches` combines any number of
    them, so a new load costs one pass over its own rows only.
    """
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("users_sketch"),
        F.hll_sketch_agg("product_id", HLL_LG_K).alias("products_sketch"),
    )


def merge_load_sketches(sketches: DataFrame) -> DataFrame:
    """``rows, est_users, est_products`` over all loads whose sketches are given."""
    merged = sketches.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.hll_union_agg("users_sketch").alias("u"),
        F.hll_union_agg("products_sketch").alias("p"),
    )
    return merged.select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate("u").cast("double").alias("est_users"),
        F.hll_sketch_estimate("p").cast("double").alias("est_products"),
    )
