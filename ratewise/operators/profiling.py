"""Profiles of the clean reviews: counts, distributions and per-key summaries.

All of these are hash aggregations with map-side partial aggregation, so a
product holding a tenth of the rows, or a very active reviewer, is reduced
to one partial row per task before the shuffle. Exact distinct counts per
key are planned by Spark as a (key, value) pre-aggregation, which spreads a
hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.clock import days_from_epoch_seconds


def profile_reviews(clean: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct products, in one aggregation."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def product_rating_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def user_activity_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def score_distribution(clean: DataFrame) -> DataFrame:
    """Rows per parsed score value and their share of all clean rows.

    The per-score counts are a handful of rows, so the share is taken with
    an unpartitioned window over that small result.
    """
    counts = clean.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select("score", "reviews", (F.col("reviews") / total).alias("share"))


def monthly_review_volume(clean: DataFrame) -> DataFrame:
    """Reviews, reviewers and mean score per UTC calendar month of review time.

    Times before 1970 or from year 10000 on (millisecond values land there)
    are left out.
    """
    # 253402300800 is 10000-01-01T00:00:00Z in epoch seconds.
    usable = clean.where((F.col("time") >= 0) & (F.col("time") < 253402300800))
    month = F.trunc(days_from_epoch_seconds(F.col("time")), "month")
    return (
        usable.withColumn("month", month)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("user_id").alias("reviewers"),
            F.avg(F.col("score").cast("double")).alias("avg_score"),
        )
    )


def helpfulness_by_score(clean_with_votes: DataFrame) -> DataFrame:
    """Helpful and total votes per score; counters are taken as given."""
    agg = clean_with_votes.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpfulness_denominator").alias("votes"),
        F.sum("helpfulness_numerator").alias("helpful"),
    )
    ratio = F.when(F.col("votes") != 0, F.col("helpful") / F.col("votes"))
    return agg.withColumn("helpful_ratio", ratio.cast("double"))


def review_length_by_score(clean_with_text: DataFrame) -> DataFrame:
    """Mean and longest body length per score, in Unicode code points."""
    length = F.char_length("text")
    return clean_with_text.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(length.cast("double")).alias("avg_length"),
        F.max(length).cast("bigint").alias("max_length"),
    )


def rating_matrix_density(clean: DataFrame) -> DataFrame:
    """Size and sparsity of the user-by-product matrix.

    One aggregation over the (user, product) pairs gives pairs and repeated
    pairs; the two distinct-id counts come from the same pass over the
    pairs, which are already far fewer than the rows.
    """
    pairs = clean.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    stats = pairs.agg(
        F.sum("n").alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_pairs"),
    )
    denom = F.col("users").cast("double") * F.col("products").cast("double")
    return stats.select(
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        "users",
        "products",
        "pairs",
        "repeated_pairs",
        F.when(denom > 0, F.col("pairs") / denom).alias("density"),
    )


def reviews_per_user_histogram(clean: DataFrame) -> DataFrame:
    """Number of users with exactly k clean reviews, for each k that occurs."""
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    return per_user.groupBy("reviews").agg(F.count(F.lit(1)).alias("users"))


def top_products_by_reviews(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-reviewed products, ties by binary product id order.

    Counting is distributed; the ranking is a top-k over the per-product
    counts, and only the ``n`` winners are numbered.
    """
    counts = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviews"))
    top = counts.orderBy(F.col("reviews").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("reviews").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "reviews")


def cross_posted_reviews(export: DataFrame) -> DataFrame:
    """Groups of one user's reviews with identical time and text posted to several products.

    Texts are grouped by their SHA-256, so none of them is shuffled.
    """
    rows = export.where(
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("time").isNotNull()
        & F.col("text").isNotNull()
    ).select("review_id", "user_id", "product_id", "time", F.sha2("text", 256).alias("text_hash"))
    groups = rows.groupBy("user_id", "time", "text_hash").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("review_id").alias("review_count"),
        F.min("review_id").alias("first_review_id"),
    )
    return groups.where(F.col("product_count") > 1).select(
        "user_id", "time", "first_review_id", "product_count", "review_count"
    )
