"""Queries over recommendation stores: lookups, version diffs, coverage and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.clock import utc_date
from ratewise.operators.joins import small_side
from ratewise.operators.skew import skew_join
from ratewise.sources.store import parse_store_body


def serve_recommendation_lookups(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Answer every logged recommendations request from the store.

    The store is first joined to the distinct requested ids, so each store
    row is matched once however often a user asks; the answers then go back
    to the requests with a skew-aware join, so a user who makes a large
    share of the requests is answered by broadcast rather than in one task.
    """
    asked = requests.where(F.col("route") == "recommendations").select("request_id", "user_id")
    ids = asked.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    answers = ids.join(store.select("user_id", "recommendations"), "user_id")
    out = skew_join(asked, answers.withColumn("_found", F.lit(True)), "user_id", "left")
    return out.select(
        "request_id",
        "user_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "recommendations",
    )


def serve_with_fallback(requests: DataFrame, store: DataFrame, popular: list[str]) -> DataFrame:
    """Answer every recommendations request: from the store, or with the ``popular`` products where it has no list.

    ``source`` tells which. A stored list is given even if it is empty; a null one counts as none.
    """
    answered = serve_recommendation_lookups(requests, store)
    stored = F.col("recommendations").isNotNull()
    fallback = F.array(*map(F.lit, popular)).cast("array<string>")
    return answered.select(
        "request_id",
        "user_id",
        F.when(stored, F.lit("store")).otherwise(F.lit("popular")).alias("source"),
        F.coalesce("recommendations", fallback).alias("recommendations"),
    )


def request_hit_rate(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Per UTC day: recommendations requests, those the store answers, and their share.

    Requests are counted per (day, user) before the join, so a very active
    user adds one row per day rather than one per request.
    """
    per_user = (
        requests.where(F.col("route") == "recommendations")
        .groupBy(utc_date(requests, "requested_at").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keys = store.select("user_id").distinct().withColumn("_found", F.lit(True))
    marked = per_user.join(keys, "user_id", "left")
    agg = marked.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("_found"), F.col("n"))), F.lit(0)).alias("found"),
    )
    return agg.select(
        "day",
        F.col("requests").cast("bigint").alias("requests"),
        F.col("found").cast("bigint").alias("found"),
        (F.col("found") / F.col("requests")).alias("hit_rate"),
    )


def store_version_diff(store_docs: DataFrame) -> DataFrame:
    """Users added, removed, changed or unchanged between the two latest versions of each file."""
    # Versions are ranked on (path, written_at) alone: one row per version,
    # broadcast back when the count allows, so document bodies stay put.
    w = Window.partitionBy("path").orderBy(F.col("written_at").desc())
    ranked = (
        store_docs.select("path", "written_at")
        .distinct()
        .withColumn("_v", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("path")))
        .where((F.col("_v") <= 2) & (F.col("_n") >= 2))
        .select("path", "written_at", "_v")
    )
    versions = store_docs.join(small_side(ranked), ["path", "written_at"])
    entries = parse_store_body(versions.select("path", "_v", "body"))
    # A version's list is wrapped in a struct: without one the user isn't listed, while a listed user's list may be null.
    last = lambda v: F.max(F.when(F.col("_v") == v, F.struct("place", "recommendations")))
    both = entries.groupBy("path", "user_id").agg(last(1).alias("new"), last(2).alias("old"))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("new.recommendations").eqNullSafe(F.col("old.recommendations")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("path", "user_id", change.alias("change"))


def store_catalog_coverage(store: DataFrame) -> DataFrame:
    """Per recommended product: users listing it, users listing it first, and share of users."""
    listed = store.select("user_id", F.posexplode("recommendations").alias("pos", "product_id"))
    per_product = listed.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("pos") == 0, F.col("user_id"))).alias("first_place"),
    )
    non_empty = store.where(F.size("recommendations") > 0).count()
    share = F.col("users") / F.lit(float(non_empty)) if non_empty else F.lit(None).cast("double")
    return per_product.select("product_id", "users", "first_place", share.alias("share"))


def upsert_store(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh lists into a store: fresh lists replace stored ones, other users keep theirs."""
    new = fresh.select("user_id", F.struct("recommendations").alias("_new"))
    is_new = F.col("_new").isNotNull()
    return store.join(new, "user_id", "full_outer").select(
        "user_id",
        F.when(is_new, F.col("_new.recommendations")).otherwise(F.col("recommendations")).alias("recommendations"),
        F.when(is_new, F.lit("model")).otherwise(F.lit("store")).alias("source"),
    )
