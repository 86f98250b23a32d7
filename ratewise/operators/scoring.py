"""Scoring reviews with a factor model and measuring the error and ranking quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.reviews import split_bucket, split_name
from ratewise.functions.vectors import dot
from ratewise.operators.joins import BROADCAST_ROWS
from ratewise.operators.skew import skew_join
from ratewise.sources.model import FactorModel

SPLITS = ("train", "validation", "test")


def with_split(clean: DataFrame) -> DataFrame:
    """Add ``split`` (train, validation or test) from the seeded content hash."""
    return clean.withColumn("split", split_name(split_bucket("user_id", "product_id", "time")))


def split_ratings(clean: DataFrame) -> DataFrame:
    return with_split(clean).select(
        "review_id", "user_id", "product_id", "time", F.col("score").cast("float").alias("rating"), "split"
    )


def _vectors(model: FactorModel, side: str, key: str, name: str) -> DataFrame:
    return model.labelled(side).select(F.col("label").alias(key), F.col("features").alias(name))


def predict(reviews: DataFrame, model: FactorModel) -> DataFrame:
    """Reviews whose user and product both have vectors, with ``prediction`` (double, unclipped).

    One product can hold a tenth of the reviews and one reviewer many of
    them, so each model side is broadcast when its counted size allows and
    otherwise joined with the hot keys split off (:mod:`ratewise.operators.skew`).
    """
    users = _vectors(model, "user", "user_id", "_u")
    products = _vectors(model, "product", "product_id", "_p")
    joined = join_side(join_side(reviews, products, "product_id", model.side_rows("product")),
                        users, "user_id", model.side_rows("user"))
    return joined.withColumn("prediction", dot(F.col("_u"), F.col("_p"))).drop("_u", "_p")


def join_side(
    rows: DataFrame, side: DataFrame, key: str, side_rows: int, how: str = "inner", limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Join rows to one model side: by broadcast when it has at most ``limit`` rows, else skew-aware."""
    if side_rows <= limit:
        return rows.join(F.broadcast(side), key, how)
    return skew_join(rows, side, key, how)


def predict_ratings(clean: DataFrame, model: FactorModel) -> DataFrame:
    scored = predict(clean, model)
    return scored.select(
        "review_id",
        "user_id",
        "product_id",
        F.col("score").cast("float").alias("rating"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def rmse(error: str = "_err") -> F.Column:
    return F.sqrt(F.avg(F.col(error) * F.col(error)))


def per_split(stats: DataFrame, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Left-join per-split statistics onto the fixed list of split names."""
    names = stats.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return F.broadcast(names).join(stats, "split", "left")


def evaluate_rmse(clean: DataFrame, model: FactorModel) -> DataFrame:
    """RMSE of the model per split, over rows whose user and product both have vectors."""
    scored = predict(with_split(clean), model).withColumn(
        "_err", F.col("score").cast("double") - F.col("prediction")
    )
    stats = scored.groupBy("split").agg(F.count(F.lit(1)).alias("scored_rows"), rmse().alias("rmse"))
    out = per_split(stats)
    return out.select(
        "split", F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"), "rmse"
    )


#: Groups that the rows of a split are dealt into for resampling, and resamples drawn.
RESAMPLE_GROUPS = 4096
RESAMPLES = 4000


def rmse_interval(clean: DataFrame, model: FactorModel, level: float = 0.95) -> DataFrame:
    """Per held-out split, the model's error and the interval it would move in by chance.

    The interval covers ``level`` of the errors over resamples drawn with replacement. Rows are first
    dealt at random into ``RESAMPLE_GROUPS`` groups, whose counts and squared errors Spark adds up in one pass; the
    resamples then draw groups. With few rows nearly every group is a single row, and with many
    the random groups vary just as their rows do. A row's group depends on its content and its number among equal
    rows, so the row order doesn't matter.
    """
    held = predict(with_split(clean).where("split <> 'train'"), model)
    error = F.col("score").cast("double") - F.col("prediction")
    rows = held.groupBy("split", "user_id", "product_id", "time", "score").agg(F.first(error * error).alias("squared"), F.count("*").alias("n"))
    group = F.pmod(F.xxhash64("user_id", "product_id", "time", "score", "copy"), F.lit(RESAMPLE_GROUPS))
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).groupBy("split", group.alias("group"))
    sums = dealt.agg(F.count("*").alias("rows"), F.sum("squared").alias("squared")).orderBy("split", "group").collect()
    out = []
    for split in ("validation", "test"):
        n, squared = np.array([(r["rows"], r["squared"]) for r in sums if r["split"] == split]).reshape(-1, 2).T
        if not len(n):
            out.append((split, 0, None, None, None))
            continue
        drawn = np.random.default_rng(len(n)).multinomial(len(n), np.full(len(n), 1 / len(n)), RESAMPLES)
        errors = np.sqrt((drawn @ squared) / (drawn @ n))
        low, high = np.quantile(errors, [(1 - level) / 2, (1 + level) / 2])
        out.append((split, int(n.sum()), float(np.sqrt(squared.sum() / n.sum())), float(low), float(high)))
    return clean.sparkSession.createDataFrame(out, "split string, scored_rows bigint, rmse double, low double, high double")


def mean_baseline_rmse(clean: DataFrame) -> DataFrame:
    """Error of predicting the training mean for every validation and test review."""
    split = with_split(clean)
    m = split.where(F.col("split") == "train").agg(F.avg(F.col("score").cast("double"))).first()[0]
    mean = F.lit(m).cast("double")
    held = split.where(F.col("split") != "train")
    stats = held.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("score").cast("double") - mean, 2))).alias("rmse"),
    )
    out = per_split(stats, ("validation", "test"))
    return out.select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        mean.alias("train_mean"),
        "rmse",
    )


def cold_start_report(clean: DataFrame, model: FactorModel) -> DataFrame:
    """How many clean reviews the model can score, and how many are cold on each side."""
    users = model.labelled("user").select(F.col("label").alias("user_id"), F.lit(True).alias("_hu"))
    products = model.labelled("product").select(F.col("label").alias("product_id"), F.lit(True).alias("_hp"))
    with_products = join_side(clean, products, "product_id", model.side_rows("product"), "left")
    flags = join_side(with_products, users, "user_id", model.side_rows("user"), "left").select(
        "user_id",
        "product_id",
        F.col("_hu").isNotNull().alias("hu"),
        F.col("_hp").isNotNull().alias("hp"),
    )
    return flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("hu") & F.col("hp"), True)).alias("scorable"),
        F.count(F.when(~F.col("hu") & F.col("hp"), True)).alias("cold_user_only"),
        F.count(F.when(F.col("hu") & ~F.col("hp"), True)).alias("cold_product_only"),
        F.count(F.when(~F.col("hu") & ~F.col("hp"), True)).alias("cold_both"),
        F.count_distinct(F.when(~F.col("hu"), F.col("user_id"))).alias("cold_users"),
        F.count_distinct(F.when(~F.col("hp"), F.col("product_id"))).alias("cold_products"),
    )


def already_rated_in_top_n(top: DataFrame, clean: DataFrame) -> DataFrame:
    """Per user of a top-n list: list size and how many listed products the user reviewed."""
    rated = clean.select("user_id", "product_id").distinct().withColumn("_rated", F.lit(1))
    marked = top.join(rated, ["user_id", "product_id"], "left")
    return marked.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("list_size"),
        F.count("_rated").cast("int").alias("already_rated"),
    )


def precision_at_n(top: DataFrame, clean: DataFrame, n: int = 5) -> DataFrame:
    """Per user with a test review: listed products with a test review, and hits / n."""
    test = with_split(clean).where(F.col("split") == "test").select("user_id", "product_id").distinct()
    test_users = test.select("user_id").distinct()
    listed = top.join(test_users, "user_id", "left_semi")
    hits = listed.join(test.withColumn("_hit", F.lit(1)), ["user_id", "product_id"], "left")
    agg = hits.groupBy("user_id").agg(F.count("_hit").cast("int").alias("hits"))
    return agg.select("user_id", "hits", (F.col("hits") / F.lit(float(n))).alias("precision"))
