"""Ratings as a mean, offsets of user and product, and factors for what is left.

A product's offset is how far its ratings lie above what their users give elsewhere, and
the other way round. Few ratings say little, so each offset is damped: its sum is divided by the number
of ratings plus a strength. Several strengths are fitted in the same passes; the validation
rows choose among them, and among how much the factors count. Leaving out both is one of the choices, and
stays unless the gain is larger than chance would give, so on these rows the model is never worse than the mean. Ids without training rows add nothing, so every
review gets a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.vectors import dot
from ratewise.operators.als import AlsParams, factor_table, fit_als, require_rows
from ratewise.operators.scoring import join_side, per_split
from ratewise.session import shared_root

STRENGTHS = (1.0, 4.0, 16.0, 64.0, 256.0)
#: Regularisation of the factors, each tried once.
FACTOR_REG = (0.1, 0.4)
PASSES = 2
#: Largest side, in rows, that is broadcast. A fit joins both sides about ten times, with all offsets or
#: with factors, and the driver builds and holds each broadcast.
BROADCAST_SIDE = 100_000


@dataclass(frozen=True)
class OffsetModel:
    """``users`` and ``products`` hold ``index, offset, features``; features are null where no factors are used."""

    mean: float
    strength: float | None
    reg_param: float | None
    users: DataFrame
    products: DataFrame
    n_users: int
    n_products: int

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (user_index, product_index, ...) with ``base``, mean and offsets, and ``match``, what the factors add.

        Unknown ids add nothing. The sum of both is the prediction.
        """
        parts = _with_sides(rows, self.users, self.products, self.n_users, self.n_products)
        offsets = F.coalesce("_u.offset", F.lit(0.0)) + F.coalesce("_p.offset", F.lit(0.0))
        match = F.coalesce(dot(F.col("_u.features"), F.col("_p.features")), F.lit(0.0))
        return parts.withColumn("base", F.lit(self.mean) + offsets).withColumn("match", match).drop("_u", "_p")


def _with_sides(rows: DataFrame, users: DataFrame, products: DataFrame, n_users: int, n_products: int) -> DataFrame:
    """``rows`` with the matching row of each side as a struct, null where there is none."""
    for side, key, name, size in ((products, "product_index", "_p", n_products), (users, "user_index", "_u", n_users)):
        packed = side.select(F.col("index").alias(key), F.struct(*(c for c in side.columns if c != "index")).alias(name))
        rows = join_side(rows, packed, key, size, "left", BROADCAST_SIDE)
    return rows


def _damped(train: DataFrame, key: str, rest: list[Column]) -> DataFrame:
    """``index, offsets``: the damped mean of what is left of the ratings, for each strength."""
    sums = train.groupBy(F.col(key).alias("index")).agg(F.count("*").alias("n"), *(F.sum(r).alias(f"s{i}") for i, r in enumerate(rest)))
    return sums.select("index", F.array(*(F.col(f"s{i}") / (F.col("n") + s) for i, s in enumerate(STRENGTHS))).alias("offsets"))


def _offsets(train: DataFrame, mean: float, n_users: int, n_products: int) -> tuple[DataFrame, DataFrame]:
    """The offsets of users and products for all strengths, each fitted with the other's taken off."""
    above = F.col("rating").cast("double") - F.lit(mean)
    products = _damped(train, "product_index", [above] * len(STRENGTHS))
    for i in range(PASSES):
        users = _damped(
            join_side(train, products.withColumnRenamed("index", "product_index"), "product_index", n_products, limit=BROADCAST_SIDE),
            "user_index",
            [above - F.col("offsets")[j] for j in range(len(STRENGTHS))],
        ).checkpoint()
        if i < PASSES - 1:
            products = _damped(
                join_side(train, users.withColumnRenamed("index", "user_index"), "user_index", n_users, limit=BROADCAST_SIDE),
                "product_index",
                [above - F.col("offsets")[j] for j in range(len(STRENGTHS))],
            ).checkpoint()
    return users, products


def fit_offset_model(ratings: DataFrame, n_users: int, n_products: int, params: AlsParams = AlsParams()) -> OffsetModel:
    """Fit on the train rows of ``ratings`` (user_index, product_index, rating, split) and choose on the validation rows.

    ``n_users`` and ``n_products`` are upper bounds on the distinct ids. Without validation rows
    the model is the plain mean. Empty training input raises ``ValueError``.
    """
    train, validation = (ratings.where(F.col("split") == name) for name in ("train", "validation"))
    require_rows(train)
    shared_root(ratings.sparkSession)
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    users, products = _offsets(train, mean, n_users, n_products)

    above = F.col("rating").cast("double") - F.lit(mean)
    both = [F.coalesce(F.col("_u.offsets")[i], F.lit(0.0)) + F.coalesce(F.col("_p.offsets")[i], F.lit(0.0)) for i in range(len(STRENGTHS))]
    held = _with_sides(validation, users, products, n_users, n_products)
    gains = held.agg(*(_surely(above * above - (above - b) * (above - b)) for b in both)).first()
    nothing = F.lit(None).cast("array<float>")
    if gains[0] is None or max(gains) <= 0:
        flat = [s.select("index", F.lit(0.0).alias("offset"), nothing.alias("features")) for s in (users, products)]
        return OffsetModel(mean, None, None, *flat, n_users, n_products)
    best = max(range(len(STRENGTHS)), key=lambda i: gains[i])
    users, products = (s.select("index", F.col("offsets")[best].alias("offset"), nothing.alias("features")) for s in (users, products))
    model = OffsetModel(mean, STRENGTHS[best], None, users, products, n_users, n_products)
    return _with_factors(model, train, validation, params)


def _surely(gain: Column) -> Column:
    """The mean gain less its standard error, so that gains by chance don't count."""
    return F.avg(gain) - F.coalesce(F.stddev(gain), F.lit(0.0)) / F.sqrt(F.count(gain))


def _with_factors(model: OffsetModel, train: DataFrame, validation: DataFrame, params: AlsParams) -> OffsetModel:
    """``model`` with factors fitted to what it leaves over, if they surely lower its error on the validation rows.

    The factors are scaled by the share of them, from none to all, that fits the validation rows best.
    """
    rest = F.col("rating").cast("double") - F.col("base")
    left = model.score(train).select("user_index", "product_index", rest.cast("float").alias("rating")).persist()
    best, gain = model, 0.0
    for reg in FACTOR_REG:
        factors = factor_table(fit_als(left, replace(params, reg_param=reg, nonnegative=False)))
        side = lambda name: factors.where(F.col("side") == name).select(F.col("id").alias("index"), "features")
        users, products = (s.drop("features").join(side(n), "index", "left") for n, s in (("user", model.users), ("product", model.products)))
        tried = replace(model, reg_param=reg, users=users, products=products)
        scored, match = tried.score(validation), F.col("match")
        fit = scored.agg(F.sum(rest * match), F.sum(match * match)).first()
        share = min(1.0, max(0.0, fit[0] / fit[1])) if fit[1] else 0.0
        reached = scored.agg(_surely(rest * rest - (rest - share * match) * (rest - share * match))).first()[0]
        if reached > gain:
            scaled = F.transform("features", lambda x: (x * share).cast("float")).alias("features")
            best, gain = replace(tried, users=users.select("index", "offset", scaled)), reached
    left.unpersist()
    return best


def held_out_errors(ratings: DataFrame, model: OffsetModel) -> DataFrame:
    """Per held-out split: its rows, and the error of the mean and of the model over all of them."""
    held = model.score(ratings.where(F.col("split") != "train"))
    above = F.col("rating").cast("double") - F.lit(model.mean)
    error = F.col("rating").cast("double") - F.col("base") - F.col("match")
    stats = held.groupBy("split").agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(above * above)).alias("mean_rmse"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return per_split(stats, ("validation", "test")).select("split", F.coalesce("rows", F.lit(0)).alias("rows"), "mean_rmse", "rmse")
