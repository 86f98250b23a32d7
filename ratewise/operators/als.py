"""Explicit-feedback, non-negative matrix factorisation with MLlib's ALS.

MLlib regularises each user and product by ``reg_param`` times its number
of ratings (the weighted-lambda scheme), so the training objective is

    sum over training rows of (rating - x_u . y_p)^2 + reg * (|x_u|^2 + |y_p|^2)

which this module can evaluate with one join and one aggregation. The seed
and the block counts are always set explicitly: with them fixed, the same
input and partitioning give the same factors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.vectors import dot
from ratewise.session import shared_root


BLOCKS_CONF = "spark.ratewise.als.blocks"


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 42
    user_blocks: int = 10
    item_blocks: int = 10
    checkpoint_interval: int = 10
    nonnegative: bool = True

    @classmethod
    def of(cls, spark: SparkSession, **changes) -> AlsParams:
        """Parameters with the session's number of blocks, ``spark.ratewise.als.blocks`` (10 where it isn't set).

        About one block per executor suits large exports. The number is saved with the model, because
        another one gives other factors.
        """
        blocks = int(spark.conf.get(BLOCKS_CONF, "10"))
        return cls(**{"user_blocks": blocks, "item_blocks": blocks, **changes})

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


def require_rows(train: DataFrame) -> None:
    if train.isEmpty():
        raise ValueError("no training rows: the cleaned input has nothing to fit on")


def fit_als(train: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit on ``user_index, product_index, rating`` rows; empty input raises ``ValueError``.

    Iterations checkpoint every ``checkpoint_interval`` steps (MLlib's own
    default of 10) to the shared checkpoint folder, so long fits do not grow
    an unbounded lineage and a lost executor recomputes from the last
    checkpoint.
    """
    require_rows(train)
    shared_root(train.sparkSession)
    als = ALS(
        userCol="user_index",
        itemCol="product_index",
        ratingCol="rating",
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        nonnegative=params.nonnegative,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=params.seed,
        numUserBlocks=params.user_blocks,
        numItemBlocks=params.item_blocks,
        checkpointInterval=params.checkpoint_interval,
    )
    return als.fit(train)


@dataclass(frozen=True)
class Factors:
    """The factors of both sides (``id, features``), named as in ``ALSModel``."""

    userFactors: DataFrame
    itemFactors: DataFrame


def next_iteration(train: DataFrame, model: ALSModel | Factors, reg_param: float) -> Factors:
    """The factors after one more alternating iteration on ``train``: first the products, then the users.

    This goes on from a fit by :func:`fit_als` as MLlib would with a larger ``maxIter``.
    """
    products = _fit_side(train, model.userFactors, "user_index", "product_index", reg_param).checkpoint()
    users = _fit_side(train, products, "product_index", "user_index", reg_param).checkpoint()
    return Factors(users, products)


def _fit_side(train: DataFrame, fixed: DataFrame, fixed_side: str, side: str, reg_param: float) -> DataFrame:
    """The non-negative factors of one side that fit the ratings best while those of the other are fixed."""
    rated = train.join(fixed.select(F.col("id").alias(fixed_side), "features"), fixed_side)
    rows = rated.select(F.col(side).alias("id"), "rating", "features").repartition("id").sortWithinPartitions("id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sums = np.empty(0, np.int32), None
        for batch in batches:
            if not batch.num_rows:
                continue
            found, added = _normal_equations(batch)
            if len(ids) and ids[-1] == found[0]:
                added[0] += sums[-1]
            elif len(ids):
                found, added = np.append(ids, found), np.concatenate([sums, added])
            # The last id may go on in the next batch.
            if len(found) > 1:
                yield _solved(found[:-1], added[:-1], reg_param)
            ids, sums = found[-1:], added[-1:]
        if len(ids):
            yield _solved(ids, sums, reg_param)

    return rows.mapInArrow(fit, "id int, features array<float>")


def _normal_equations(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each id of a sorted batch with its sums: products of the factors, factors times rating, and number of ratings."""
    ids = batch["id"].to_numpy()
    y = batch["features"].flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    rating = batch["rating"].to_numpy().astype(np.float64)[:, None]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    terms = np.hstack([(y[:, :, None] * y[:, None, :]).reshape(len(ids), -1), y * rating, np.ones_like(rating)])
    return ids[starts], np.add.reduceat(terms, starts, axis=0)


def _solved(ids: np.ndarray, sums: np.ndarray, reg_param: float) -> pa.RecordBatch:
    rank = int(np.sqrt(sums.shape[1] - 1))
    gram = sums[:, : rank * rank].reshape(-1, rank, rank) + reg_param * sums[:, -1, None, None] * np.eye(rank)
    x = non_negative_solutions(gram, sums[:, rank * rank : -1]).astype(np.float32)
    lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, rank, dtype=np.int32), x.ravel())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), lists], ["id", "features"])


def non_negative_solutions(gram: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each positive definite matrix A and vector b, the x >= 0 with the least x'Ax / 2 - b'x.

    Each round solves for the free coordinates with the others at 0, and then moves those on the wrong side
    between the two sets. When that stops helping, only the last of them moves, which always comes to an end.
    """
    rank = right.shape[1]
    out, left, free = np.zeros_like(right), np.arange(len(right)), np.ones(right.shape, bool)
    least, chances = np.full(len(right), rank + 1), np.full(len(right), 3)
    while len(left):
        among_free = np.where(free[:, :, None] & free[:, None, :], gram, np.eye(rank))
        x = np.linalg.solve(among_free, np.where(free, right, 0)[:, :, None])[:, :, 0]
        slope = np.einsum("ijk,ik->ij", gram, x) - right
        small = 1e-12 * np.abs(right).max(axis=1, keepdims=True)
        wrong = np.where(free, x < 0, slope < -small)
        number = wrong.sum(axis=1)
        out[left] = np.maximum(x, 0)
        chances = np.where(number < least, 3, chances - 1)
        least = np.minimum(number, least)
        last = rank - 1 - wrong[:, ::-1].argmax(axis=1)
        free ^= wrong & ((chances >= 0)[:, None] | (np.arange(rank) == last[:, None]))
        going = number > 0
        left, free, least, chances, gram, right = (v[going] for v in (left, free, least, chances, gram, right))
    return out


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features`` for every trained user and product."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("product").alias("side"), "id", "features")
    return users.unionByName(items)


def _scored(ratings: DataFrame, model: ALSModel | Factors) -> DataFrame:
    u = model.userFactors.select(F.col("id").alias("user_index"), F.col("features").alias("_x"))
    p = model.itemFactors.select(F.col("id").alias("product_index"), F.col("features").alias("_y"))
    return ratings.join(p, "product_index").join(u, "user_index")


def objective(train: DataFrame, model: ALSModel | Factors, reg_param: float) -> DataFrame:
    """One row: the weighted-lambda objective and the RMSE on the training rows."""
    s = _scored(train, model)
    err = F.col("rating").cast("double") - dot(F.col("_x"), F.col("_y"))
    penalty = F.lit(reg_param) * (dot(F.col("_x"), F.col("_x")) + dot(F.col("_y"), F.col("_y")))
    return s.agg(
        F.sum(err * err + penalty).alias("objective"),
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
    )


def split_errors(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Per ``split`` in ``ratings``: rows, rows the model can score, and their RMSE, in one pass.

    Rows whose user or product was not trained are counted but not scored;
    the RMSE is null for a split with nothing scorable.
    """
    scoring = model.copy().setColdStartStrategy("nan")
    pred = scoring.transform(ratings)
    ok = ~F.isnan("prediction")
    err = F.when(ok, F.col("rating").cast("double") - F.col("prediction").cast("double"))
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, True)).alias("scorable"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def held_out_rmse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """``scored_rows, rmse`` over rows whose user and product were trained; rmse null when none."""
    pred = model.transform(ratings).where(~F.isnan("prediction"))
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return pred.agg(F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
