"""Vectors for users whom a saved model doesn't know, from their ratings and the saved product vectors.

With the product vectors y fixed, a user's best non-negative vector x minimises

    sum over their n ratings of (rating - x . y)^2  +  reg * n * |x|^2

the same objective the model was trained with. It depends on the ratings only through
sums of y y' and rating * y. Spark adds these up, so a user with very many
ratings costs no task more than others; what is left is one small problem per user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sweeps over the coordinates before the last, exact solve.
SWEEPS = 2000
TOLERANCE = 1e-12


def solve_non_negative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of many small problems, the x >= 0 that minimises x'ax - 2b'x.

    Coordinate descent finds which coordinates are positive. A linear system then gives their exact values.
    """
    x = np.zeros_like(b)
    open_ = np.arange(len(b))
    for _ in range(SWEEPS):
        at, bt, xt = a[open_], b[open_], x[open_]
        change = np.zeros(len(open_))
        for i in range(b.shape[1]):
            step = (bt[:, i] - (at[:, i] * xt).sum(axis=1)) / at[:, i, i]
            new = np.maximum(xt[:, i] + step, 0.0)
            change = np.maximum(change, np.abs(new - xt[:, i]))
            xt[:, i] = new
        x[open_] = xt
        open_ = open_[change > TOLERANCE * (1 + np.abs(xt).max(axis=1))]
        if not len(open_):
            break
    free = x > 0
    system = a * (free[:, :, None] & free[:, None, :]) + np.eye(b.shape[1]) * ~free[:, :, None]
    exact = np.linalg.solve(system, (b * free)[:, :, None])[:, :, 0]
    good = (exact >= 0).all(axis=1)
    return np.where(good[:, None], exact, x)


def fold_in_users(ratings: DataFrame, products: DataFrame, rank: int, reg_param: float = 0.1) -> DataFrame:
    """(user_id, ratings, features): the vector of every user with ratings of products that have one.

    ``ratings`` has user_id, product_id and rating, each row counting once; ``products``
    has product_id and its ``features`` of length ``rank``, and is joined as the caller hints.
    """
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    sums = (
        ratings.join(products, "product_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("ratings"),
            *(F.sum(y[i] * y[j]).alias(f"a{i}_{j}") for i, j in upper),
            *(F.sum(F.col("rating") * y[i]).alias(f"b{i}") for i in range(rank)),
        )
        .select(
            "user_id",
            "ratings",
            F.array(*(f"a{i}_{j}" for i, j in upper)).alias("a"),
            F.array(*(f"b{i}" for i in range(rank))).alias("b"),
        )
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(upper).T
        for batch in batches:
            if not len(batch):
                continue
            a = np.zeros((len(batch), rank, rank))
            a[:, rows, columns] = np.vstack(batch["a"])
            a[:, columns, rows] = a[:, rows, columns]
            a += reg_param * batch["ratings"].to_numpy()[:, None, None] * np.eye(rank)
            x = solve_non_negative(a, np.vstack(batch["b"]))
            yield pd.DataFrame({"user_id": batch["user_id"], "ratings": batch["ratings"], "features": list(x)})

    return sums.mapInPandas(solve, "user_id string, ratings long, features array<double>")
