"""Numerical checks of the factorisation on data with a planted structure."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import als as A


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up ratings: two user groups and two product groups; 5 inside a
    # group, 1 across; a seeded 30% of cells observed, split 80/20.
    rng = np.random.default_rng(3)
    rows = []
    for u in range(200):
        for p in range(100):
            if rng.random() < 0.3:
                rating = 5.0 if (u < 100) == (p < 50) else 1.0
                rows.append((u, p, rating, bool(rng.random() < 0.8)))
    df = spark.createDataFrame(rows, "user_index int, product_index int, rating float, train boolean")
    train = df.where("train").drop("train").cache()
    test = df.where("not train").drop("train").cache()
    return train, test


def test_learns_planted_structure(planted):
    train, test = planted
    model = A.fit_als(train, A.AlsParams())
    rmse = A.held_out_rmse(model, test).first()["rmse"]
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert rmse < 0.5 < baseline
    recs = model.recommendForAllUsers(5).collect()
    for r in recs:
        own = r["user_index"] < 100
        assert all((x["product_index"] < 50) == own for x in r["recommendations"])


def test_factors_are_non_negative_and_objective_falls(planted):
    train, _ = planted
    objs = []
    for i in (1, 2, 5):
        model = A.fit_als(train, A.AlsParams(max_iter=i))
        objs.append(A.objective(train, model, 0.1).first()["objective"])
        feats = A.factor_table(model).select(F.explode("features").alias("f"))
        assert feats.where(F.col("f") < 0).count() == 0
    assert objs[0] >= objs[1] * (1 - 1e-6) and objs[1] >= objs[2] * (1 - 1e-6)


def test_further_iterations_equal_those_of_a_longer_fit(planted):
    train, _ = planted
    model = A.fit_als(train, A.AlsParams(max_iter=1))
    for i in (2, 3, 4):
        model = A.next_iteration(train, model, 0.1)
        longer = A.fit_als(train, A.AlsParams(max_iter=i))
        want, got = (A.objective(train, m, 0.1).first() for m in (longer, model))
        assert got["objective"] == pytest.approx(want["objective"], rel=1e-4)
        assert got["train_rmse"] == pytest.approx(want["train_rmse"], rel=1e-3)


def test_user_factors_solve_their_non_negative_least_squares(planted):
    train, _ = planted
    reg = 0.1
    model = A.fit_als(train, A.AlsParams(max_iter=4))
    y = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    x = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    by_user = {}
    for r in train.collect():
        by_user.setdefault(r["user_index"], []).append((r["product_index"], r["rating"]))
    worst = 0.0
    for u, obs in list(by_user.items())[:50]:
        Y = np.stack([y[p] for p, _ in obs])
        r = np.array([v for _, v in obs])
        n = len(obs)
        g = ((Y.T @ Y + reg * n * np.eye(Y.shape[1])) @ x[u] - Y.T @ r) / n
        worst = max(worst, float(np.max(np.abs(np.minimum(x[u], g)))))
    assert worst < 1e-4


def test_empty_training_input_fails_clearly(spark):
    empty = spark.createDataFrame([], "user_index int, product_index int, rating float")
    with pytest.raises(ValueError, match="no training rows"):
        A.fit_als(empty)


def test_rmse_is_null_when_nothing_is_scorable(planted, spark):
    train, _ = planted
    model = A.fit_als(train, A.AlsParams(max_iter=1))
    cold = spark.createDataFrame([(999, 999, 3.0)], "user_index int, product_index int, rating float")
    r = A.held_out_rmse(model, cold).first()
    assert r["scored_rows"] == 0 and r["rmse"] is None
