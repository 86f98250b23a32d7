"""Recommendations for users whom the model doesn't know, and the popularity fallback."""

import json

import numpy as np
import pytest

from ratewise.operators.fold_in import solve_non_negative
from ratewise.operators.recommend import new_user_top_n
from ratewise.operators.stores import serve_with_fallback
from ratewise.plans import streams
from ratewise.sources.merged import MergedTable
from ratewise.sources.model import FactorModel
from ratewise.sources.topic import read_record_table_stream
from ratewise.streaming.queries import new_user_recommendations


def test_solver_meets_the_conditions_of_a_minimum():
    """At a minimum, the slope is zero where x is positive and not negative where x is zero."""
    rng = np.random.default_rng(1)
    y = rng.random((200, 7, 10))
    y[:50, :, 3] = y[:50, :, 4]
    scores = rng.integers(1, 6, (200, 7)).astype(float)
    a = np.einsum("nki,nkj->nij", y, y) + 0.7 * np.eye(10)
    b = np.einsum("nk,nki->ni", scores, y)
    x = solve_non_negative(a, b)
    slope = np.einsum("nij,nj->ni", a, x) - b
    assert (x >= 0).all() and (x == 0).any()
    assert np.abs(slope[x > 0]).max() < 1e-8 and slope[x == 0].min() > -1e-8


@pytest.fixture(scope="module")
def model(spark):
    """A model made up for the test: product 9 has no label, "cold" no vector, "old" is a known user."""
    rng = np.random.default_rng(2)
    vectors = [("product", i, rng.random(3).tolist()) for i in range(10)] + [("user", 0, [1.0, 1.0, 1.0])]
    labels = [("product", f"p{i}", i) for i in range(9)] + [("product", "cold", 77), ("user", "old", 0), ("user", "idle", 5)]
    return FactorModel(
        spark.createDataFrame(vectors, "side string, vec_id bigint, features array<float>"),
        spark.createDataFrame(labels, "side string, label string, vec_id bigint"),
    )


RATINGS = [("new", "p1", 5), ("new", "p2", 1), ("old", "p1", 5), ("idle", "p3", 4), ("lost", "cold", 5), ("lost", "?", 5)]


def by_hand(model, ratings):
    """Scores of all labelled products for one user, by trying many vectors around the best."""
    y = {r.label: np.array(r.features) for r in model.products().collect()}
    rows = np.array([y[p] for p, _ in ratings])
    s = np.array([r for _, r in ratings], float)
    x = np.zeros(3)
    for _ in range(200_000):
        new = np.maximum(x - 0.05 * (rows.T @ (rows @ x - s) + 0.1 * len(s) * x), 0)
        if np.abs(new - x).max() < 1e-13:
            break
        x = new
    return sorted(((p, float(x @ v)) for p, v in y.items()), key=lambda e: -e[1])


def test_lists_come_from_the_best_vector(spark, model):
    ratings = spark.createDataFrame(RATINGS, "user_id string, product_id string, rating int")
    got = {r.user_id: r for r in new_user_top_n(model, ratings, 4).collect()}
    assert set(got) == {"new", "idle"}
    for user in got:
        want = by_hand(model, [(p, s) for u, p, s in RATINGS if u == user])[:4]
        assert [e.product_id for e in got[user].recommendations] == [p for p, _ in want]
        assert [e.predicted_score for e in got[user].recommendations] == pytest.approx([s for _, s in want], rel=1e-5)


def test_stream_updates_lists_and_ignores_repeats(spark, model, tmp_path):
    def send(first, events):
        rows = [("reviews", 0, first + i, 0, json.dumps(dict(zip(("user_id", "product_id", "score", "time"), e))).encode()) for i, e in enumerate(events)]
        schema = "topic string, partition int, offset bigint, timestamp_type int, value binary"
        records = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_ntz'2026-05-15' as timestamp", "cast(null as binary) as key")
        records.coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = read_record_table_stream(spark, str(tmp_path / "topic"))
        new_user_recommendations(stream, model, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
        lists = MergedTable(spark, str(tmp_path / "out/lists"), ("user_id",), ("ratings",)).read()
        return {r.user_id: (r.ratings, [e.product_id for e in r.recommendations]) for r in lists.collect()}

    first = [("new", "p1", 5, 1), ("new", "p1", 5, 1), ("old", "p1", 5, 1), ("new", "p2", 9, 1), ("late", "p4", 2, 1)]
    got = send(0, first)
    assert got["new"] == (1, [p for p, _ in by_hand(model, [("p1", 5)])[:5]]) and set(got) == {"new", "late"}
    assert send(10, first) == got
    later = send(20, [("new", "p2", 1, 2)])
    assert later["new"] == (2, [p for p, _ in by_hand(model, [("p1", 5), ("p2", 1)])[:5]])
    assert later["late"] == got["late"]


def test_new_user_job_lists_labelled_products(spark, sf_dir):
    rows = streams.stream_new_user_recommendations(spark, sf_dir).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r["rank"], -r.predicted_score))
    assert by_user and all([rank for rank, _ in sorted(v)] == [1, 2, 3, 4, 5] and sorted(v) == sorted(v, key=lambda e: (e[1], e[0])) for v in by_user.values())
