"""Approximate profiles stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ratewise.operators.events import arrival_lags
from ratewise.operators.sketches import load_sketches, merge_load_sketches
from ratewise.plans import messages as M
from ratewise.plans import reviews as R


@pytest.fixture(params=["sf_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_within_five_percent(spark, data):
    clean = R.clean(spark, data)
    est = R.approx_distinct_counts(spark, data).first()
    exact = clean.agg(F.count_distinct("user_id"), F.count_distinct("product_id"), F.count("*")).first()
    assert est["rows"] == exact[2]
    assert abs(est["est_users"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["est_products"] - exact[1]) <= 0.05 * exact[1]


def test_product_reach_within_five_percent_for_every_product(spark, data):
    exact = {
        r["product_id"]: (r["n"], r["d"])
        for r in R.clean(spark, data).groupBy("product_id")
        .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("d")).collect()
    }
    got = R.approx_product_reach(spark, data).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r["product_id"]]
        assert r["reviews"] == n
        assert abs(r["est_reviewers"] - d) <= 0.05 * d


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return positions and min(abs(p - target) for p in positions) <= tol


def test_score_quantiles_are_observed_scores_near_the_target_rank(spark, data):
    by_product = {}
    for r in R.clean(spark, data).select("product_id", "score").collect():
        by_product.setdefault(r["product_id"], []).append(r["score"])
    for r in R.approx_score_quantiles(spark, data).collect():
        vals = sorted(by_product[r["product_id"]])
        assert r["reviews"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_popular_products_cover_the_one_percent_heavy_hitters(spark, data):
    counts = {
        r["product_id"]: r["n"]
        for r in R.clean(spark, data).groupBy("product_id").agg(F.count("*").alias("n")).collect()
    }
    n = sum(counts.values())
    got = {r["product_id"]: r["est_reviews"] for r in R.approx_popular_products(spark, data).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * n and est <= counts[pid] + 0.001 * n


def test_arrival_lag_quantiles_near_the_target_rank(spark, data):
    lags = {}
    for r in arrival_lags(M.parsed(spark, data)).collect():
        lags.setdefault(r["day"], []).append(r["lag"])
    got = M.approx_arrival_lag_quantiles(spark, data).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = sorted(lags[r["day"]])
        assert r["timed"] == len(vals)
        assert _rank_ok(vals, r["p50_lag"], 0.5) and _rank_ok(vals, r["p99_lag"], 0.99)


def test_per_load_sketches_merge_to_the_whole(spark, sf_dir):
    clean = R.clean(spark, sf_dir)
    first, second = clean.where(F.col("review_id") % 2 == 0), clean.where(F.col("review_id") % 2 == 1)
    merged = merge_load_sketches(load_sketches(first).unionByName(load_sketches(second))).first()
    exact = clean.agg(F.count("*"), F.count_distinct("user_id"), F.count_distinct("product_id")).first()
    assert merged["rows"] == exact[0]
    assert abs(merged["est_users"] - exact[1]) <= 0.05 * exact[1]
    assert abs(merged["est_products"] - exact[2]) <= 0.05 * exact[2]
