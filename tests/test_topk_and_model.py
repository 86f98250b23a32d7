"""Blocked top-k against brute force, and model scoring helpers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import topk
from ratewise.operators.recommend import labelled_top_n, similar_products
from ratewise.sources.model import FactorModel, load_model_bundle, save_model_bundle


def brute(q, i, k, exclude=(), cosine=False, skip_self=False):
    out = {}
    for qid, qv in q.items():
        cands = []
        for iid, iv in i.items():
            if (qid, iid) in exclude or (skip_self and qid == iid):
                continue
            s = 0.0
            for a, b in zip(qv, iv):
                s += float(np.float32(a)) * float(np.float32(b))
            if cosine:
                na = sum(float(np.float32(a)) ** 2 for a in qv)
                nb = sum(float(np.float32(b)) ** 2 for b in iv)
                s = s / np.sqrt(na * nb)
            cands.append((-s, iid))
        cands.sort()
        out[qid] = [iid for _, iid in cands[:k]]
    return out


def ranked(df):
    got = {}
    for r in df.orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append(r["iid"])
    return got


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    q = {int(i): rng.random(4).astype(np.float32).tolist() for i in range(300)}
    items = {int(i): rng.random(4).astype(np.float32).tolist() for i in range(1000, 1700)}
    # Exact ties: copies of one vector, and an all-zero query that scores 0 everywhere.
    for iid in (1200, 1013, 1650):
        items[iid] = items[1100]
    q[5] = [0.0, 0.0, 0.0, 0.0]
    return q, items


def frame(spark, d):
    return spark.createDataFrame([(k, v) for k, v in d.items()], "id bigint, features array<float>")


def test_top_k_matches_brute_force_with_ties(spark, vectors, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 64)
    monkeypatch.setattr(topk, "ITEM_BLOCK", 64)
    monkeypatch.setattr(topk, "ITEM_GROUP", 256)
    q, items = vectors
    got = ranked(topk.top_k(frame(spark, q), frame(spark, items), 5))
    assert got == brute(q, items, 5)
    assert got[5] == [1000, 1001, 1002, 1003, 1004]


def test_shorter_items_are_skipped_once_lists_are_full(vectors):
    """Item lengths fall steeply, so most chunks can't hold a better product and are never scored."""
    rng = np.random.default_rng(11)
    q = rng.random((5000, 6))
    items = rng.random((4000, 6)) * (0.999 ** np.arange(4000))[rng.permutation(4000), None]
    items[77] = items[3500] = items[3999]
    ids = np.arange(4000) * 3
    banned = (np.repeat(np.arange(100), 2), rng.integers(0, 4000, 200))
    _, best, scored = topk.scan(q, items, ids, 5, banned, False, 512)
    scores = topk._scores(q, items, False)
    scores[banned] = -np.inf
    want = np.array([np.lexsort((ids, -row))[:5] for row in scores])
    assert (best == ids[want]).all()
    assert scored < 0.5 * scores.size


def test_zero_vectors_are_ranked_without_scoring_every_item():
    """All items tie at 0 for them, so they get the smallest ids that are allowed."""
    rng = np.random.default_rng(3)
    q, items, ids = rng.random((300, 6)), rng.random((4000, 6)) * (0.99 ** np.arange(4000))[:, None], np.arange(4000) * 3
    q[[5, 70, 299]] = 0
    items[2] = np.inf, 0, 0, 0, 0, 0
    items[2, 0] = np.nan
    banned = np.array([70, 8, 70, 70]), np.array([0, 9, 3, 900])
    found, best, scored = topk.scan(q, items, ids, 3, banned, False, 512)
    assert best[[5, 70, 299]].tolist() == [[0, 3, 9], [3, 12, 15], [0, 3, 9]]
    assert not found[[5, 70, 299]].any()
    assert scored < 0.5 * len(q) * len(items)
    few, short, _ = topk.scan(q[5:6], items[:2], ids[:2], 3, (np.array([0]), np.array([1])), False, 512)
    assert short.tolist() == [[0, -1, -1]] and few.tolist() == [[0, -np.inf, -np.inf]]


def test_top_k_exclusions_and_short_lists(spark, vectors, monkeypatch):
    monkeypatch.setattr(topk, "ITEM_BLOCK", 50)
    monkeypatch.setattr(topk, "ITEM_GROUP", 300)
    q, items = vectors
    small = {k: items[k] for k in list(items)[:3]}
    assert ranked(topk.top_k(frame(spark, q), frame(spark, small), 5)) == brute(q, small, 5)
    best_two = brute(q, items, 2)
    excl = {(qid, iid) for qid in q for iid in best_two[qid]}
    ex_df = spark.createDataFrame(list(excl), "qid bigint, iid bigint")
    got = ranked(topk.top_k(frame(spark, q), frame(spark, items), 5, exclude=ex_df))
    assert got == brute(q, items, 5, exclude=excl)


def test_cosine_skips_self_and_ties_identical_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(topk, "ITEM_BLOCK", 100)
    monkeypatch.setattr(topk, "ITEM_GROUP", 400)
    _, items = vectors
    got = topk.top_k(frame(spark, items), frame(spark, items), 3, cosine=True, skip_self=True)
    rows = {(r["qid"], r["rank"]): (r["iid"], r["score"]) for r in got.collect()}
    assert rows[(1100, 1)] == (1013, 1.0)
    assert rows[(1100, 2)] == (1200, 1.0)
    assert ranked(got) == brute(items, items, 3, cosine=True, skip_self=True)


def test_empty_sides_give_no_rows(spark, vectors):
    q, _ = vectors
    empty = spark.createDataFrame([], "id bigint, features array<float>")
    assert topk.top_k(frame(spark, q), empty, 5).count() == 0


@pytest.fixture(scope="module")
def small_model(spark):
    # Made-up model: product vector 3 has no label and label "cold" has no vector.
    vectors = spark.createDataFrame(
        [
            ("user", 0, [1.0, 0.0]),
            ("user", 1, [0.0, 1.0]),
            ("product", 0, [0.9, 0.1]),
            ("product", 1, [0.1, 0.9]),
            ("product", 2, [0.5, 0.5]),
            ("product", 3, [5.0, 5.0]),
        ],
        "side string, vec_id bigint, features array<float>",
    )
    labels = spark.createDataFrame(
        [("user", "u0", 0), ("user", "u1", 1), ("user", "cold", 7), ("product", "p0", 0),
         ("product", "p1", 1), ("product", "p2", 2)],
        "side string, label string, vec_id bigint",
    )
    return FactorModel(vectors, labels)


def test_labelled_top_n_ignores_unlabelled_vectors(small_model):
    got = {(r["user_id"], r["rank"]): r["product_id"] for r in labelled_top_n(small_model, 2).collect()}
    assert got == {("u0", 1): "p0", ("u0", 2): "p2", ("u1", 1): "p1", ("u1", 2): "p2"}


def test_similar_products(small_model):
    got = {(r["product_id"], r["rank"]): r["similar_product_id"] for r in similar_products(small_model, 1).collect()}
    assert got == {("p0", 1): "p2", ("p1", 1): "p2", ("p2", 1): "p0"}


def test_model_bundle_round_trip_scores_equal(spark, small_model, tmp_path):
    path = str(tmp_path / "bundle")
    report = save_model_bundle(small_model, path).first()
    assert report["model_saved"] and report["model_save_error"] is None
    before = {(r["user_id"], r["product_id"]): r["predicted_score"] for r in labelled_top_n(small_model, 3).collect()}
    after_model = load_model_bundle(spark, path)
    after = {(r["user_id"], r["product_id"]): r["predicted_score"] for r in labelled_top_n(after_model, 3).collect()}
    assert before == after


def test_failed_save_is_reported_not_raised(spark, small_model, tmp_path):
    blocker = tmp_path / "file"
    blocker.write_text("not a folder")
    report = save_model_bundle(small_model, str(blocker / "bundle")).first()
    assert report["model_saved"] is False
    assert report["model_save_error"] and "\n" not in report["model_save_error"]


def test_vectors_column_types(small_model):
    users = small_model.users()
    assert dict(users.dtypes)["features"] == "array<float>"
    assert users.where(F.col("label") == "cold").count() == 0


def test_skew_join_matches_plain_join_with_hot_keys(spark):
    from ratewise.operators.skew import skew_join

    # Made-up rows: key "hot" holds most of the big side; "none" has no match.
    big = spark.createDataFrame(
        [(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, "none")],
        "rid bigint, k string",
    )
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k4", 3)], "k string, v int")
    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in big.join(small, "k", how).select("rid", "k", "v").collect())
        got = sorted(tuple(r) for r in skew_join(big, small, "k", how, share=0.1, min_rows=10)
                     .select("rid", "k", "v").collect())
        assert got == want


def test_only_near_misses_are_scored_exactly(monkeypatch):
    """With cosine no item can be skipped by its length, but few pairs need an exact score."""
    rng = np.random.default_rng(5)
    items, ids = rng.normal(size=(6000, 8)), np.arange(6000) * 2
    items[[40, 900, 5999]] = items[7]
    dense, exact = topk._scores, []
    monkeypatch.setattr(topk, "_scores", lambda q, i, n: exact.append(len(q) * len(i)) or dense(q, i, n))
    itself = (np.arange(1000), np.arange(1000))
    found, best, _ = topk.scan(items[:1000], items, ids, 10, itself, True, 1024)
    scores = dense(items[:1000], items, True)
    scores[itself] = -np.inf
    want = np.array([np.lexsort((ids, -row))[:10] for row in scores])
    assert (best == ids[want]).all()
    assert (found == np.take_along_axis(scores, want, axis=1)).all()
    assert sum(exact) < 0.1 * scores.size


def test_items_in_single_precision_are_scored_in_double():
    """Vectors may stay as stored, which halves a task's memory, without changing any score."""
    vectors = np.random.default_rng(5).random((3000, 10), np.float32)
    ids, itself = np.arange(3000), (np.arange(500), np.arange(500))
    for cosine in (False, True):
        results = [topk.scan(vectors[:500].astype(float), v, ids, 5, itself, cosine, 512) for v in (vectors, vectors.astype(float))]
        assert np.array_equal(results[0][0], results[1][0]) and np.array_equal(results[0][1], results[1][1])
