"""Keeping a model up to date: new ids, error intervals and promotion."""

import numpy as np
import pytest
from ratewise.operators.scoring import predict, rmse_interval, with_split
from ratewise.plans import model as MD
from ratewise.plans.reviews import clean
from ratewise.sources.model import FactorModel
from tests.compare import assert_same


def test_dictionaries_match_sql(spark, sf_dir, duck):
    assert_same(MD.extend_id_dictionaries(spark, sf_dir), duck, MD.EXTEND_ID_DICTIONARIES_SQL)


def test_error_interval_matches_plain_resampling(spark, sf_dir):
    reviews, model = clean(spark, sf_dir), MD.model(spark, sf_dir)
    scored = predict(with_split(reviews), model).select("split", "score", "prediction").collect()
    rng = np.random.default_rng(5)
    for r in rmse_interval(reviews, model).collect():
        squared = np.array([(row.score - row.prediction) ** 2 for row in scored if row.split == r.split])
        errors = [np.sqrt(rng.choice(squared, len(squared)).mean()) for _ in range(4000)]
        low, high = np.quantile(errors, [0.025, 0.975])
        assert r.scored_rows == len(squared) and r.rmse == pytest.approx(np.sqrt(squared.mean()))
        assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
    assert rmse_interval(reviews, model).collect() == rmse_interval(reviews.repartition(5), model).collect()
    nothing = [tuple(r) for r in rmse_interval(reviews.limit(0), model).collect()]
    assert nothing == [("validation", 0, None, None, None), ("test", 0, None, None, None)]


def test_many_rows_share_groups(spark):
    """Far more rows than groups, and copies of one row: the interval still has the width that the rows give it."""
    n = 40_000
    rows = spark.range(n).selectExpr("'u' as user_id", "'p' as product_id", "id div 2 as time", "cast(1 + (id div 2) % 5 as float) as score")
    one = spark.createDataFrame([("user", 0, [1.0]), ("product", 0, [1.0])], "side string, vec_id bigint, features array<float>")
    labels = spark.createDataFrame([("user", "u", 0), ("product", "p", 0)], "side string, label string, vec_id bigint")
    for r in rmse_interval(rows, FactorModel(one, labels)).collect():
        squared = np.arange(5.0) ** 2
        width = 2 * 1.96 * squared.std() / np.sqrt(r.scored_rows) / (2 * np.sqrt(squared.mean()))
        assert r.high - r.low == pytest.approx(width, rel=0.1)
