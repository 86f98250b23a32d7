"""The offset model on ratings made up here: planted effects are found, noise is left alone."""

import numpy as np
import pytest

from ratewise.operators import scoring
from ratewise.operators.offsets import fit_offset_model, held_out_errors

SCHEMA = "user_index int, product_index int, rating float, split string"


def ratings(rng, spread, n=4000, users=60, products=40):
    u, p = rng.normal(0, spread, users), rng.normal(0, spread, products)
    rows = []
    for i in range(n):
        a, b = int(rng.integers(users)), int(rng.integers(products))
        split = ("train", "train", "train", "validation", "test")[i % 5]
        rows.append((a, b, float(3 + u[a] + p[b] + rng.normal(0, 0.5)), split))
    return rows + [(999, 0, 3.0, "test"), (0, 888, 3.0, "validation"), (999, 888, 3.0, "test")]


def test_planted_effects_beat_the_mean(spark):
    rows = ratings(np.random.default_rng(1), 1.0)
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_offset_model(frame, 61, 41)
    got = {r.split: r for r in held_out_errors(frame, model).collect()}
    for split in ("validation", "test"):
        held = np.array([r[2] for r in rows if r[3] == split])
        mean = np.mean([r[2] for r in rows if r[3] == "train"])
        assert got[split].rows == len(held)
        assert got[split].mean_rmse == pytest.approx(np.sqrt(np.mean((held - mean) ** 2)), rel=1e-6)
        assert got[split].rmse < 0.6 < 1.2 < got[split].mean_rmse


def test_noise_leaves_the_mean(spark):
    frame = spark.createDataFrame(ratings(np.random.default_rng(2), 0.0), SCHEMA)
    for r in held_out_errors(frame, fit_offset_model(frame, 61, 41)).collect():
        assert r.rmse == pytest.approx(r.mean_rmse, rel=0.002)


def test_missing_splits(spark):
    """Without validation rows the mean stays; without training rows the fit fails."""
    frame = spark.createDataFrame([(0, 0, 5.0, "train"), (1, 0, 2.0, "train"), (0, 0, 4.0, "test")], SCHEMA)
    got = {r.split: (r.rows, r.mean_rmse, r.rmse) for r in held_out_errors(frame, fit_offset_model(frame, 2, 1)).collect()}
    assert got == {"validation": (0, None, None), "test": (1, 0.5, 0.5)}
    with pytest.raises(ValueError):
        fit_offset_model(frame.where("split = 'test'"), 2, 1)


def test_many_users_are_not_broadcast(spark, monkeypatch):
    """The fit is the same, but the driver doesn't build a table of all users for each join."""
    frame = spark.createDataFrame(ratings(np.random.default_rng(1), 1.0), SCHEMA)
    errors = lambda n_users: {r.split: tuple(r) for r in held_out_errors(frame, fit_offset_model(frame, n_users, 41)).collect()}
    small, shuffled = errors(61), []
    join = scoring.skew_join
    monkeypatch.setattr(scoring, "skew_join", lambda rows, side, key, how: shuffled.append(key) or join(rows, side, key, how))
    many = errors(1_000_000)
    assert set(shuffled) == {"user_index"}
    for split, row in small.items():
        assert many[split][:2] == row[:2]
        assert many[split][2:] == pytest.approx(row[2:], rel=1e-3)
