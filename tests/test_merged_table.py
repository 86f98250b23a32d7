"""The merged table: any batches in any order give the same rows, and parts don't pile up."""

import os
import random

import pytest

from ratewise.sources import merged
from ratewise.sources.merged import MergedTable

SCHEMA = "user string, product string, rating float, time long"


def table(spark, path):
    return MergedTable(spark, str(path), ["user", "product"], ["time", "rating"])


def expected(rows):
    best = {}
    for user, product, rating, time in rows:
        key = (user, product)
        if key not in best or (time, rating) > best[key]:
            best[key] = (time, rating)
    return {(*k, rating, time) for k, (time, rating) in best.items()}


def reviews(rng, n):
    """Ratings made up for the test: few ids, so that most are replaced later."""
    return [(rng.choice("abcde"), rng.choice(["p", "q", None]), float(rng.randint(1, 5)), rng.randint(0, 9)) for _ in range(n)]


def test_batches_in_any_order_with_replays(spark, tmp_path):
    rng = random.Random(1)
    batches = [reviews(rng, 12) for _ in range(9)]
    everything = [r for b in batches for r in b]
    for name in ("first", "second"):
        rng.shuffle(batches)
        t = table(spark, tmp_path / name)
        for i, batch in enumerate(batches):
            t.merge(spark.createDataFrame(batch, SCHEMA).coalesce(1))
            if i % 4 == 0:
                t.merge(spark.createDataFrame(batches[0], SCHEMA).coalesce(1))
        got = [tuple(r) for r in t.read().collect()]
        assert len(got) == len(set(got)) and set(got) == expected(everything)


def test_parts_stay_few(spark, tmp_path):
    t = table(spark, tmp_path)
    for i in range(21):
        t.merge(spark.createDataFrame([("u", "p", 1.0, i), (f"u{i}", "p", 1.0, i)], SCHEMA).coalesce(1))
    current = t._versions()[0]["parts"]
    assert len(current) <= 3 * (merged.FAN - 1)
    assert len(os.listdir(tmp_path / "parts")) <= 4 * merged.FAN
    assert len(os.listdir(tmp_path / "manifests")) == merged.VERSIONS + 1
    assert t.read().count() == 22


def test_readers_keep_a_whole_version(spark, tmp_path):
    """A version read before a merge gives its own rows after it; a merge that fails changes nothing."""
    t = table(spark, tmp_path)
    assert t.read() is None
    t.merge(spark.createDataFrame([("u", "p", 1.0, 1)], SCHEMA))
    before = t.read()
    t.merge(spark.createDataFrame([("u", "p", 2.0, 2)], SCHEMA))
    assert [r.time for r in before.collect()] == [1]
    broken = spark.createDataFrame([("u", "p", 3.0, 3)], SCHEMA).selectExpr("user", "product", "rating", "raise_error('x') as time")
    with pytest.raises(Exception):
        t.merge(broken)
    assert [r.time for r in t.read().collect()] == [2]


def test_rows_that_are_all_key(spark, tmp_path):
    t = MergedTable(spark, str(tmp_path), ["a"], [])
    for rows in ([(1,), (1,)], [(1,), (None,)]):
        t.merge(spark.createDataFrame(rows, "a int"))
    assert sorted(t.read().collect(), key=str) == [(1,), (None,)]
