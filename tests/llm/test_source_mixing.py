from collections import defaultdict

import numpy as np
import pytest

from ratewise.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target string"


def targets(sizes, weights=(3, 1, 2), growth=1.5, most=2.0):
    """Share out round by round: what exceeds a source's cap goes to the others by weight."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = growth * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        share = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        above = {s for s in order if share[s] > most * sizes[s]}
        if not above:
            return share
        capped |= above


def documents(rng, sources):
    rows = []
    for source, n in sources.items():
        for _ in range(n):
            words = int(rng.lognormal(4, 1.2))
            rows.append((len(rows), " ".join(["w"] * words) if words else None, source, "x", "y"))
    return rows


def test_sources_meet_their_targets(spark):
    sources = {"b": 900, "a": 60, "é": 200, None: 300, "": 150, "Z": 400, "nothing": 0}
    rows = documents(np.random.default_rng(3), sources) + [(10_000, "w\t" * 60_000, "b", "x", "y"), (10_001, " \n", "silent", "x", "y")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = {r[0]: r for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(by_id)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len((by_id[r.doc_id][1] or "").split())
        assert 0 <= r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)
        sizes[by_id[r.doc_id][2]] += r.size
        taken[by_id[r.doc_id][2]] += r.taken
    want = targets(sizes)
    for r in got:
        source = by_id[r.doc_id][2]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
    for source in sizes:
        assert taken[source] == pytest.approx(want[source], abs=12)


def test_reruns_agree_in_any_order(spark):
    rows = documents(np.random.default_rng(4), {"a": 200, "b": 100, "c": 300})
    first = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    second = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert sorted(first) == sorted(second)


def test_likelier_texts_are_taken_more_often(spark):
    """Short and long texts of one source: with a tilt, the short ones are repeated more."""
    rows = [(i, "w " * (8 if i % 2 else 256), "ab"[i % 3 == 0], "x", "y") for i in range(6000)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), growth=0.8, tilt=0.2).collect()
    copies = {size: np.mean([r.taken / r.size for r in got if r.size == size]) for size in (8, 256)}
    assert copies[8] == pytest.approx(copies[256] * 2 ** (0.2 * 5), rel=0.05)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c", "s", "x", "y")] * 500 + [(None, "a b", None, None, None)] * 3 + [(2, None, "s", "x", "y")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 504
    assert [r.target for r in got if r.doc_id == 1] == pytest.approx([1.5 * 1506 - 12] * 500)
    assert sum(r.taken for r in got if r.doc_id == 1) == pytest.approx(1.5 * 1506 - 12, abs=3)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = mix_sources(spark.createDataFrame([(1, None, "s", "x", "y"), (2, "", None, "x", "y")], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in silent] == [(0, 0.0, 0)] * 2
