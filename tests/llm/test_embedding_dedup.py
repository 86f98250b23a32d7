import numpy as np
import pytest

from ratewise.llm import embedding_dedup
from ratewise.llm.embedding_dedup import SmallWorld, choose_beam, find_hits, link_embeddings


def invented_vectors(rng, n, groups, size=24):
    """Made-up vectors: loners, and groups spread closely around a centre."""
    centres = rng.normal(size=(groups, size))
    near = centres[rng.integers(groups, size=n // 2)] + rng.normal(size=(n // 2, size)) * 0.15
    return np.concatenate([near, rng.normal(size=(n - len(near), size))]).astype(np.float32)


def test_search_finds_nearly_all(monkeypatch):
    rng = np.random.default_rng(1)
    unit = invented_vectors(rng, 4000, 150).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    query, vector = find_hits(unit, SmallWorld.build(unit.astype(np.float32)), 0.95)
    exact = np.count_nonzero(unit @ unit.T >= 0.95)
    assert 0.97 * exact <= len(query) <= 1.001 * exact


@pytest.mark.parametrize("groups", [0, 60])
def test_the_graph_itself_finds_tight_groups_and_loners(groups):
    """Made-up vectors: groups of 12 far apart, smaller than the narrowest beam, among loners."""
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(groups, 64)), 12, axis=0)
    unit = np.concatenate([centres + rng.normal(size=centres.shape) * 0.1, rng.normal(size=(3000 - len(centres), 64))])
    unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.float32)
    world = SmallWorld.build(unit)
    beam = choose_beam(unit, world, 0.95)
    assert beam is not None
    _, score = world.search(unit, beam)
    assert np.count_nonzero(score >= 0.95) >= 0.97 * np.count_nonzero(unit @ unit.T >= 0.95)


@pytest.mark.parametrize("crowd", [0, 1500])
def test_a_crowd_does_not_hide_lost_pairs(crowd):
    """Made-up vectors: a crowd that is all linked, and pairs far from everything else."""
    rng = np.random.default_rng(3)
    one = rng.normal(size=(1500 if crowd else 60, 64))
    unit = np.concatenate([rng.normal(size=64) + rng.normal(size=(crowd, 64)) * 0.1, one, one + rng.normal(size=one.shape) * 0.1])
    unit = np.concatenate([unit, rng.normal(size=(4500 - len(unit), 64))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    query, vector = find_hits(unit, SmallWorld.build(unit.astype(np.float32)), 0.95)
    pairs = np.count_nonzero((query >= crowd) & (query != vector))
    assert pairs >= 0.97 * 2 * len(one)


@pytest.mark.parametrize("shard", [100, 8192])
def test_links_and_groups_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_dedup, "SHARD", shard)
    vectors = [v.tolist() for v in invented_vectors(np.random.default_rng(2), 600, 20)]
    nan, inf = float("nan"), float("inf")
    vectors += [vectors[0]] * 30 + [None, [], [0.0] * 24, [0.0] * 24, [nan] * 24, [inf] * 24, [None] * 24, [1.0], [2.0]]
    rows = [(1000 + i, v, i % 3) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).collect()}
    unit = np.array(vectors[:630], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(630)
    for _ in range(630):
        label = np.minimum(label, np.where(linked, label, 630).min(1))
    for i in range(630):
        r = got[1000 + i]
        assert (r.n_links, r.component_id, r.kept) == (linked[i].sum(), 1000 + label[i], label[i] == i)
    assert [got[1000 + i].n_links for i in range(630, len(vectors))] == [0] * 7 + [1, 1]


def test_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.n_links, r.component_id) for r in link_embeddings(rows).collect()] == [(2, 4)] * 3
    assert link_embeddings(rows.where("vec_id > 9")).count() == 0
