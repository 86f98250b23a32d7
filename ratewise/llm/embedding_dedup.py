"""Link embeddings whose cosine similarity reaches a threshold.

Equal vectors count as one. The distinct ones are dealt over shards by hash, and
each shard gets a hierarchical navigable small-world graph, built once and stored
with it: every level keeps a sixteenth of the level below, and a vector's edges
lead to near vectors in different directions first, then to the nearest.

Within a shard, and from one shard of each pair to the other, all vectors are
searched with a beam. The beam widens until it passes two audits against comparing
everything: slightly changed copies of the shard's vectors must lead back to
them, and a sample of the queries must find its own answers, at least RECALL of
them in all and for the average query. A beam full of hits may hide more, so
those queries are answered by comparing everything, as are all where even the
widest beam fails. Hits are verified in double precision.

A task holds two shards, counts the links of their vectors and joins linked ones
by label, so links are never listed for a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.scratch import saved

SHARD = 8192
EDGES, NEAREST, LEVEL_STEP = 16, 48, 16
BEAM, WIDEST_BEAM, AUDITED, RECALL = 16, 128, 512, 0.98
#: Fewer audited queries with answers of their own say too little; the changed copies always have one.
LEAST_JUDGED = 50
#: Tasks that link shards; each takes its pairs of shards one after another.
MOST_TASKS = 20_000
_BLOCK, _PAIRS = 256, 65_536


def _graph(unit: np.ndarray) -> np.ndarray:
    """Edges of each vector; -1 fills up.

    Near vectors that are nearer to it than to those already chosen come first.
    The nearest others take the places left, which keeps tight groups connected.
    """
    n = len(unit)
    edges = np.full((n, EDGES), -1, np.int32)
    near = min(NEAREST, n - 1)
    for lo in range(0, n if near else 0, _BLOCK):
        own = np.arange(lo, min(lo + _BLOCK, n))
        close = unit[own] @ unit.T
        close[np.arange(len(own)), own] = -np.inf
        ids = np.argpartition(-close, near - 1, axis=1)[:, :near]
        score = np.take_along_axis(close, ids, 1)
        by = np.argsort(-score, axis=1)
        ids, score = np.take_along_axis(ids, by, 1), np.take_along_axis(score, by, 1)
        between = unit[ids] @ unit[ids].transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for i in range(near):
            chosen[:, i] = ~(chosen & (between[:, i] > score[:, i, None])).any(1)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :EDGES]
        edges[own, : first.shape[1]] = np.take_along_axis(ids, first, 1)
    return edges


class SmallWorld:
    """A search graph over unit vectors.

    ``order`` lists the vectors so that every level holds the first ones;
    ``graphs`` are the levels' edges, by position, from the top down.
    """

    def __init__(self, unit: np.ndarray, order: np.ndarray, graphs: list[np.ndarray]):
        self.unit, self.order, self.graphs = unit, order, graphs
        self.levels = [(order[: len(edges)], edges) for edges in graphs]

    @classmethod
    def build(cls, unit: np.ndarray, seed: int = 0) -> SmallWorld:
        order = np.random.default_rng(seed).permutation(len(unit)).astype(np.int32)
        sizes = [len(unit)]
        while sizes[-1] > 2 * LEVEL_STEP:
            sizes.append(sizes[-1] // LEVEL_STEP)
        return cls(unit, order, [_graph(unit[order[:n]]) for n in reversed(sizes)])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the best vectors found for each query, best first; -1 fills up."""
        at = np.zeros(len(queries), np.int64)
        for depth, (members, edges) in enumerate(self.levels):
            last = depth == len(self.levels) - 1
            ids, score = self._descend(queries, members, edges, at, beam if last else 4)
            at = ids[:, 0]  # a level's members come first in the level below
        return np.where(ids >= 0, self.levels[-1][0][ids], -1), score

    def _descend(self, queries, members, edges, at, beam):
        n = len(queries)
        ids = np.full((n, beam), -1, np.int64)
        score = np.full((n, beam), -np.inf, np.float32)
        fresh = np.zeros((n, beam), bool)
        ids[:, 0], fresh[:, 0] = at, True
        score[:, 0] = np.einsum("qd,qd->q", queries, self.unit[members[at]])
        step = min(4, beam)
        while len(active := np.flatnonzero(fresh.any(1))):
            own = ids[active]
            first = np.argsort(~fresh[active], axis=1, kind="stable")[:, :step]
            use = np.take_along_axis(fresh[active], first, 1)
            fresh[active[:, None], first] = False
            new = np.where(use[:, :, None], edges[np.take_along_axis(own, first, 1)], -1).reshape(len(active), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[(new[:, :, None] == own[:, None, :]).any(2)] = -1
            found = np.einsum("qd,qmd->qm", queries[active], self.unit[members[new]])
            found[new < 0] = -np.inf
            both = np.concatenate([score[active], found], 1)
            best = np.argsort(-both, axis=1, kind="stable")[:, :beam]
            ids[active] = np.take_along_axis(np.concatenate([own, new], 1), best, 1)
            score[active] = np.take_along_axis(both, best, 1)
            is_new = np.concatenate([fresh[active], new >= 0], 1)
            fresh[active] = np.take_along_axis(is_new, best, 1)
        return ids, score


def _all_hits(queries: np.ndarray, unit: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Every (query, vector) at or above ``least``, by comparing everything."""
    parts = [np.nonzero(queries[lo : lo + _BLOCK] @ unit.T >= least) for lo in range(0, len(queries), _BLOCK)]
    query = [q + i * _BLOCK for i, (q, _) in enumerate(parts)]
    return np.concatenate([*query, np.zeros(0, int)]), np.concatenate([*(v for _, v in parts), np.zeros(0, int)])


def _changed_copies(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Some of the vectors, each moved in a random direction to about ``cosine`` from itself."""
    some = unit[np.linspace(0, len(unit) - 1, min(AUDITED, len(unit))).astype(int)]
    move = np.random.default_rng(len(unit)).normal(size=some.shape)
    moved = some + move * (np.sqrt(1 / cosine**2 - 1) / np.linalg.norm(move, axis=1, keepdims=True))
    return (moved / np.linalg.norm(moved, axis=1, keepdims=True)).astype(np.float32)


def choose_beam(queries: np.ndarray, world: SmallWorld, least: float) -> int | None:
    """The narrowest beam that passes both audits; None if even the widest fails."""
    same = 1 - 1e-6  # a vector that is searched in its own shard finds itself, which says nothing
    audits = []
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    for asked, enough in ((_changed_copies(world.unit, (1 + least) / 2), 1), (sample, LEAST_JUDGED)):
        query, vector = _all_hits(asked, world.unit, least)
        others = np.einsum("pd,pd->p", asked[query], world.unit[vector]) < same
        audits.append((asked, np.bincount(query[others], minlength=len(asked)), enough))
    beam = BEAM
    while beam <= WIDEST_BEAM:
        passed = True
        for asked, expected, enough in audits:
            _, score = world.search(asked, beam)
            hit = score >= least
            judged = ~hit.all(1) & (expected > 0)
            if np.count_nonzero(judged) >= enough:
                wanted = expected[judged]
                missed = np.maximum(wanted - (hit & (score < same)).sum(1)[judged], 0)
                passed &= max(missed.sum() / wanted.sum(), (missed / wanted).mean()) <= 1 - RECALL
        if passed:
            return beam
        beam *= 2
    return None


def find_hits(queries: np.ndarray, world: SmallWorld, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs at or above ``threshold``; the queries are unit vectors in double precision."""
    least = threshold - 1e-5
    single, unit = queries.astype(np.float32), world.unit
    # A beam as wide as the shard compares everything anyway.
    beam = choose_beam(single, world, least) if len(unit) > WIDEST_BEAM else None
    if beam is None:
        return _all_hits(single, unit, least)
    found = ([], [])
    for lo in range(0, len(queries), _BLOCK):
        ids, score = world.search(single[lo : lo + _BLOCK], beam)
        hit = score >= least
        full = np.flatnonzero(hit.all(1))
        hit[full] = False
        query, at = np.nonzero(hit)
        more, other = _all_hits(single[lo + full], unit, least)
        found[0].extend((lo + query, lo + full[more]))
        found[1].extend((ids[query, at], other))
    return tuple(np.concatenate([*x, np.zeros(0, int)]).astype(int) for x in found)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member linked to each of n members."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _unit(flat: np.ndarray, n: int) -> np.ndarray:
    vectors = flat.reshape(n, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of tiny or huge values finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link(threshold: float):
    """Links between two shards, or within one: each vector's number of links and its label."""

    def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, SmallWorld]:
        unit = _unit(np.frombuffer(row["vectors"], np.float32), len(row["ids"]))
        graphs = [np.frombuffer(g, np.int32).reshape(-1, EDGES) for g in row["graphs"]]
        world = SmallWorld(unit.astype(np.float32), np.frombuffer(row["order"], np.int32), graphs)
        return np.array(row["ids"], np.int64), np.array(row["copies"], np.int64), unit, world

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, copies, unit, world = unpack(batch.column("one")[i].as_py())
                if batch.column("same")[i].as_py():
                    a, b = find_hits(unit, world, threshold)
                else:
                    others, times, wanted, _ = unpack(batch.column("other")[i].as_py())
                    b, a = find_hits(wanted, world, threshold)
                    b = b + len(ids)
                    ids, copies, unit = np.append(ids, others), np.append(copies, times), np.concatenate([unit, wanted])
                # Within a shard, a link found from either end counts for both.
                low, high = np.minimum(a, b), np.maximum(a, b)
                pair = np.unique((low * len(ids) + high)[low < high])
                a, b = pair // len(ids), pair % len(ids)
                exact = np.concatenate(
                    [np.einsum("pd,pd->p", unit[a[lo : lo + _PAIRS]], unit[b[lo : lo + _PAIRS]]) >= threshold for lo in range(0, len(a), _PAIRS)]
                    or [np.zeros(0, bool)]
                )
                a, b = a[exact], b[exact]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(links)
                label = _labels(len(ids), a, b)
                yield pa.record_batch(
                    {"id": ids[linked], "links": links[linked].astype(np.int64), "label": ids[label[linked]]}
                )

    return run


def link_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    n_links counts the other rows at a cosine of ``threshold`` or more,
    component_id is the smallest vec_id that links lead to, the row's own
    included, and ``kept`` marks the rows where both ids are equal.

    Vectors that are null, empty or zero, or hold null, infinite or NaN
    components, link with nothing, not even their equals; nor do vectors of
    different lengths. Equal rows are two vectors; a null vec_id is never the
    smallest unless all are null. Other columns are ignored; an empty table
    gives an empty result.
    """
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    own = F.col("embedding").cast("array<float>")
    keyed = vectors.select(
        "vec_id", F.when(usable, F.xxhash64(F.size("embedding"), own)).alias("id"), F.when(usable, own).alias("embedding")
    )
    distinct = saved(
        keyed.where("id is not null").groupBy("id").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    sizes = distinct.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).collect()
    parts = {r.size: -(-r.n // SHARD) for r in sizes}
    shards_of = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair)) if parts else F.lit(None).cast("map<int,int>")
    size = F.size("embedding")

    def gather(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(tables)
        flat = np.concatenate([c.flatten().to_numpy() for c in table.column("embedding").chunks]).astype(np.float32)
        world = SmallWorld.build(_unit(flat, len(table)).astype(np.float32))
        one = {
            "ids": table.column("id").to_pylist(),
            "copies": table.column("copies").to_pylist(),
            "vectors": flat.tobytes(),
            "order": world.order.tobytes(),
            "graphs": [edges.tobytes() for edges in world.graphs],
        }
        numbers = pa.list_(pa.int64())
        kind = pa.struct(
            [("ids", numbers), ("copies", numbers), ("vectors", pa.binary()), ("order", pa.binary()), ("graphs", pa.list_(pa.binary()))]
        )
        yield pa.record_batch(
            {
                "size": pa.array([key[0].as_py()], pa.int32()),
                "shard": pa.array([key[1].as_py()], pa.int32()),
                "shards": pa.array([parts[key[0].as_py()]], pa.int32()),
                "one": pa.array([one], kind),
            }
        )

    packed = "struct<ids:array<long>,copies:array<long>,vectors:binary,order:binary,graphs:array<binary>>"
    shards = saved(
        distinct.withColumn("size", size)
        .withColumn("shard", F.pmod("id", shards_of[F.col("size")]).cast("int"))
        .groupBy("size", "shard")
        .applyInArrow(gather, f"size int, shard int, shards int, one {packed}"),
        "vector-shards",
    )
    pairs = shards.select("size", "shard", "one", F.explode(F.sequence("shard", F.col("shards") - 1)).alias("with"))
    others = shards.select("size", F.col("shard").alias("with"), F.col("one").alias("other"))
    tasks = min(MOST_TASKS, max(1, sum(n * (n + 1) // 2 for n in parts.values())))
    found = saved(
        pairs.join(others, ["size", "with"])
        .select("one", "other", (F.col("shard") == F.col("with")).alias("same"))
        .repartition(tasks)
        .mapInArrow(_link(threshold), "id long, links long, label long"),
        "vector-links",
    )
    links = saved(found.groupBy("id").agg(F.sum("links").alias("links")), "link-counts")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    members = saved(
        distinct.select("id", "copies", "least")
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .select("id", "copies", "least", "links", F.coalesce("component", "id").alias("component")),
        "grouped-vectors",
    )
    least = saved(members.groupBy("component").agg(F.min("least").alias("component_id")), "component-ids")
    named = saved(members.join(least, "component"), "named-vectors")
    joined = keyed.select("vec_id", "id").join(
        named.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "id", "left"
    )
    component = F.when(F.col("id").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
