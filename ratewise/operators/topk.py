"""Exact top-k by dot product or cosine between two sets of factor vectors.

Ranking every product for every user needs every (user, product) score.
Rather than materialising those pairs as rows, queries are cut into hash
blocks and items into hash groups; each (query block, item group) pair
meets in one task through a cogroup. The task scores its items in chunks
with numpy, longest vectors first, keeping a running top ``k`` per query. A
query whose list no shorter vector can enter skips the remaining chunks, so
its result stays exact. Only ``k`` candidates per query leave the task. With several item groups, a final window
over at most ``k x item groups`` candidates per query picks the winners;
with one group the task's list is final and no shuffle follows. This is the
blocked plan MLlib uses for ``recommendForAllUsers``, with two additions
the recommender needs: ties break by the smaller item id, and chosen
(query, item) pairs can be excluded before ranking.

Scores are accumulated in double precision in index order, exactly like
:func:`ratewise.functions.vectors.dot`, so identical vectors tie exactly and
a score here equals the one that column expression gives for the same pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block. Scores are computed QUERY_BLOCK x ITEM_BLOCK at a time in
# doubles (64 MiB at these sizes), which bounds a task's memory whatever the
# number of users and products.
QUERY_BLOCK = 2048
ITEM_BLOCK = 4096
# Items per task group. A task scans its group in ITEM_BLOCK chunks and keeps
# a running top-k per query, so it emits k candidates per query per group. The
# more items a group has, the smaller the share of them that must be scored; the
# vectors stay in single precision, about 100 MB a group at rank 10.
ITEM_GROUP = 1 << 21
# Longest items scored first, before a query can be done with the rest.
FIRST_ITEMS = 256
# Rounding allowed for when scores are compared with their bound.
SLACK = 1e-9
# Smallest query block used when splitting small inputs for parallelism.
MIN_QUERY_BLOCK = 128
# Queries per task. Every item is copied once per query block, so blocks are
# large; a task scores them QUERY_BLOCK rows at a time.
MAX_QUERY_BLOCK = 65536

CANDIDATES = pa.schema([("qid", pa.int64()), ("iid", pa.int64()), ("score", pa.float64()), ("rank", pa.int32())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector, in the column's own precision."""
    vectors = column.combine_chunks()
    lengths = pc.unique(pc.list_value_length(vectors))
    if len(lengths) != 1 or lengths.null_count:
        raise ValueError(f"factor lengths differ: {lengths.to_pylist()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), lengths[0].as_py())


def _scores(q: np.ndarray, i: np.ndarray, normalise: bool) -> np.ndarray:
    s = np.zeros((q.shape[0], i.shape[0]), dtype=np.float64)
    for j in range(q.shape[1]):
        s += np.multiply.outer(q[:, j], i[:, j])
    if normalise:
        nq = np.zeros(q.shape[0], dtype=np.float64)
        ni = np.zeros(i.shape[0], dtype=np.float64)
        for j in range(q.shape[1]):
            nq += q[:, j] * q[:, j]
            ni += i[:, j] * i[:, j]
        with np.errstate(divide="ignore", invalid="ignore"):
            s = s / np.sqrt(np.multiply.outer(nq, ni))
    return s


def _select(s: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` finite entries per row, by score descending then column ascending.

    Returns row, column, score and position within the row of each kept entry.
    """
    left = np.where(np.isfinite(s), s, -np.inf)
    each = np.arange(len(s))
    cols = np.empty((len(s), min(k, s.shape[1])), np.int64)
    vals = np.empty(cols.shape)
    for pos in range(cols.shape[1]):
        # The first of equal scores, however many items tie.
        cols[:, pos] = left.argmax(axis=1)
        vals[:, pos] = left[each, cols[:, pos]]
        left[each, cols[:, pos]] = -np.inf
    rows, pos = np.nonzero(np.isfinite(vals))
    return rows, cols[rows, pos], vals[rows, pos], pos


def _merge(best_s: np.ndarray, best_i: np.ndarray, s: np.ndarray, i: np.ndarray, k: int):
    """Keep the best ``k`` of two dense per-row candidate lists (score desc, id asc)."""
    both_s = np.concatenate([best_s, s], axis=1)
    both_i = np.concatenate([best_i, i], axis=1)
    n, m = both_s.shape
    order = np.lexsort((both_i.ravel(), -both_s.ravel(), np.repeat(np.arange(n), m)))
    return (
        both_s.ravel()[order].reshape(n, m)[:, :k],
        both_i.ravel()[order].reshape(n, m)[:, :k],
    )


def _pair_scores(q: np.ndarray, i: np.ndarray, normalise: bool) -> np.ndarray:
    """The score of each row of ``q`` with the same row of ``i``, equal to that of :func:`_scores`."""
    s, nq, ni = np.zeros((3, len(q)))
    for j in range(q.shape[1]):
        s += q[:, j] * i[:, j]
        if normalise:
            nq += q[:, j] * q[:, j]
            ni += i[:, j] * i[:, j]
    return s / np.sqrt(nq * ni) if normalise else s


def _enter(best_s: np.ndarray, best_i: np.ndarray, rows: np.ndarray, s: np.ndarray, i: np.ndarray) -> None:
    """Put scored items into the lists of their rows, which stay in order (score desc, id asc)."""
    k = best_s.shape[1]
    touched = np.unique(rows)
    rows = np.concatenate([np.repeat(touched, k), rows])
    s, i = np.concatenate([best_s[touched].ravel(), s]), np.concatenate([best_i[touched].ravel(), i])
    order = np.lexsort((i, -s, rows))
    starts = np.searchsorted(rows[order], touched)
    kept = order[starts[:, None] + np.arange(k)]
    best_s[touched], best_i[touched] = s[kept], i[kept]


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1 in single precision; those without a length become zero."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0).astype(np.float32)


def _item_order(items: np.ndarray, normalise: bool, chunk: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Positions of the items in chunks from the longest vectors to the shortest, and each chunk's largest length.

    The first chunks are small: they set the scores that the others have to beat.
    """
    lengths = np.ones(len(items)) if normalise else np.sqrt(np.einsum("ij,ij->i", items, items, dtype=np.float64))
    order = np.argsort(-lengths, kind="stable")
    sizes = [min(chunk, FIRST_ITEMS)]
    while sum(sizes) < len(items):
        sizes.append(min(chunk, 2 * sizes[-1]))
    starts = np.cumsum([0, *sizes[:-1]])
    chunks = [np.sort(order[a : a + n]) for a, n in zip(starts, sizes)]
    return chunks, lengths[order[starts]]


def _first_items(
    best_s: np.ndarray, best_i: np.ndarray, rows: np.ndarray, items: np.ndarray, ids: np.ndarray, banned: tuple[np.ndarray, np.ndarray]
) -> None:
    """Fill the lists of queries that score 0 with every item: all items tie, so the smallest ids win."""
    k = best_s.shape[1]
    usable = np.flatnonzero(np.isfinite(items).all(axis=1))
    starts, ends = (np.searchsorted(banned[0], rows, side) for side in ("left", "right"))
    for row, start, end in zip(rows, starts, ends):
        first = usable[: k + end - start]
        if end > start:
            first = first[~np.isin(first, banned[1][start:end])][:k]
        best_s[row, : len(first)] = 0
        best_i[row, : len(first)] = ids[first]


def scan(
    q: np.ndarray,
    items: np.ndarray,
    ids: np.ndarray,
    k: int,
    banned: tuple[np.ndarray, np.ndarray],
    normalise: bool,
    chunk: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` best scores and item ids of each query, and how many scores were computed.

    A dot product is at most the product of both lengths. Once a query's k-th
    score exceeds that bound for the next chunk, no later item can enter its list, and
    the query is done. A score equal to the bound still counts: ties go to smaller ids.
    ``ids`` ascend; ``banned`` holds the (query, item) positions that may not be recommended.

    Once lists are full, a matrix product in single precision finds the few pairs that can still enter one,
    and only these are scored exactly. Zero vectors never get past a bound, so their lists are filled without scoring.
    """
    chunks, longest = _item_order(items, normalise, chunk)
    reach = np.ones(len(q)) if normalise else np.sqrt((q * q).sum(axis=1))
    towards = _directions(q)
    # Twice what rounding can change in a product of two vectors of length 1.
    margin = (q.shape[1] + 4) * 2.0**-23
    best_s = np.full((len(q), k), -np.inf)
    best_i = np.full((len(q), k), -1, dtype=np.int64)
    by_row = np.argsort(banned[0], kind="stable")
    banned_r, banned_c = banned[0][by_row], banned[1][by_row]
    where, scored = np.full(len(items), -1, np.int64), 0
    zero = np.zeros(len(q), bool) if normalise else ~q.any(axis=1)
    if zero.any():
        _first_items(best_s, best_i, np.flatnonzero(zero), items, ids, (banned_r, banned_c))
    for lo in range(0, len(q), QUERY_BLOCK):
        hi = min(lo + QUERY_BLOCK, len(q))
        active = lo + np.flatnonzero(~zero[lo:hi])
        no_r, no_c = (b[np.searchsorted(banned_r, lo) : np.searchsorted(banned_r, hi)] for b in (banned_r, banned_c))
        for members, length in zip(chunks, longest):
            active = active[best_s[active, -1] <= reach[active] * length * (1 + SLACK)]
            if not len(active):
                break
            scored += len(active) * len(members)
            part = items[members].astype(np.float64)
            hit_r = hit_c = np.empty(0, np.int64)
            if len(no_r):
                where[members] = np.arange(len(members))
                row = np.searchsorted(active, no_r)
                row[row == len(active)] = 0
                hit = (active[row] == no_r) & (where[no_c] >= 0)
                hit_r, hit_c = row[hit], where[no_c[hit]]
                where[members] = -1
            least = best_s[active, -1]
            if np.isfinite(least).all():
                scale = reach[active] * length
                bar = np.divide(least, scale, out=np.full(len(active), -1.0), where=scale > 0) - margin
                near = _directions(part) if normalise else (part / (length or 1.0)).astype(np.float32)
                can = towards[active] @ near.T >= bar.astype(np.float32)[:, None]
                can[hit_r, hit_c] = False
                pairs = np.flatnonzero(can)
                if len(pairs) <= can.size // 8:
                    r, c = np.divmod(pairs, len(members))
                    v = _pair_scores(q[active[r]], part[c], normalise)
                    i = ids[members[c]]
                    enters = np.isfinite(v) & ((v > least[r]) | (v == least[r]) & (i < best_i[active[r], -1]))
                    _enter(best_s, best_i, active[r[enters]], v[enters], i[enters])
                    continue
            s = _scores(q[active], part, normalise)
            s[hit_r, hit_c] = -np.inf
            r, c, v, pos = _select(s, k)
            chunk_s = np.full((len(active), k), -np.inf)
            chunk_i = np.full((len(active), k), -1, dtype=np.int64)
            chunk_s[r, pos] = v
            chunk_i[r, pos] = ids[members[c]]
            best_s[active], best_i[active] = _merge(best_s[active], best_i[active], chunk_s, chunk_i, k)
    return best_s, best_i, scored


def _block_scorer(k: int, normalise: bool, skip_self: bool, chunk: int):
    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        is_vec = pc.is_null(left["ex_item"])
        vecs, ex = left.filter(is_vec), left.filter(pc.invert(is_vec))
        if len(vecs) == 0 or len(right) == 0:
            return pa.table({"qid": [], "iid": [], "score": [], "rank": []}, CANDIDATES)
        q_ids, q = vecs["id"].to_numpy(), _matrix(vecs["features"]).astype(np.float64)
        order = np.argsort(right["id"].to_numpy(), kind="stable")
        i_ids, items = right["id"].to_numpy()[order], _matrix(right["features"])[order]
        if q.shape[1] != items.shape[1]:
            raise ValueError(f"factor lengths differ: {q.shape[1]} and {items.shape[1]}")
        # (row, column) cells that may not be recommended, as positions in the sorted items.
        banned_r, banned_c = np.empty(0, np.int64), np.empty(0, np.int64)
        if skip_self:
            cols = pd.Index(i_ids).get_indexer(q_ids)
            hit = cols >= 0
            banned_r, banned_c = np.nonzero(hit)[0], cols[hit]
        if len(ex):
            rows = pd.Index(q_ids).get_indexer(ex["id"].to_numpy())
            cols = pd.Index(i_ids).get_indexer(ex["ex_item"].to_numpy())
            hit = (rows >= 0) & (cols >= 0)
            banned_r = np.concatenate([banned_r, rows[hit]])
            banned_c = np.concatenate([banned_c, cols[hit]])

        best_s, best_i, _ = scan(q, items, i_ids, k, (banned_r, banned_c), normalise, chunk)
        rows, cols = np.nonzero(np.isfinite(best_s))
        found = [q_ids[rows], best_i[rows, cols], best_s[rows, cols], (cols + 1).astype(np.int32)]
        return pa.Table.from_arrays([pa.array(c) for c in found], schema=CANDIDATES)

    return score_block


def _blocks(n: int, block: int) -> int:
    return max(1, math.ceil(n / block))


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    cosine: bool = False,
    skip_self: bool = False,
    query_rows: int | None = None,
    item_rows: int | None = None,
) -> DataFrame:
    """For every query vector, the ``k`` best items: ``qid, rank, iid, score``.

    ``queries`` and ``items`` have columns ``id bigint, features array<float>``
    with unique ids. ``exclude`` holds ``(qid, iid)`` pairs that may not be
    recommended; ``skip_self`` drops the item whose id equals the query id;
    ``cosine`` ranks by cosine similarity instead of dot product. Queries
    with fewer than ``k`` eligible items get all of them. ``query_rows`` and
    ``item_rows`` are optional upper bounds on the input sizes (say, from a
    cheaper table); given, they size the blocks instead of a count.
    """
    spark = queries.sparkSession
    n_queries = queries.count() if query_rows is None else query_rows
    n_items = items.count() if item_rows is None else item_rows
    if n_queries == 0 or n_items == 0 or k <= 0:
        schema = "qid bigint, rank int, iid bigint, score double"
        return spark.createDataFrame([], schema)

    parallelism = spark.sparkContext.defaultParallelism
    i_blocks = _blocks(n_items, ITEM_GROUP)
    q_blocks = max(_blocks(n_queries, MAX_QUERY_BLOCK), min(parallelism, _blocks(n_queries, MIN_QUERY_BLOCK)))

    q = queries.select(
        F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(q_blocks)).cast("int").alias("qb"),
        F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )
    left = q.select(
        "qb",
        F.explode(F.sequence(F.lit(0), F.lit(i_blocks - 1))).alias("ib"),
        "id",
        "features",
        F.lit(None).cast("bigint").alias("ex_item"),
    )
    if exclude is not None:
        ex = exclude.select(
            F.pmod(F.xxhash64(F.col("qid").cast("bigint")), F.lit(q_blocks)).cast("int").alias("qb"),
            F.pmod(F.xxhash64(F.col("iid").cast("bigint")), F.lit(i_blocks)).cast("int").alias("ib"),
            F.col("qid").cast("bigint").alias("id"),
            F.lit(None).cast("array<float>").alias("features"),
            F.col("iid").cast("bigint").alias("ex_item"),
        )
        left = left.unionByName(ex)

    right = items.select(
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"),
        F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(i_blocks)).cast("int").alias("ib"),
        F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )

    candidates = (
        left.groupBy("qb", "ib")
        .cogroup(right.groupBy("qb", "ib"))
        .applyInArrow(_block_scorer(k, cosine, skip_self, ITEM_BLOCK), "qid long, iid long, score double, rank int")
    )
    if i_blocks == 1:
        # One product group: each task's running top-k is already final.
        return candidates.select("qid", "rank", "iid", "score")
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("qid", F.col("rank").cast("int").alias("rank"), "iid", "score")
