"""Remove passages that occur more than once in a collection of texts.

A word belongs to a repeated passage if some window of ``window`` consecutive
words around it also starts anywhere else in the collection. The windows are
the edges of a De Bruijn graph over the words. Holding every edge would cost
far more than the texts, so the graph is compacted first:

1. Nodes are word k-mers. Every window names the least-hashed k-mer inside it,
   and neighbouring windows mostly name the same one, so a document turns into
   a chain of short paths, each a node with the edges that name it.
2. Nodes met only once are dropped: no edge of theirs can repeat.
3. A path met several times does not branch: all its edges repeat.
4. Only where different paths leave one node are single edges compared. They
   are read back from the source text at one stored coordinate per path.

Edges and paths are compared by 128 hash bits in total. Joins on nodes and
paths have plain shuffles on both sides, so adaptive execution can split hot
ones; everything that is grouped is aggregated before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.llm.words import Sequences, Splitter, Words, starts_inside

_LENGTH_BITS = 5  # a path's edge count, packed below its start


def _node_length(window: int) -> int:
    """Words in a node: at most 24 edges name one node, so a path's edges fit a bit mask."""
    return max(1, window - 23, window // 3)


def _least_in(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each ``span`` neighbouring values, by doubling."""
    width, out = 1, values
    while 2 * width <= span:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = span - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(row, first edge in the row, edges, node hash, path hash) of every path in a slice."""
    k = _node_length(window)
    edges = starts_inside(words.first, window)
    if not len(edges):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    nodes = Sequences(words.hashes, 1).every(k)
    # The k-mer's position breaks ties, so the leftmost of equal k-mers is named.
    ranked = (nodes >> np.uint64(30) << np.uint64(30)) | np.arange(len(nodes), dtype=np.uint64)
    named = (_least_in(ranked, window - k + 1)[edges] & np.uint64((1 << 30) - 1)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, named[1:] != named[:-1]))
    count = np.diff(np.append(begins, len(edges)))
    start = edges[begins]
    row = np.searchsorted(words.first, start, "right") - 1
    path = Sequences(words.hashes, 2).of(start, start + count - 1 + window)
    return row, start - words.first[row], count, nodes[named[begins]], path


def _emit_paths(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter()
        for batch in batches:
            key = batch.column("doc").to_numpy()
            for words in split.slices(batch.column("text")):
                row, at, count, node, path = _paths(words, window)
                yield pa.record_batch(
                    {
                        "node": node.view(np.int64),
                        "path": path.view(np.int64),
                        "doc": key[words.lo + row],
                        "at": (at << _LENGTH_BITS) | count,
                    }
                )

    return run


def _flat(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of each struct in a list column, and the structs' fields."""
    items = lists.flatten()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    return row, {f.name: items.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(items.type)}


def _emit_edges(window: int):
    """The edges of the listed paths of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter()
        for batch in batches:
            row, path = _flat(batch.column("paths"))
            for words in split.slices(batch.column("text")):
                lo, hi = np.searchsorted(row, [words.lo, words.hi])
                count = path["at"][lo:hi] & ((1 << _LENGTH_BITS) - 1)
                start = words.first[row[lo:hi] - words.lo] + (path["at"][lo:hi] >> _LENGTH_BITS)
                step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                edge = np.repeat(start, count) + step
                yield pa.record_batch(
                    {
                        "node": np.repeat(path["node"][lo:hi], count),
                        "path": np.repeat(path["path"][lo:hi], count),
                        "step": step.astype(np.int32),
                        "edge": Sequences(words.hashes, 2).of(edge, edge + window).view(np.int64),
                    }
                )

    return run


def _cut(window: int):
    """Drop every word that a repeated edge covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            row, path = _flat(batch.column("marks"))
            borders = np.searchsorted(row, np.arange(len(texts) + 1))
            n_words, n_removed, kept = [], [], []
            for i in range(len(texts)):
                words = (texts[i].as_py() or "").encode().split()
                lo, hi = borders[i], borders[i + 1]
                n_words.append(len(words))
                removed = 0
                if lo < hi:
                    start, mask = path["at"][lo:hi] >> _LENGTH_BITS, path["mask"][lo:hi]
                    step = np.arange(window - _node_length(window) + 1)
                    hit = (start[:, None] + step)[(mask[:, None] >> step) & 1 == 1]
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, hit, 1)
                    np.add.at(change, hit + window, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed = len(words) - int(keep.sum())
                    words = [words[j] for j in np.flatnonzero(keep)]
                n_removed.append(removed)
                kept.append(b" ".join(words).decode())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept_text": pa.array(kept, pa.string()),
                }
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept_text.

    Words are runs of characters other than ASCII white space; kept words are
    joined by one space. Windows are judged on the input, so all copies of a
    passage go. Only the columns doc_id and text are read, whatever others
    there are. A null text has no words; a text shorter than the window keeps
    them all; a null or repeated doc_id is an ordinary row, and two equal rows
    count as two occurrences. An empty table gives an empty result.
    """
    if window < 2:
        raise ValueError("window must be 2 words or more")
    own = docs.select("doc_id", "text")
    keyed = own.withColumn("doc", F.xxhash64("doc_id", "text"))
    paths = keyed.select("doc", "text").mapInArrow(
        _emit_paths(window), "node long, path long, doc long, at long"
    )
    repeated_nodes = saved(
        paths.groupBy("node").count().where("count > 1").select("node"), "repeated-nodes"
    )
    met = saved(paths.join(repeated_nodes, "node"), "repeated-paths")

    distinct = saved(
        met.groupBy("node", "path").agg(
            F.count("*").alias("times"), F.min(F.struct("doc", "at")).alias("source")
        ),
        "distinct-paths",
    )
    branching = saved(
        distinct.groupBy("node").count().where("count > 1").select("node"), "branching-nodes"
    )
    wanted = (
        distinct.join(branching, "node")
        .select("source.doc", F.struct("node", "path", "source.at").alias("p"))
        .groupBy("doc")
        .agg(F.collect_list("p").alias("paths"))
    )
    # Equal rows share a key; one of them is enough to read a path's words from.
    edges = saved(
        keyed.select("doc", "text")
        .join(wanted, "doc")
        .select("text", "paths")
        .mapInArrow(_emit_edges(window), "node long, path long, step int, edge long")
        .distinct(),
        "edges",
    )
    shared = saved(
        edges.groupBy("node", "edge").count().where("count > 1").select("node", "edge"), "shared-edges"
    )
    every_edge = F.expr(f"shiftleft(1L, cast(source.at % {1 << _LENGTH_BITS} as int)) - 1")
    masks = saved(
        distinct.where("times > 1")
        .select("node", "path", every_edge.alias("mask"))
        .union(
            edges.join(shared, ["node", "edge"])
            .groupBy("node", "path")
            .agg(F.sum(F.expr("shiftleft(1L, step)")).alias("mask"))
        )
        .groupBy("node", "path")
        .agg(F.bit_or("mask").alias("mask")),
        "path-masks",
    )
    marks = (
        met.join(masks, ["node", "path"])
        .groupBy("doc")
        .agg(F.collect_set(F.struct("at", "mask")).alias("marks"))
    )
    return (
        keyed.join(marks, "doc", "left")
        .select("doc_id", "text", "marks")
        .mapInArrow(_cut(window), _result_schema(docs))
    )


def _result_schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
