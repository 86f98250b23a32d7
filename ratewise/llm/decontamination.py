"""Find passages of benchmark items in a collection of texts.

An exact set-containment join with prefix filtering. The words of each item
window are ordered by rarity in the texts. A text can only hold a window if it
holds the window's rarest word, so that one word is the prefix that is looked
up. A hit fixes where the window would start; starts that would not leave room
for the whole window in the text are dropped, and the rest are compared word
for word by 128 hash bits.

The items are worked through in blocks of bounded size, each broadcast in its
turn and held against all texts; most benchmarks are one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.llm.words import NOT_ALPHANUMERIC, Sequences, Splitter, starts_inside

BLOCK_BYTES = 8 << 20


class Index(NamedTuple):
    """Windows by their rarest word. shapes: (offset of that word, window length) by word."""

    rare: np.ndarray
    shapes_from: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    window: np.ndarray
    check: np.ndarray
    items_from: np.ndarray
    item: np.ndarray
    ids: list[str | None]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows begin in sorted columns."""
    change = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    return np.flatnonzero(np.append(len(columns[0]) > 0, change))


def _splitter() -> Splitter:
    return Splitter(NOT_ALPHANUMERIC, fold=True)


def _build(ids: list[str | None], texts: pa.Array, size: int, known: np.ndarray, times: np.ndarray) -> Index:
    """The index of one block; ``times`` says how often each of the ``known`` words occurs in the texts."""
    found = []
    for words in _splitter().slices(texts):
        counts = words.counts()
        full = starts_inside(words.first, size)
        short = np.flatnonzero((counts > 0) & (counts < size))
        start = np.append(full, words.first[short])
        length = np.append(np.full(len(full), size), counts[short])
        order = np.argsort(np.lexsort((known, times)))[np.searchsorted(known, words.hashes)]
        steps = np.arange(size)
        at = np.minimum(start[:, None] + steps, len(words.hashes) - 1)
        rank = np.where(steps < length[:, None], order[at], len(known)) if len(start) else at
        offset = rank.argmin(1) if len(start) else start
        found.append(
            (
                words.hashes[start + offset],
                offset,
                length,
                Sequences(words.hashes, 1).of(start, start + length),
                Sequences(words.hashes, 2).of(start, start + length),
                words.lo + np.searchsorted(words.first, start, "right") - 1,
            )
        )
    rare, offset, length, window, check, item = map(np.concatenate, zip(*found, strict=True))
    by = np.lexsort((length, offset, rare))
    shape = by[_runs(rare[by], offset[by], length[by])]
    words_from = _runs(rare[shape])
    by = np.lexsort((item, check, window))
    by = by[_runs(window[by], check[by], item[by])]
    windows_from = _runs(window[by], check[by])
    return Index(
        rare[shape][words_from],
        np.append(words_from, len(shape)),
        offset[shape],
        length[shape],
        window[by][windows_from],
        check[by][windows_from],
        np.append(windows_from, len(by)),
        item[by],
        ids,
    )


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which range, member) for every member of the ranges begin..end-1."""
    size = end - begin
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)


def _occurrences(index: Index, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, which window) of every indexed window in a slice of texts."""
    slot = np.minimum(np.searchsorted(index.rare, words.hashes), len(index.rare) - 1)
    at = np.flatnonzero(index.rare[slot] == words.hashes)
    which, shape = _spread(index.shapes_from[slot[at]], index.shapes_from[slot[at] + 1])
    at = at[which]
    start, length = at - index.offset[shape], index.length[shape]
    row = np.searchsorted(words.first, at, "right") - 1
    room = (start >= words.first[row]) & (start + length <= words.first[row + 1])
    start, length = start[room], length[room]
    window = Sequences(words.hashes, 1).of(start, start + length)
    slot = np.minimum(np.searchsorted(index.window, window), len(index.window) - 1)
    same = np.flatnonzero(index.window[slot] == window)
    if len(same):
        same = same[index.check[slot[same]] == Sequences(words.hashes, 2).of(start[same], (start + length)[same])]
    return start[same], length[same], slot[same]


def _count_known(known):
    """How often the words of a block occur in the texts, summed within each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, split = known.value, _splitter()
        for batch in batches:
            times = np.zeros(len(words_known), np.int64)
            for words in split.slices(batch.column(0)):
                slot = np.minimum(np.searchsorted(words_known, words.hashes), len(words_known) - 1)
                times += np.bincount(slot[words_known[slot] == words.hashes], minlength=len(times))
            met = np.flatnonzero(times)
            yield pa.record_batch({"word": words_known[met].view(np.int64), "times": times[met]})

    return run


def _probe(broadcast, columns: list[str]):
    """Add this block's hits to what earlier blocks have found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, split = broadcast.value, _splitter()
        for batch in batches:
            before = batch.column("hits")
            n_words = np.zeros(len(batch), np.int64)
            hits: list[list[int]] = [x or [] for x in before.to_pylist()]
            items: list[list[str]] = [x or [] for x in batch.column("items").to_pylist()]
            for words in split.slices(batch.column("text")):
                n_words[words.lo : words.hi] = words.counts()
                if not len(index.rare) or not len(words.hashes):
                    continue
                start, length, window = _occurrences(index, words)
                if not len(start):
                    continue
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                row = np.searchsorted(words.first, hit, "right") - 1
                for r in np.unique(row):
                    new = (hit[row == r] - words.first[r]).tolist()
                    old = hits[words.lo + r]
                    hits[words.lo + r] = sorted({*old, *new}) if old else new
                which, member = _spread(index.items_from[window], index.items_from[window + 1])
                row = np.searchsorted(words.first, start, "right")[which] - 1
                pairs = np.unique(np.stack([row, index.item[member]], 1), axis=0)
                for r, i in pairs.tolist():
                    if index.ids[i] is not None:
                        items[words.lo + r].append(index.ids[i])
            made = {
                "doc_id": batch.column("doc_id"),
                "text": batch.column("text"),
                "n_words": pa.array(n_words),
                "hits": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.record_batch({name: made[name] for name in columns})

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, hits and items.

    Words are runs of digits, letters and non-ASCII characters, A-Z read as
    a-z. A window is ``window`` consecutive words of an item; an item with
    fewer words, but not none, is one window. ``hits`` are the positions of the
    words inside any occurrence of a window, ascending; ``items`` the sorted
    ids, as text, of the items that own those windows.

    Other columns are ignored. Null and empty texts have no words on either
    side. Items that share an id count once; the windows of an item without an
    id make hits but are not listed. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    out = docs.select(
        "doc_id",
        "text",
        F.lit(None).cast("array<int>").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        texts = part.column("text").combine_chunks()
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in _splitter().slices(texts))]))
        times = np.zeros(len(known), np.int64)
        if len(known):
            counted = docs.select("text").mapInArrow(
                _count_known(spark.sparkContext.broadcast(known)), "word long, times long"
            )
            counted = counted.groupBy("word").agg(F.sum("times").alias("times")).toArrow()
            word = counted.column("word").to_numpy().view(np.uint64)
            times[np.searchsorted(known, word)] = counted.column("times").to_numpy()
            index = _build(part.column("id").to_pylist(), texts, window, known, times)
        else:
            none = np.zeros(0, np.int64)
            index = Index(none, none, none, none, none, none, none, none, [])
        last = block == blocks - 1
        columns = ["doc_id", *([] if last else ["text"]), "n_words", "hits", "items"]
        probe = _probe(spark.sparkContext.broadcast(index), columns)
        kept = "" if last else "text string, "
        out = out.select("doc_id", "text", "hits", "items").mapInArrow(
            probe, f"doc_id {doc_type}, {kept}n_words long, hits array<int>, items array<string>"
        )
        if not last:
            out = saved(out, "benchmark-hits")
    return out.withColumn("items", F.array_sort(F.array_distinct("items")))
