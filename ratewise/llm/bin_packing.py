"""Pack texts into training sequences of several permitted lengths.

Texts are taken longest first, and each goes to the fullest open sequence with
room for it. If there is none, a new one is opened in the length that costs
least for the words it can be expected to hold: long sequences cost more for
each word, short ones add more overhead and waste more. In the end each
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.capacity_tree import CapacityTree
from ratewise.llm.words import Splitter

LENGTHS = (256, 512, 1024, 2048, 4096)
#: A sequence costs its length, an overhead, and attention that grows with the length squared.
OVERHEAD, ATTENTION = 64, 1 / 16_384
#: Texts are packed in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 64 << 20


def cost(length: int) -> float:
    return OVERHEAD + length + length * length * ATTENTION


def pack_variable(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """(length, pieces) of each sequence; a piece is (item, start, size). Items of size 0 are pieces too."""
    lengths = sorted(lengths)
    longest, done, rests = lengths[-1], [], []
    for item, size in enumerate(sizes):
        full = size - size % longest
        done += [(longest, [(item, start, longest)]) for start in range(0, full, longest)]
        if size > full or not size:
            rests.append((size - full, item, full))
    rests.sort(key=lambda r: (-r[0], r[1]))
    left = sum(size for size, _, _ in rests)
    tree, bins, used = CapacityTree(longest), [], []
    for size, item, start in rests:
        found = tree.take(size)
        if found is None and not size and bins:
            found = (0, len(bins) - 1)  # an empty text fits a full sequence
        if found is None:
            length = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / max(min(n, left), 1), n))
            found = (length, len(bins))
            bins.append([])
            used.append(0)
        room, number = found
        bins[number].append((item, start, size))
        used[number] += size
        left -= size
        tree.put(room - size, number)
    return done + [(next(n for n in lengths if n >= u), pieces) for u, pieces in zip(used, bins, strict=True)]


def _pack(lengths: Sequence[int]):
    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        texts, keys = table.column("text").combine_chunks(), table.column("doc_id").combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts, keys = texts.chunk(0), keys.chunk(0)
        sizes = np.concatenate([np.zeros(0, np.int64), *(w.counts() for w in Splitter().slices(texts))])
        sequences = pack_variable(sizes.tolist(), lengths)
        parts, cut = [], {}
        for _, pieces in sequences:
            own = []
            for item, start, size in pieces:
                text = texts[item].as_py() or ""
                if size < sizes[item]:  # a part of a long text: its words with the white space behind them
                    if item not in cut:
                        words = next(Splitter().slices(texts[item : item + 1], most=1 << 62))
                        cut[item] = words.data, np.concatenate([[0], words.starts[1:], [len(words.data)]])
                    data, borders = cut[item]
                    text = data[borders[start] : borders[start + size]].tobytes().decode()
                own.append(text)
            parts.append(own)
        flat = [piece for _, pieces in sequences for piece in pieces]
        ends = pa.array(np.cumsum([0, *(len(p) for _, p in sequences)]), pa.int32())
        listed = lambda values, kind: pa.ListArray.from_arrays(ends, pa.array(values, kind))
        return pa.record_batch(
            {
                "length": pa.array([n for n, _ in sequences], pa.int32()),
                "used": pa.array([sum(size for _, _, size in p) for _, p in sequences], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(ends, keys.take(pa.array([i for i, _, _ in flat], pa.int64()))),
                "starts": listed([start for _, start, _ in flat], pa.int64()),
                "sizes": listed([size for _, _, size in flat], pa.int32()),
                "texts": pa.array(parts, pa.list_(pa.string())),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= GROUP_BYTES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return run


def pack_texts(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """The texts of ``docs`` as sequences of at most the permitted ``lengths``, in words.

    One row per sequence: length (a permitted one), used (words in it) and, for
    each piece, doc_ids, starts (its first word in the text), sizes and texts.
    Texts longer than the longest length are cut between words into several
    pieces, which joined give the text again. Words are runs of characters
    other than ASCII white space.

    Null and empty texts are pieces of no words, so no row is lost; a null or
    repeated doc_id is packed like any other; other columns are ignored; an
    empty table gives no rows. Packing runs within each task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(tuple(lengths)),
        f"length int, used int, doc_ids array<{kind}>, starts array<long>, sizes array<int>, texts array<string>",
    )
