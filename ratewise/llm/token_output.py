"""Turn texts into packed matrices of token ids.

Every row of the result is one row of the matrix: ``capacity`` ids, filled by
best-fit decreasing. Texts are taken longest first, and each goes to the fullest
row that has room for it; a segment tree over the free room finds that row.
Texts longer than a row are cut into full rows and a rest, without loss.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ratewise.llm.capacity_tree import CapacityTree

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are packed in groups of about this many tokens, which bounds a task's memory.
GROUP_TOKENS = 8_000_000
#: Longer texts are encoded in parts of whole lines or words.
PART_CHARS = 100_000

SCHEMA = (
    "doc_ids array<{id}>, offsets array<long>, segment_ends array<int>, n_tokens int, ids binary, positions binary"
)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _parts(text: str) -> Iterator[str]:
    """Cuts before a space or line break between two other characters, where tokens never span."""
    at = 0
    while len(text) - at > PART_CHARS:
        cut = at + PART_CHARS
        while cut < len(text) - 1 and not (text[cut] in " \n" and text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut += 1
        if cut >= len(text) - 1:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def pack_decreasing(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (item, start, size) pieces: best-fit decreasing after full rows are cut off."""
    rows, rests = [], []
    for item, size in enumerate(sizes):
        full = size - size % capacity
        rows += [[(item, start, capacity)] for start in range(0, full, capacity)]
        if size > full:
            rests.append((size - full, item, full))
    tree = CapacityTree(capacity)
    for size, item, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        room, row = tree.take(size) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append((item, start, size))
        tree.put(room - size, row)
    return rows


def _matrix(keys: pa.Array, tokens: list[array], capacity: int, padding: int) -> pa.RecordBatch:
    rows = pack_decreasing([len(t) for t in tokens], capacity)
    ids = np.full((len(rows), capacity), padding, np.uint16)
    positions = np.zeros((len(rows), capacity), np.uint16)
    steps, ends = np.arange(capacity, dtype=np.uint16), []
    for r, row in enumerate(rows):
        at, own = 0, []
        for item, start, size in row:
            ids[r, at : at + size] = tokens[item][start : start + size]
            positions[r, at : at + size] = steps[:size]
            at += size
            own.append(at)
        ends.append(own)
    items = [[item for item, _, _ in row] for row in rows]
    borders = np.cumsum([0, *map(len, items)]).astype(np.int32)
    flat = keys.take(pa.array([i for row in items for i in row], pa.int64()))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(pa.array(borders), flat),
            "offsets": pa.array([[start for _, start, _ in row] for row in rows], pa.list_(pa.int64())),
            "segment_ends": pa.array(ends, pa.list_(pa.int32())),
            "n_tokens": pa.array([row[-1] for row in ends], pa.int32()),
            "ids": pa.array([r.tobytes() for r in ids], pa.binary()),
            "positions": pa.array([r.tobytes() for r in positions], pa.binary()),
        }
    )


def pack_token_ids(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048) -> DataFrame:
    """The texts of ``docs`` as rows of ``capacity`` token ids, packed within each task.

    Every text ends in an end-of-text id, one above the ranks, which also pads
    the rows. Columns: doc_ids, offsets (the token of the text that a segment
    begins with), segment_ends (cumulative lengths), n_tokens (without padding)
    and two binary rows of little-endian 16-bit numbers, ids and positions;
    positions begin at 0 with every segment.

    Null and empty texts are one end-of-text id. A null or repeated doc_id is
    packed like any other; other columns are ignored; an empty table gives no
    rows. The vocabulary must leave room for 16-bit ids.
    """
    end = max(ranks.values()) + 1
    if end >= 1 << 16 or not 0 < capacity < 1 << 16:
        raise ValueError("ids and positions must fit 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        keys, tokens, held = [], [], 0
        for batch in batches:
            begin = 0
            for i, text in enumerate(batch.column("text")):
                own = array("H")
                for part in _parts(text.as_py() or ""):
                    own.extend(encoding.encode_ordinary(part))
                own.append(end)
                tokens.append(own)
                held += len(own)
                if held >= GROUP_TOKENS:
                    keys.append(batch.column("doc_id")[begin : i + 1])
                    yield _matrix(pa.concat_arrays(keys), tokens, capacity, end)
                    keys, tokens, held, begin = [], [], 0, i + 1
            keys.append(batch.column("doc_id")[begin:])
        if tokens:
            yield _matrix(pa.concat_arrays(keys), tokens, capacity, end)

    schema = SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(run, schema)
