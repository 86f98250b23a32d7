"""Group near-duplicate texts by the weighted Jaccard similarity of their word shingles.

1. Shingles are weighted by how often the text has them and by how rare they
   are among the texts.
2. Improved consistent weighted sampling draws, for each text, samples that two
   texts share with a probability equal to their weighted Jaccard similarity.
3. Samples are banded; texts that agree in two bands are candidates.
4. Among the candidates that share two bands, the one with the most usual shingles
   is the leader and the others are compared with it in full. Similar ones form the first
   groups. In a family of near copies, that leader is the one with the fewest changes, so
   most texts that are similar to any other are similar to it.
5. Where candidates are left in different groups, every similar pair between the
   groups is looked up: with each text's shingles in one order, rare ones first,
   two similar texts share one of their leading shingles. Pairs that share one
   early enough are compared in full.
6. Connected components of the similar pairs are the groups.

Copies are one text from the second step on, so a group of thousands of copies
costs no more than one text. No group is ever gathered in one task, and no
pairs within a first group are listed but those with a leader.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.scratch import saved
from ratewise.llm.words import Sequences, Splitter, Words, mix, starts_inside

SHINGLE = 5
BANDS, ROWS = 12, 3
#: Shingles are counted in this many cells. Rarer ones than one text in a few hundred all weigh the same.
CELLS, PARTS = 1 << 18, 64
#: At most so many of the shingles that most texts share are ordered by their number of texts; the others come before them.
COMMON_SHINGLES = 1 << 20
#: Up to so many rows of two numbers, the list of texts to compare is broadcast; beyond, the texts are shuffled.
BROADCAST_ROWS = 1 << 21
#: How much more the rarest shingle weighs than one that every text has.
RARITY_WEIGHT = 0.1


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, times) sorted by row and shingle; a text of one to four words is one shingle."""
    counts = words.counts()
    full = starts_inside(words.first, SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    start = np.append(full, words.first[short])
    end = np.append(full + SHINGLE, words.first[short + 1])
    row = np.searchsorted(words.first, start, "right") - 1
    value = Sequences(words.hashes, 1).of(start, end) >> np.uint64(32)
    both = np.sort((row.astype(np.uint64) << np.uint64(32)) | value)
    begins = np.flatnonzero(np.append(len(both) > 0, both[1:] != both[:-1]))
    both, times = both[begins], np.diff(np.append(begins, len(both)))
    return (both >> np.uint64(32)).astype(np.int64), both & np.uint64(0xFFFFFFFF), times


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the batch each cell's shingles occur."""
    split = Splitter(fold=True)
    for batch in batches:
        cells = np.zeros(CELLS, np.int64)
        for words in split.slices(batch.column(0)):
            cells += np.bincount((_shingles(words)[1] % CELLS).astype(np.int64), minlength=CELLS)
        rows = np.split(cells, PARTS)
        yield pa.record_batch(
            {"part": pa.array(range(PARTS), pa.int32()), "cells": pa.array([r.tobytes() for r in rows], pa.binary())}
        )


def _add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS // PARTS, np.int64)
    for batch in tables:
        for row in batch.column("cells"):
            total += np.frombuffer(row.as_py(), np.int64)
    yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([total.tobytes()], pa.binary())})


def _rarity(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each cell's shingles, from 1 for those in every text to 1 + RARITY_WEIGHT, and log texts for each cell."""
    n = max(texts.count(), 1)
    parts = texts.mapInArrow(_count, "part int, cells binary").groupBy("part").applyInArrow(_add, "part int, cells binary")
    cells = np.zeros((PARTS, CELLS // PARTS))
    for row in parts.toArrow().to_pylist():
        cells[row["part"]] = np.frombuffer(row["cells"], np.int64)
    share = np.clip(cells.ravel() / n, 1 / 256, 1)
    return 1 - RARITY_WEIGHT * np.log(share) / np.log(256), np.log1p(cells.ravel()).astype(np.float32)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2, at 65,536 even steps."""
    x = np.linspace(0, 40, 1 << 20)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def _samples(row: np.ndarray, shingle: np.ndarray, log_weight: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """One column for each sample, one row for each text that has shingles."""
    log_gamma, sixteen = np.log(gamma), np.uint64(0xFFFF)
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    out = np.empty((len(begins), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        z = (shingle + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(32)
        r, log_c = gamma[z & sixteen], log_gamma[(z >> np.uint64(16)) & sixteen]
        beta = ((z >> np.uint64(32)) & sixteen).astype(np.float32) / np.float32(65536)
        t = np.floor(log_weight / r + beta)
        rank = (log_c - r * (t - beta) - r).astype(np.float32).view(np.int32)
        rank = np.where(rank < 0, ~rank, rank ^ np.int32(-(2**31))).view(np.uint32).astype(np.uint64)
        own = (z ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) >> np.uint64(32)
        out[:, k] = np.minimum.reduceat((rank << np.uint64(32)) | own, begins)
    return out


def _sign(rarity, usual):
    """Each text's bands, a hash of its words that copies share, and how usual its shingles are; texts without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, gamma, log_rarity = Splitter(fold=True), _gamma_quantiles(), np.log(rarity.value).astype(np.float32)
        for batch in batches:
            key = batch.column("doc").to_numpy()
            for words in split.slices(batch.column("text")):
                row, shingle, times = _shingles(words)
                if not len(row):
                    continue
                weight = np.log(times).astype(np.float32) + log_rarity[(shingle % CELLS).astype(np.int64)]
                samples = _samples(row, shingle, weight, gamma).reshape(-1, BANDS, ROWS)
                bands = np.zeros(samples.shape[:2], np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + samples[:, :, r])
                own, begins = np.unique(row, return_index=True)
                often = np.add.reduceat(usual.value[(shingle % CELLS).astype(np.int64)], begins) / np.diff(np.append(begins, len(row)))
                content = Sequences(words.hashes, 2).of(words.first[own], words.first[own + 1])
                yield pa.record_batch(
                    {
                        "doc": key[words.lo + own],
                        "content": content.view(np.int64),
                        "usual": often.astype(np.float32),
                        "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(
                            pa.list_(pa.int64())
                        ),
                    }
                )

    return run


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, sorted, with repeats."""
    split = Splitter(fold=True)
    for batch in batches:
        for words in split.slices(batch.column("text")):
            row, shingle, times = _shingles(words)
            row, shingle = np.repeat(row, times), np.repeat(shingle, times).astype(np.uint32)
            cuts = np.searchsorted(row, np.arange(words.hi - words.lo + 1)) * 4
            yield pa.record_batch(
                {
                    "content": batch.column("content")[words.lo : words.hi],
                    "shingles": pa.Array.from_buffers(
                        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(shingle)]
                    ),
                }
            )


def similarity(a: np.ndarray, b: np.ndarray, rarity: np.ndarray) -> float:
    """The weighted Jaccard similarity of two sorted shingle lists with repeats."""
    both = np.sort(np.concatenate([a.astype(np.int64) * 2, b.astype(np.int64) * 2 + 1]))
    begins = np.flatnonzero(np.append(True, (both[1:] >> 1) != (both[:-1] >> 1)))
    from_b = np.add.reduceat(both & 1, begins)
    from_a = np.diff(np.append(begins, len(both))) - from_b
    weight = rarity[(both[begins] >> 1) % CELLS]
    return float((np.minimum(from_a, from_b) * weight).sum() / (np.maximum(from_a, from_b) * weight).sum())


def _compare(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = rarity.value
        for batch in batches:
            pairs = zip(batch.column("own"), batch.column("other"), strict=True)
            values = [
                similarity(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32), weights)
                for x, y in pairs
            ]
            yield pa.record_batch(
                {"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(values, pa.float64())}
            )

    return run


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the batch have each shingle."""
    for batch in batches:
        own = [np.unique(np.frombuffer(x.as_py(), np.uint32)) for x in batch.column("shingles")]
        if own:
            shingle, texts = np.unique(np.concatenate(own), return_counts=True)
            yield pa.record_batch({"shingle": shingle.astype(np.int64), "texts": texts.astype(np.int64)})


def _common_shingles(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts have, sorted, and their numbers of texts."""
    counts = saved(
        vectors.select("shingles")
        .mapInArrow(_count_texts, "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1"),
        "shingle-counts",
    )
    step = F.floor(F.log2("texts") * 8)
    room, least = COMMON_SHINGLES, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r.step):
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    table = counts.where(step >= F.lit(least)).toArrow()
    shingle, texts = table.column("shingle").to_numpy(), table.column("texts").to_numpy()
    by = np.argsort(shingle)
    return shingle[by], texts[by]


def leading(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], rarity: np.ndarray, threshold: float):
    """A text's first shingles, the weight from each of them on, and the text's weight.

    All texts order their shingles alike. Behind the leading ones lies less than
    ``threshold`` of the weight, too little for a similar text to share only that.
    """
    shingle, times = np.unique(shingles.astype(np.int64), return_counts=True)
    texts = np.zeros(len(shingle), np.int64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], shingle), len(common[0]) - 1)
        texts = np.where(common[0][at] == shingle, common[1][at], 0)
    by = np.lexsort((shingle, texts))
    rest = np.cumsum((times * rarity[shingle % CELLS])[by][::-1])[::-1]
    n = np.count_nonzero(rest >= threshold * rest[0] * (1 - 1e-9))
    return shingle[by][:n], rest[:n], rest[0]


def _index(rarity, common, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = [leading(np.frombuffer(x.as_py(), np.uint32), common.value, rarity.value, threshold) for x in batch.column("shingles")]
            row = np.repeat(np.arange(len(own)), [len(x[0]) for x in own])
            yield pa.record_batch(
                {
                    "content": batch.column("content").take(pa.array(row)),
                    "component": batch.column("component").take(pa.array(row)),
                    "shingle": np.concatenate([x[0] for x in own]),
                    "rest": np.concatenate([x[1] for x in own]),
                    "weight": np.array([x[2] for x in own])[row],
                }
            )

    return run


def _pairs_between(texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts in different components, among them all similar ones."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    index = saved(
        texts.mapInArrow(_index(rarity, common, threshold), "content long, component long, shingle long, rest double, weight double"),
        "leading-shingles",
    )
    # Of two components, one is not the shingle's largest: a large component is never paired with itself.
    largest = (
        index.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
        .where("n > 1")
        .select("shingle", F.col("largest.component").alias("largest"))
    )
    shared = saved(index.join(largest, "shingle"), "shared-shingles")
    one = shared.where("component <> largest").drop("largest").alias("one")
    # The first shingle that two texts share has all they share from there on.
    enough = F.least("one.rest", "other.rest") * (1 + threshold) >= (F.col("one.weight") + F.col("other.weight")) * (
        threshold * (1 - 1e-9)
    )
    return (
        one.join(shared.alias("other"), F.col("one.shingle") == F.col("other.shingle"))
        .where("one.component <> other.component and (other.component = other.largest or one.content < other.content)")
        .where(enough)
        .select(F.least("one.content", "other.content").alias("a"), F.greatest("one.content", "other.content").alias("b"))
        .distinct()
    )


def _similar_pairs(members: DataFrame, vectors: DataFrame, rarity, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar contents that link all similar candidates; ``members`` has each content's sets by key."""

    def similar(pairs: DataFrame) -> DataFrame:
        compared = (
            pairs.join(vectors.select(F.col("content").alias("a"), F.col("shingles").alias("own")), "a")
            .join(vectors.select(F.col("content").alias("b"), F.col("shingles").alias("other")), "b")
            .mapInArrow(_compare(rarity), "a long, b long, similarity double")
        )
        return saved(compared.where(F.col("similarity") >= threshold).select("a", "b"), "similar-pairs")

    leaders = members.groupBy("key").agg(F.max(F.struct("usual", "content"))["content"].alias("a"))
    led = similar(members.join(leaders, "key").where("content <> a").select("a", F.col("content").alias("b")).distinct())
    groups = connected_components(led).withColumnRenamed("id", "content")
    placed = saved(
        members.join(groups, "content", "left").select("key", "content", F.coalesce("component", "content").alias("component")),
        "placed-members",
    )
    # Two candidates have been compared already; among more, those in different groups may still be similar.
    mixed = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low < high and n > 2")
    )
    apart = saved(placed.join(mixed, "key").select("content", "component").distinct(), "texts-apart")
    if apart.isEmpty():
        return led
    return led.union(similar(_pairs_between(saved(vectors.join(apart, "content"), "vectors-apart"), rarity, threshold)))


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, doc (a hash of id and text), class_id and kept.

    Texts are compared by their shingles of five words, A-Z read as a-z;
    class_id is the smallest doc_id of a text's group, and ``kept`` marks one
    row of each group, the first by doc_id. Texts of one to four words match
    only the same words. Null and empty texts are alike to nothing: each is kept
    with its own id as its class. Of rows that repeat whole, one is kept. Rows
    without an id sort first, so a group with one has a null class_id. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    rarity, usual = map(spark.sparkContext.broadcast, _rarity(docs.select("text")))
    signed = saved(
        keyed.select("doc", "text").mapInArrow(_sign(rarity, usual), "doc long, content long, usual float, bands array<long>"), "signatures"
    )
    distinct = saved(
        signed.groupBy("content").agg(F.min("doc").alias("doc"), F.first("usual").alias("usual"), F.first("bands").alias("bands")),
        "distinct-contents",
    )

    banded = distinct.select("content", "usual", "bands", F.posexplode("bands").alias("band", "value"))
    shared = saved(banded.groupBy("band", "value").count().where("count > 1").select("band", "value"), "shared-bands")
    pairs = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(BANDS), 2)))
    members = saved(
        banded.join(shared, ["band", "value"])
        .groupBy("content")
        .agg(F.collect_set("band").alias("met"), F.first("usual").alias("usual"), F.first("bands").alias("bands"))
        .where(F.size("met") > 1)
        .select("content", "usual", "met", "bands", F.explode(pairs).alias("p"))
        .where(F.array_contains("met", F.col("p.i")) & F.array_contains("met", F.col("p.j")))
        .select(
            "content",
            "usual",
            F.xxhash64("p", F.col("bands")[F.col("p.i")], F.col("bands")[F.col("p.j")]).alias("key"),
        ),
        "members",
    )
    candidates = members.groupBy("key").count().where("count > 1").select("key")
    members = saved(members.join(saved(candidates, "shared-keys"), "key"), "candidates")
    wanted = saved(distinct.join(members.select("content").distinct(), "content").select("doc", "content"), "compared-texts")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    vectors = saved(
        keyed.select("doc", "text")
        .join(wanted, "doc")
        .select("content", "text")
        .mapInArrow(_vectors, "content long, shingles binary")
        .dropDuplicates(["content"]),
        "shingle-vectors",
    )
    groups = saved(
        connected_components(_similar_pairs(members, vectors, rarity, threshold)).withColumnRenamed("id", "content"),
        "groups",
    )

    grouped = (
        keyed.select("doc_id", "doc")
        .join(signed.select("doc", "content").distinct(), "doc", "left")
        .join(groups, "content", "left")
        .select("doc_id", "doc", F.coalesce("component", "content").alias("component"), F.monotonically_increasing_id().alias("row"))
    )
    grouped = saved(grouped, "grouped-texts")
    first = saved(
        grouped.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first")),
        "first-of-groups",
    )
    own = F.col("component").isNull()
    return grouped.join(first, "component", "left").select(
        "doc_id",
        "doc",
        F.when(own, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (own | (F.col("row") == F.col("first.row"))).alias("kept"),
    )
