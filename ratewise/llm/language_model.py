"""Score texts with a smoothed bigram model held in a log-frequency Bloom filter.

Word and bigram counts are rounded down to powers of two, and an n-gram of level
q is put into the filter as (n-gram, 1) to (n-gram, q). A reader finds the
level by probing upwards until a probe fails, so the filter stores no n-grams. It holds all that
were seen at least twice, whatever the collection's size. The more words there are, the more bits decide whether an
n-gram is there at all, so that of all words that could follow another, less than one is let through by chance.

The chance of a word b after a word a is

    (count of a b + SMOOTHING x share of b) / (count of a + SMOOTHING + 1)

Numerators need the n-grams that end in b only, which lie in one part of the filter; the
denominators of a text need the exact counts of its words, as its word score does. So a text's score is a
sum over parts of the filter, and a filter too large to be broadcast is broadcast in parts, one after another.

Exact counts of the most frequent words, at most 2^20, are broadcast. Those of all other
words stay distributed and reach the texts by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.llm.words import Splitter, Words, mix

FREQUENT_WORDS = 1 << 20
#: Probes that tell a level above the first. For the first there are more, growing with the number of words.
LEVEL_PROBES = 6
#: Bits for each entry and probe, at which half of a filter's bits are set.
BITS_PER_PROBE = 1.45
#: Of the counts this share is kept, to make up for levels that are found too high by chance.
CERTAIN = 1 - 2.0**-5
BUCKET_TOKENS = 1 << 20
#: Bytes of the filter that are broadcast at once.
BROADCAST_BYTES = 128 << 20
#: N-grams seen less often are left to the word model.
LEAST_COUNT = 2
#: Weight of the word model against the bigram counts, in tokens.
SMOOTHING = 50.0

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xDA942042E4DD58B5)
#: First bits of an n-gram's key, which come from its last word and alone decide its range.
_OWN = 20
_OWN_BITS = np.uint64((1 << 64) - (1 << 64 - _OWN))


class Filter(NamedTuple):
    """The bit arrays of the hash ranges from ``lowest`` on, laid end to end.

    Range lowest + i has two: one for level 1, asked with ``probes`` probes, and one for all others. They
    start at start[2i] and start[2i + 1].
    """

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lowest: int
    ranges: int
    probes: int

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Whether each n-gram belongs to one of these ranges."""
        at = _bucket(ngrams, self.ranges) - self.lowest
        return (at >= 0) & (at < len(self.size) // 2)

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """The lower end of each n-gram's level; 0 for those the filter lacks."""
        level = np.zeros(len(ngrams), np.int64)
        active = np.arange(len(ngrams)) if len(self.size) else np.zeros(0, np.int64)
        array = 2 * (_bucket(ngrams, self.ranges) - self.lowest)
        step = 1
        while len(active):
            which = array[active] + (step > 1)
            for probe in range(self.probes if step == 1 else LEVEL_PROBES):
                at = self.start[which] + _position(ngrams[active], step, probe, self.size[which])
                hit = self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
                active, which = active[hit], which[hit]
            level[active] = step
            step += 1
        return np.where(level > 0, LEAST_COUNT * 2.0 ** (level - 1) * CERTAIN, 0.0)


def _bucket(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ((ngrams >> np.uint64(64 - _OWN)) * np.uint64(n) >> np.uint64(_OWN)).astype(np.int64)


def _position(ngrams: np.ndarray, level: int, probe: int, size: np.ndarray) -> np.ndarray:
    seed = np.uint64((level * 64 + probe) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(ngrams + seed) % size.astype(np.uint64)).astype(np.int64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each row's words and then an end token, and where the rows begin."""
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _ngram(own: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The key of n-grams: its first bits come from the last word, so that those which end alike share a range."""
    return (own & _OWN_BITS) | (whole >> np.uint64(_OWN))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each token with the one before it; texts begin after an end token."""
    before = np.append(_END, tokens[:-1])
    before[first[:-1]] = _END
    return _ngram(tokens, mix(before * _PAIR + tokens))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = Splitter(fold=True)
    for batch in batches:
        tokens = [_tokens(w)[0] for w in split.slices(batch.column(0))]
        if tokens:
            word, times = np.unique(np.concatenate(tokens), return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "times": times})


def _count_ngrams(buckets: int):
    """One row for each batch and hash range: the range's n-grams and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(fold=True)
        for batch in batches:
            parts = []
            for words in split.slices(batch.column(0)):
                tokens, first = _tokens(words)
                parts += [_ngram(tokens, mix(tokens)), _pairs(tokens, first)]
            if not parts:
                continue
            ngram, times = np.unique(np.concatenate(parts), return_counts=True)
            held, begins = np.unique(_bucket(ngram, buckets), return_index=True)
            begins = np.append(begins, len(ngram))
            times = times.astype(np.int32)
            yield pa.record_batch(
                {
                    "bucket": pa.array(held, pa.int32()),
                    "ngrams": pa.array([ngram[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                    "times": pa.array([times[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                }
            )

    return run


def _bit_array(entries: list[tuple[int, np.ndarray]], probes: int) -> bytes:
    """A filter of (level, n-grams), each set with ``probes`` bits."""
    n = sum(len(members) for _, members in entries)
    size = np.int64(max(64, math.ceil(n * probes * BITS_PER_PROBE / 8) * 8))
    bits = np.zeros(size, bool)
    for level, members in entries:
        for probe in range(probes):
            bits[_position(members, level, probe, size)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _fill(probes: int):
    """The part of the filter that holds one hash range."""

    def run(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
        ngram, times = join("ngrams", np.uint64), join("times", np.int32)
        by = np.argsort(ngram)
        ngram = ngram[by]
        begins = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1]))
        total = np.add.reduceat(times[by].astype(np.int64), begins)
        kept = total >= LEAST_COUNT
        ngram, level = ngram[begins][kept], 1 + np.log2(total[kept] / LEAST_COUNT).astype(np.int64)
        higher = [(step, ngram[level >= step]) for step in range(2, int(level.max(initial=0)) + 1)]
        arrays = [[_bit_array([(1, ngram)], probes)], [_bit_array(higher, LEVEL_PROBES)]]
        return pa.table({"bucket": table.column("bucket")[:1], **{n: pa.array(a, pa.binary()) for n, a in zip(("first", "higher"), arrays)}})

    return run


def _numerators(ngrams: Filter, total: int, distinct: int, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 (count of a b + SMOOTHING x share of b) for the tokens b whose range the filter holds, 0 for others."""
    word, slot = np.unique(tokens, return_inverse=True)
    keys = _ngram(word, mix(word))
    here = ngrams.holds(keys)
    own = np.zeros(len(word))
    own[here] = ngrams.counts(keys[here])
    at = np.flatnonzero(here[slot])
    out, own = np.zeros(len(tokens)), own[slot[at]]
    pair = np.minimum(ngrams.counts(_pairs(tokens, first)[at]), own)
    out[at] = np.log10(pair + SMOOTHING * (own + 0.5) / (total + 0.5 * (distinct + 1)))
    return out


def _score(model):
    """Scores from the broadcast tables, and the words whose exact counts they lack."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times, ngrams, total, distinct = model.value
        split = Splitter(fold=True)
        for batch in batches:
            for words in split.slices(batch.column("text")):
                tokens, first = _tokens(words)
                exact = np.full(len(tokens), -1.0)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
                    exact = np.where(frequent[at] == tokens, times[at], -1.0)
                known = exact >= 0
                count = np.where(known, exact, 0.0)
                base = np.where(known, np.log10(count + 0.5), 0.0)
                below = np.where(known, np.log10(count + SMOOTHING + 1), 0.0)
                above = _numerators(ngrams, total, distinct, tokens, first)

                row = np.repeat(np.arange(words.hi - words.lo), np.diff(first))
                rest = np.flatnonzero(~known)
                ends = np.searchsorted(rest, first)
                rows = slice(words.lo, words.hi)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[rows],
                        "held_out": batch.column("held_out")[rows],
                        "doc": batch.column("doc")[rows],
                        "n_tokens": np.diff(first),
                        "n_known": np.bincount(row, known & (exact > 0), words.hi - words.lo).astype(np.int64),
                        "base": np.add.reduceat(base, first[:-1]),
                        "score": np.add.reduceat(above - below, first[:-1]),
                        "rest": pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(tokens[rest].view(np.int64))
                        ),
                    }
                )

    return run


def _score_more(model):
    """What another part of the filter adds to each text's score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, total, distinct = model.value
        split = Splitter(fold=True)
        for batch in batches:
            for words in split.slices(batch.column("text")):
                tokens, first = _tokens(words)
                above = _numerators(ngrams, total, distinct, tokens, first)
                yield pa.record_batch({"doc": batch.column("doc")[words.lo : words.hi], "more": np.add.reduceat(above, first[:-1])})

    return run


def _filter(table: pa.Table, low: int, high: int, ranges: int, probes: int) -> Filter:
    """The ranges from ``low`` to before ``high`` from their rows; the driver holds their bits no more than twice."""
    empty = pa.py_buffer(bytes(8))
    own = {
        bucket.as_py(): (first.as_buffer(), higher.as_buffer())
        for bucket, first, higher in zip(table["bucket"], table["first"], table["higher"])
    }
    arrays = [a for bucket in range(low, high) for a in own.get(bucket, (empty, empty))]
    size = np.array([8 * len(a) for a in arrays], np.int64)
    return Filter(np.frombuffer(b"".join(arrays), np.uint8), np.cumsum(size) - size, size, low, ranges, probes)


def _filters(parts: DataFrame, ranges: int, probes: int) -> Iterator[Filter]:
    """The filter in runs of ranges of at most BROADCAST_BYTES (or one range), each read when it is asked for."""
    sizes = dict(parts.select("bucket", F.octet_length("first") + F.octet_length("higher")).collect())
    lowest, held = 0, 0
    borders = []
    for bucket in range(ranges):
        size = sizes.get(bucket, 16)
        if held and held + size > BROADCAST_BYTES:
            borders.append((lowest, bucket))
            lowest, held = bucket, 0
        held += size
    for low, high in [*borders, (lowest, ranges)]:
        yield _filter(parts.where(F.col("bucket").between(low, high - 1)).toArrow(), low, high, ranges, probes)


def _frequent(counts: DataFrame) -> tuple[DataFrame, float]:
    """The words above the lowest count that at most FREQUENT_WORDS words reach, and that count."""
    step = F.floor(F.log2("times") * 8)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("times").alias("least")).collect()
    room, least = FREQUENT_WORDS, math.inf
    for row in sorted(sizes, key=lambda r: -r.step):
        room -= row.n
        if room < 0:
            break
        least = row.least
    return counts.where(F.col("times") >= F.lit(least)), least


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs``: its log10 probability under a model of the other texts.

    The model learns from the rows where ``held_out`` is false or null and
    scores all. Tokens are runs of characters other than ASCII white space,
    with A-Z read as a-z, and one end token for each text.

    Columns: doc_id, held_out, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (add-half word model with exact counts) and score
    (bigrams backed by the word model). Other columns of ``docs`` are ignored.
    Null and empty texts are one end token; equal rows are scored alike and
    each counts in training; without training texts all words are unknown.
    """
    spark = docs.sparkSession
    flagged = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.xxhash64("doc_id", "text").alias("doc")
    )
    training = flagged.where(~F.col("held_out")).select("text")
    counts = saved(
        training.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")),
        "word-counts",
    )
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    buckets = -(-total // BUCKET_TOKENS) or 1
    # Of all words that could follow another, half a one is let through by chance.
    probes = distinct.bit_length() + 1
    parts = saved(
        training.mapInArrow(_count_ngrams(buckets), "bucket int, ngrams binary, times binary")
        .groupBy("bucket")
        .applyInArrow(_fill(probes), "bucket int, first binary, higher binary"),
        "ngram-filter",
    )
    filters = _filters(parts, buckets, probes)

    frequent, from_count = _frequent(counts)
    table = frequent.toArrow()
    word = table.column("word").to_numpy().view(np.uint64)
    by = np.argsort(word)
    model = spark.sparkContext.broadcast(
        (word[by], table.column("times").to_numpy()[by].astype(float), next(filters), total, distinct)
    )
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(
        flagged.mapInArrow(
            _score(model),
            f"doc_id {doc_type}, held_out boolean, doc long, n_tokens long, n_known long, base double, score double, rest array<long>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored-texts",
    )
    for ngrams in filters:
        model = spark.sparkContext.broadcast((ngrams, total, distinct))
        more = flagged.select("doc", "text").mapInArrow(_score_more(model), "doc long, more double")
        more = more.groupBy("doc").agg(F.max("more").alias("more"))
        scored = saved(scored.join(more, "doc").withColumn("score", F.col("score") + F.col("more")).drop("more"), "scored-texts")
    rest = (
        scored.select("row", F.explode("rest").alias("word"))
        .join(counts.where(F.col("times") < F.lit(from_count)), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rare"),
            F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTHING + 1)).alias("rare_below"),
            F.count("times").alias("rare_known"),
        )
    )
    below = math.log10(total + 0.5 * (distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * below).alias("base_score"),
        (F.col("score") - F.coalesce("rare_below", F.lit(0.0))).alias("score"),
    )
