"""Group the spelling variants of a text collection's words: words one letter apart, and the form each varies.

Comparing all words with each other would grow with the square of the
vocabulary. Instead every word makes all strings one edit away and asks a
Bloom filter of the vocabulary which of them may be words. Almost all answers are no
and cost nothing more; the others meet the vocabulary in a join, which
removes those that the filter let through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.llm.words import inverse, mix, powers

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Filter blocks of 64 bits for each word of the vocabulary.
BLOCKS_PER_WORD = 0.5
#: Blocks that one task builds (8 MB), and that are broadcast at once (256 MB).
PIECE_BLOCKS = 1 << 20
BROADCAST_BLOCKS = 1 << 25
#: Words whose edits a task makes at once, and words it handles in all.
BATCH_WORDS = 1 << 14
TASK_WORDS = 50_000

_BASE = 0x9E3779B97F4A7C15


class Shards(NamedTuple):
    """Where each word length has its blocks in the filter: the first, and how many."""

    first: dict[int, int]
    blocks: dict[int, int]

    @classmethod
    def of(cls, counts: dict[int, int]) -> Shards:
        blocks = {length: max(1, int(n * BLOCKS_PER_WORD)) for length, n in sorted(counts.items())}
        ends = np.cumsum(list(blocks.values()), dtype=np.int64)
        return cls({length: int(end) - blocks[length] for length, end in zip(blocks, ends)}, blocks)

    def total(self) -> int:
        return sum(self.blocks.values())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's block and its four bits there."""
        high = (hashes * np.uint64(_BASE)) >> np.uint64(32)
        at = ((high * np.uint64(self.blocks[length])) >> np.uint64(32)).astype(np.int64) + self.first[length]
        bits = np.zeros(hashes.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return at, bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, index, letters) for the words of each length, the letters as a matrix of code points."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.array(words.iloc[at].tolist(), f"<U{length}").view(np.uint32).reshape(len(at), length)
        yield int(length), at, letters.astype(np.uint64)


def _terms(letters: np.ndarray) -> np.ndarray:
    return letters * powers(_BASE, letters.shape[1])


def _build_filter(vocabulary: DataFrame, shards: Shards) -> DataFrame:
    """(piece, blocks): the vocabulary's filter in pieces of ``PIECE_BLOCKS`` blocks."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, letters in _by_length(batch["word"]):
                at, bits = shards.place(mix(_terms(letters).sum(axis=1)), length)
                yield pd.DataFrame({"piece": at // PIECE_BLOCKS, "at": at % PIECE_BLOCKS, "bits": bits.view(np.int64)})

    def combined(piece: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(min(PIECE_BLOCKS, shards.total()), np.int64)
        np.bitwise_or.at(blocks, piece["at"].to_numpy(), piece["bits"].to_numpy())
        return pd.DataFrame({"piece": [piece["piece"].iloc[0]], "blocks": [blocks.tobytes()]})

    bits = vocabulary.select("word").mapInPandas(placed, "piece long, at long, bits long")
    return bits.groupBy("piece").applyInPandas(combined, "piece long, blocks binary")


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(position, new letter, index, hashes) of the words without a letter, or with a later one of the alphabet in its place.

    A new letter of 0 stands for none. Every pair of near words is found from one side: from the
    longer word, or from the one with the earlier letter.
    """
    terms = _terms(letters)
    length = letters.shape[1]
    whole = terms.sum(axis=1)
    before = np.zeros(len(letters), np.uint64)
    down = np.uint64(inverse(_BASE))
    scale = powers(_BASE, length)
    for i in range(length):
        fresh = np.arange(len(letters)) if i == 0 else np.flatnonzero(letters[:, i] != letters[:, i - 1])
        shorter = before + (whole - before - terms[:, i]) * down
        yield i, 0, fresh, mix(shorter[fresh])
        before = before + terms[:, i]
        for letter in alphabet:
            earlier = np.flatnonzero(letters[:, i] < letter)
            yield i, int(letter), earlier, mix(whole[earlier] + (letter - letters[earlier, i]) * scale[i])


def _candidates(vocabulary: DataFrame, shards: Shards, alphabet: str) -> DataFrame:
    """(word, n, near): the edits of each word that the filter takes for words.

    The filter is sent to the tasks in ranges of at most ``BROADCAST_BLOCKS``, one
    after another, so that its size is bounded whatever the vocabulary's.
    """
    pieces = saved(_build_filter(vocabulary, shards), "word-filter")
    letters_used = np.array(sorted(map(ord, alphabet)), np.uint64)
    spread = vocabulary.repartition(max(vocabulary.sparkSession.sparkContext.defaultParallelism, vocabulary.count() // TASK_WORDS), "word")
    found = []
    for lo in range(0, shards.total(), BROADCAST_BLOCKS):
        hi = min(lo + BROADCAST_BLOCKS, shards.total())
        blocks = np.zeros(hi - lo, np.uint64)
        some = pieces.where(F.col("piece").between(lo // PIECE_BLOCKS, (hi - 1) // PIECE_BLOCKS))
        for piece in some.toLocalIterator():
            at = piece["piece"] * PIECE_BLOCKS - lo
            part = np.frombuffer(piece["blocks"], np.uint64)[: hi - lo - at]
            blocks[at : at + len(part)] = part
        sent = vocabulary.sparkSession.sparkContext.broadcast(blocks)

        def probe(batches: Iterator[pd.DataFrame], sent=sent, lo=lo, hi=hi) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), BATCH_WORDS):
                    part = batch.iloc[start : start + BATCH_WORDS]
                    for length, rows, letters in _by_length(part["word"]):
                        words, counts = part["word"].to_numpy()[rows], part["n"].to_numpy()[rows]
                        hits = []
                        for i, letter, index, hashes in _edits(letters, letters_used):
                            if length - (letter == 0) not in shards.blocks:
                                continue
                            at, bits = shards.place(hashes, length - (letter == 0))
                            here = np.flatnonzero((at >= lo) & (at < hi))
                            yes = here[(sent.value[at[here] - lo] & bits[here]) == bits[here]]
                            hits += [(w, words[w][:i] + chr(letter) * (letter > 0) + words[w][i + 1 :]) for w in index[yes]]
                        if hits:
                            at, near = zip(*hits)
                            yield pd.DataFrame({"word": words[list(at)], "n": counts[list(at)], "near": near})

        found.append(saved(spread.mapInPandas(probe, "word string, n long, near string"), "near-candidates"))
        sent.destroy()
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word end. Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = saved(roots.join(further, "root", "left"), "roots")
        roots = after.select("word", F.coalesce("further", "root").alias("root"))
        if after.where("further is not null").isEmpty():
            return roots


def group_spelling_variants(
    documents: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the column ``text``.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z lower-cased, at least
    ``least_length`` letters long and seen at least ``least_count`` times; ``n`` counts
    them. Two words are near if one inserted, deleted or replaced letter makes one
    of the other, and ``n_near`` counts a word's near words. The ``form`` is the most frequent
    of them, the first in code-point order of equals, if it is at least ``ratio`` times as frequent as the word,
    else null; ``root`` is where the forms end, the word itself if it has none. Null and empty texts
    hold no words, repeated rows count each time, and an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants: ratio has to be above 1")
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    counted = documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = saved(counted.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    lengths = vocabulary.groupBy(F.char_length("word").alias("length")).count().collect()
    alphabet = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    nothing = F.lit(None).cast("string")
    if not lengths:
        return vocabulary.select("word", nothing.alias("form"), "word", "n", "n", "n").toDF(
            "word", "form", "root", "n", "n_near", "form_n"
        )
    maybe = _candidates(vocabulary, Shards.of({r["length"]: r["count"] for r in lengths}), "".join(r["letter"] for r in alphabet))
    pairs = saved(maybe.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near-words")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    varies = -F.col("best.col1") >= ratio * F.col("n")
    words = saved(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(varies, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(varies, -F.col("best.col1")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
