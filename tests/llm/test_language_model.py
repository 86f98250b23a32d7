import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import language_model
from ratewise.llm.language_model import score_texts


def tokens_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.encode().split(), None]


@pytest.mark.parametrize("frequent_words", [0, 20, 1 << 20])
def test_base_score_matches_exact_counts(spark, monkeypatch, frequent_words):
    """The exact counts agree wherever the line between frequent and rare words lies."""
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent_words)
    rng = random.Random(3)
    words = [f"W{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["É", "a"]
    texts = [None, "", " ", "word " * 2000, "x" * 100_000]
    texts += [" \n".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(7, texts[7], ""), (None, "a b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out string")
    got = score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(got) == len(rows)

    counts = Counter(w for i, t, _ in rows if i is None or i % 5 != 1 for w in tokens_of(t))
    total, distinct = sum(counts.values()), len(counts)
    by_id = dict((i, t) for i, t, _ in rows)
    for r in got:
        tokens = tokens_of(by_id[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens), total, sum(counts[w] > 0 for w in tokens))
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_bigrams_beat_single_words_on_held_out_texts(spark):
    """Texts from a made-up Markov chain are likelier under the bigram model."""
    rng = random.Random(4)
    following = {w: rng.sample(range(300), 4) for w in range(300)}
    texts = []
    for _ in range(600):
        w, out = rng.randrange(300), []
        for _ in range(50):
            w = rng.choice(following[w])
            out.append(f"w{w}")
        texts.append(" ".join(out))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score"))
    score, base = scores.first()
    assert score > 0.8 * base


def test_no_training_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert score_texts(docs.where("doc_id > 9"), F.lit(True)).count() == 0


def chance(counts, pairs, total, before, word):
    """The model's formula with exact counts rounded down to powers of two, those of 1 to none."""
    down = lambda n: 2.0 ** (n.bit_length() - 1) * language_model.CERTAIN if n > 1 else 0.0
    share = (down(counts[word]) + 0.5) / (total + 0.5 * (len(counts) + 1))
    return (min(down(pairs[before, word]), down(counts[word])) + 50 * share) / (counts[before] + 51)


@pytest.mark.parametrize("broadcast_bytes", [1 << 28, 3000])
def test_score_matches_exact_counts_in_one_or_many_parts(spark, monkeypatch, broadcast_bytes):
    """Scores come close to those of exact n-gram counts, and don't depend on where the filter is cut."""
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 1000)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 100)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(got) == 301
    training = [tokens_of(t) for i, t in [*enumerate(texts), (5, texts[5])] if i % 5 != 1]
    counts = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip([None, *t], t))
    total = sum(counts.values())
    off = []
    for r in got:
        tokens = tokens_of(texts[r.doc_id])
        want = sum(math.log10(chance(counts, pairs, total, a, b)) for a, b in zip([None, *tokens], tokens))
        off.append((r.score - want) / len(tokens))
    assert -1e-6 < min(off) and max(off) < 0.15 and sum(off) / len(off) < 0.02
    for before in list(counts)[:40]:
        assert sum(chance(counts, pairs, total, before, w) for w in counts) <= 1


@pytest.mark.parametrize("ranges", [7, 138, 5000])
def test_ngrams_that_end_alike_share_a_range(ranges):
    """A part of the filter that holds a word holds all pairs that end in it, wherever it is cut."""
    words = np.random.default_rng(8).integers(0, 1 << 64, 400_000, np.uint64)
    alone = language_model._ngram(words, language_model.mix(words))
    pairs = language_model._pairs(words, np.array([0, len(words)]))
    assert (language_model._bucket(alone, ranges) == language_model._bucket(pairs, ranges)).all()
