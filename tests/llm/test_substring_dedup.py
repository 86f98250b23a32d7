import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm.substring_dedup import remove_repeated_passages


def expected(texts, window):
    """Brute force: mark every word under a window that occurs twice."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def invented_texts(rng, n):
    """Made-up texts with shared passages, copies, changed copies and repeated words."""
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "a b", "ü" * 40]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(6)]
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(30)]
        if texts and rng.random() < 0.3:
            words = texts[rng.randrange(len(texts))].split()
            if words:
                words[rng.randrange(len(words))] = "changed"
        if rng.random() < 0.1:
            words += ["same"] * rng.randint(1, 90)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("window", [3, 10, 35])
def test_matches_brute_force(spark, window):
    texts = invented_texts(random.Random(window), 120) + [None, "", " \n ", "one", "x" * 200_000, " a " * 300]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, window)


def test_equal_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"t{i}" for i in range(12))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs, 10).collect())
    assert got == [(0, 0), (3, 0), (12, 12), (12, 12)]
    assert remove_repeated_passages(docs.where(F.lit(False)), 10).count() == 0
