import random
from collections import Counter

import pytest

from ratewise.llm import spelling
from ratewise.llm.spelling import group_spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes b of a."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(words, ratio=2.0):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(around[w]), counts.get(form[w])) for w in counts}


def invented_words(rng):
    """Words over few letters, made up for the test, so that many lie one letter apart."""
    stems = ["".join(rng.choice("abcéÿ") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(1, 60)
        for _ in range(12):
            i = rng.randrange(len(stem) + 1)
            words += [stem[:i] + rng.choice(["", "a", "z", "÷"]) + stem[i + rng.randint(0, 1) :]] * rng.randint(1, 12)
    return words


def texts(spark, words):
    rows = [(i, " ".join(words[i : i + 50]), "x", 1) for i in range(0, len(words), 50)]
    return spark.createDataFrame([*rows, (None, None, None, None), (1, "", "x", 1)], "doc_id long, text string, word string, n long")


def test_matches_comparing_all_words(spark):
    words = invented_words(random.Random(2))
    got = [tuple(r) for r in group_spelling_variants(texts(spark, words)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(words)


def test_filter_in_several_broadcasts(spark, monkeypatch):
    """The result is the same when the filter is cut into pieces and sent one by one."""
    monkeypatch.setattr(spelling, "PIECE_BLOCKS", 16)
    monkeypatch.setattr(spelling, "BROADCAST_BLOCKS", 64)
    words = invented_words(random.Random(3))
    assert {tuple(r) for r in group_spelling_variants(texts(spark, words)).collect()} == brute_force(words)


def test_letters_ties_and_long_words(spark):
    words = ["Colour"] * 4 + ["colOr"] * 8 + ["colon"] * 8 + ["ÀCCENT", "Àccent", "àccent"] * 3 + ["x" * 3000] * 3 + ["x" * 2999] * 9
    got = {r.word: (r.form, r.n_near, r.form_n) for r in group_spelling_variants(texts(spark, words)).collect()}
    assert got == {
        "colour": ("color", 1, 8),
        "color": (None, 2, None),
        "colon": (None, 1, None),
        "Àccent": (None, 1, None),
        "àccent": ("Àccent", 1, 6),
        "x" * 3000: ("x" * 2999, 1, 9),
        "x" * 2999: (None, 1, None),
    }


def test_empty_tables_and_settings(spark):
    empty = group_spelling_variants(texts(spark, []))
    assert empty.columns == ["word", "form", "root", "n", "n_near", "form_n"] and empty.count() == 0
    with pytest.raises(ValueError):
        group_spelling_variants(texts(spark, []), ratio=1.0)
