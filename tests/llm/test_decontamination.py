import random
import re

from pyspark.sql import functions as F

from ratewise.llm import decontamination
from ratewise.llm.decontamination import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size):
    """Brute force: look every item window up at every position."""
    out = []
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    for text in texts:
        w, hits, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    hits.update(range(i, i + n))
                    found |= owners
        out.append((len(w), sorted(hits), sorted(str(x) for x in found if x is not None)))
    return out


def check(spark, monkeypatch, block_bytes):
    """Made-up items and texts, some of which quote the items with other case and punctuation."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "É", "ß1", *(f"w{i}" for i in range(40))]
    phrase = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, phrase(rng.choice([1, 3, 9, 10, 25]) if i % 4 == 0 else 20)) for i in range(30)]
    items += [(3, phrase(12)), (None, phrase(12)), (99, None), (100, " .. "), (101, items[1][1])]
    texts = [None, "", "?!", "the", "word " * 3000]
    for _ in range(150):
        part = rng.choice(items)[1] or ""
        cut = part.split()[rng.randint(0, 5) :]
        texts.append(f"{phrase(rng.randint(0, 30))}. {', '.join(cut).upper().replace('SS', 'ß')}! {phrase(5)}")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.hits, r["items"]) for r in find_benchmark_passages(docs, benchmark, 10).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, items, 10)
    assert any(hits for _, hits, _ in got.values())


def test_matches_brute_force(spark, monkeypatch):
    check(spark, monkeypatch, 1 << 20)


def test_items_in_several_blocks(spark, monkeypatch):
    check(spark, monkeypatch, 1500)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    nothing = find_benchmark_passages(docs, items.where(F.lit(False)))
    assert [(r.n_words, r.hits, r["items"]) for r in nothing.collect()] == [(2, [], [])] * 2
    assert find_benchmark_passages(docs.where(F.lit(False)), items).count() == 0
