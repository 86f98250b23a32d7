import random

from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.near_dedup import group_near_duplicates


def test_components_match_a_search(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2500)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(x) for x in list(parent)}


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}


def test_groups_match_all_pairs(spark):
    """Made-up originals with copies and with copies changed a little or a lot; many share a notice."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(2000)]
    notice = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts = []
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(80, 250))]
        base = " ".join(words) + (f"\n{notice}" if rng.random() < 0.5 else "")
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 4])):
            changed = base.split()
            for _ in range(rng.choice([0, 1, 2, 40])):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed).title())
    texts += [None, "", None, "a b", "A  b", "a c", "x" * 50_000, "same " * 5000, "same " * 5000]
    n = len(texts)
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if texts[i] and texts[j]:
                a, b = shingles(texts[i]), shingles(texts[j])
                if len(a & b) >= 0.8 * len(a | b):
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if x == old else x for x in label]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, content string")
    got = {r.doc_id: (r.class_id, r.kept) for r in group_near_duplicates(docs).collect()}
    assert [got[i][0] for i in range(n)] == label
    assert all(kept == (i == c) for i, (c, kept) in got.items())


def test_equal_rows_null_ids_and_empty_tables(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (None, text), (None, None), (4, "other words"), (4, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = group_near_duplicates(docs).collect()
    assert len(got) == 6 and sum(r.kept for r in got) == 3
    assert group_near_duplicates(docs.where(F.lit(False))).count() == 0


def changed(rng, words, at):
    """The words with new ones, made up for the test, at the given places."""
    return [f"n{rng.getrandbits(40)}" if i in at else w for i, w in enumerate(words)]


def test_pairs_among_many_texts_that_share_a_template(spark):
    """Made-up texts of one long template and some words of their own; a few have a near copy."""
    rng = random.Random(5)
    template = [f"t{i}" for i in range(300)]
    texts = [template + [f"w{rng.getrandbits(40)}" for _ in range(45)] for _ in range(1500)]
    texts += [changed(rng, t, range(5 + i % 40, 345, 50)) for i, t in enumerate(texts[:100])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in group_near_duplicates(docs).collect()}
    assert got == {i: i % 1500 for i in range(1600)}


def test_families_that_drift_apart_stay_whole(spark):
    """Made-up families of two large groups, held together by one similar pair between them."""
    rng = random.Random(6)
    texts = []
    for _ in range(8):
        steps = [[f"w{rng.getrandbits(40)}" for _ in range(200)]]
        for step in range(3):
            steps.append(changed(rng, steps[-1], range(10 + 15 * step, 200, 65)))
        texts += steps + [changed(rng, steps[i % 2 * 3], [rng.randrange(200)]) for i in range(496)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in group_near_duplicates(docs).collect()}
    assert got == {i: i - i % 500 for i in range(4000)}
