"""Each stage of the corpus pipeline, and all of them, on small tables made up here."""

import random

import pytest
from pyspark.sql import Row

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "which of these twelve invented planets has the longest day of all"
TOKEN = "0123456789abcdef0123"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n=60):
    return " ".join(f"w{rng.getrandbits(24)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and toxic texts (the insult is an invented word), near copies, a benchmark passage and a secret."""
    rng = random.Random(9)
    texts = [prose(rng) for _ in range(120)] + [f"{prose(rng)} You are a zorblat, you zorblat!" for _ in range(80)]
    texts += [texts[0] + " more", f"{prose(rng)} {BENCHMARK} {prose(rng)}", f'{prose(rng)} token = "{TOKEN}"', None, ""]
    path = tmp_path_factory.mktemp("tables")
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 120)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", BENCHMARK)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_rows_without_words_are_dropped_only_if_equal(spark):
    text = "one two three four five six seven"
    rows = [(None, None, "a"), (None, None, "b"), (None, None, "b"), (1, " ", None), (1, " ", "a"), (2, text, "a"), (3, text, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [tuple(r) for r in P.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=repr) == sorted([rows[0], rows[1], *rows[3:6]], key=repr)


def test_toxic_texts_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = P.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == set(range(120)) | set(range(200, 205))


def test_texts_with_benchmark_passages_go(spark, folder):
    docs = documents(spark, [BENCHMARK.upper(), "which of these", None, "", f"so {BENCHMARK}?"])
    assert ids(P.drop_contaminated(spark, docs, folder)) == {1, 2, 3}


def test_secrets_are_replaced(spark, folder):
    """The token is made up for this test."""
    got = P.redact_secrets(spark, documents(spark, [f"é token={TOKEN} end", "clean", None]), folder).orderBy("doc_id").collect()
    assert got == [
        Row(doc_id=0, text="é [secret] end", lang="en", source=None, n_chars=14),
        Row(doc_id=1, text="clean", lang="en", source=None, n_chars=5),
        Row(doc_id=2, text=None, lang="en", source=None, n_chars=None),
    ]


def test_all_stages(spark, folder):
    packed = P.run(spark, folder).collect()
    pieces = [(i, text) for r in packed for i, text in zip(r.doc_ids, r.texts)]
    assert sorted(i for i, _ in pieces) == sorted({*range(120), 202, 203, 204})
    assert all(TOKEN not in text and "zorblat" not in text for _, text in pieces)
    assert all(r.used <= r.length for r in packed)
