import os

from pyspark.sql import functions as F

from ratewise.llm.queries import toxicity_scores
from ratewise.llm.toxicity import Grammar, score_toxicity


def test_the_grammar_marks_insults_by_their_clause():
    """The sentences are made up for this test."""
    grammar = Grammar(["idiot"])
    assert grammar.features("What an idiot.") == [1, 0, 0, 0, 0]
    assert grammar.features("He is not an idiot. Not so. Idiot!") == [2, 1, 0, 0, 0]
    assert grammar.features("She said he was such an IDIOT; fine") == [1, 0, 1, 0, 0]
    assert grammar.features("you are idiotic\nyou") == [1, 0, 0, 1, 0]
    assert grammar.features("I will kill them") == [0, 0, 0, 0, 1]
    assert grammar.features("skill, nonidiot") == [0] * 5


def test_held_out_texts(spark, sf_dir):
    data_dir = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null")
    judged = toxicity_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    right = judged.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert min(share for _, share in right) >= 0.9


def test_nulls_repeats_and_missing_labels(spark):
    rows = [(1, "you idiot"), (1, "you idiot"), (2, None), (None, ""), (3, "nice " * 50_000)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(9, 1), (1, None), (None, 0)], "doc_id long, toxic int")
    got = [(r.doc_id, r.score >= 0.5) for r in score_toxicity(docs, labels).collect()]
    assert sorted(got, key=str) == sorted([(1, True), (1, True), (2, False), (None, False), (3, False)], key=str)
    assert score_toxicity(docs.where("doc_id > 9"), labels).count() == 0
