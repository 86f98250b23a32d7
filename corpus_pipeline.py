"""Prepare a text collection for training: filter, deduplicate, clean and pack it.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. ``run`` writes every stage's result to the shared scratch folder and
reads it back, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.bin_packing import pack_texts
from ratewise.llm.decontamination import find_benchmark_passages
from ratewise.llm.near_dedup import group_near_duplicates
from ratewise.llm.scratch import saved
from ratewise.llm.secret_scan import find_secrets, redact
from ratewise.llm.toxicity import score_toxicity


def _carried(docs: DataFrame) -> DataFrame:
    """The texts with their whole rows in place of ids, so that every column comes through."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts that score below 0.5 stay. The table labels and the texts it names are learnt from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(_carried(docs), labels, examples=spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.where("score < 0.5").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One text of each group of near duplicates stays, and one of equal rows.

    Rows without words are alike only if all their columns are equal.
    """
    kept = group_near_duplicates(docs).where("kept").select("doc").distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct(*docs.columns).alias("row"))
    whole = F.when(~F.coalesce(F.col("row.text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False)), F.to_json("row"))
    return rows.join(kept, "doc", "left_semi").withColumn("whole", whole).dropDuplicates(["doc", "whole"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without any passage of the table benchmark stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(_carried(docs), benchmark).where(F.size("hits") == 0).select("doc_id.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All texts stay, with a mark in place of each secret and n_chars counted anew."""
    found = find_secrets(_carried(docs)).select("doc_id", redact(F.col("text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return found.select(*(new.get(c, F.col("doc_id")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts as training sequences of 256 to 4,096 words."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; one row per packed sequence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
