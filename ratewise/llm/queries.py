"""The jobs over the text tables: each reads its tables whole from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.bin_packing import pack_texts
from ratewise.llm.decontamination import find_benchmark_passages
from ratewise.llm.embedding_dedup import link_embeddings
from ratewise.llm.filter_audit import audit_filters, mark_failures
from ratewise.llm.language_model import score_texts
from ratewise.llm.near_dedup import group_near_duplicates
from ratewise.llm.personal_data import find_personal_data
from ratewise.llm.secret_scan import find_secrets
from ratewise.llm.source_mixing import mix_sources
from ratewise.llm.spans import count_kind, listed
from ratewise.llm.substring_dedup import remove_repeated_passages
from ratewise.llm.token_output import pack_token_ids, read_ranks
from ratewise.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without their repeated 35-word passages: word counts and a digest of what is kept."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _fifth(remainder: int) -> Column:
    """Whether a document belongs to the given fifth of all, dealt out by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == remainder


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's log10 probability under a model of four fifths of the texts."""
    return score_texts(_table(spark, data_dir, "documents"), held_out=_fifth(1))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each text lie in ten-word passages of benchmark items, and of which items."""
    found = find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each text belongs to, and which text of it stays."""
    return group_near_duplicates(_table(spark, data_dir, "documents"), threshold=0.8).select("doc_id", "class_id", "kept")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id",
        *(count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def secrets_in_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text holds credentials: counts by kind, and all spans."""
    return _span_report(find_secrets(_table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def personal_data_in_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text holds personal data: counts by kind, and all spans."""
    return _span_report(find_personal_data(_table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic, learnt from four fifths of the labelled texts."""
    labels = _table(spark, data_dir, "labels").where(~_fifth(0)).select("doc_id", "toxic")
    scored = score_toxicity(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", _fifth(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts as rows of 2,048 token ids, with the vocabulary file in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_token_ids(_table(spark, data_dir, "documents"), ranks, capacity=2048)


def packed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts as training sequences of 256 to 4,096 words."""
    return pack_texts(_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors at a cosine of 0.95 or more of each other, as link counts and groups."""
    return link_embeddings(_table(spark, data_dir, "embeddings"), threshold=0.95)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes, per language, in every order they can run in."""
    marked = mark_failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return audit_filters(marked, {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"})


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each text goes into a mix of the sources at weights of 3, 1 and 2."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), growth=1.5, most=2.0)
