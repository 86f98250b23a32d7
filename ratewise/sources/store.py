"""Recommendation stores: exported user -> ordered product lists.

A store document is one JSON object from user id to a list of product ids,
best first. Several store files may exist, each with several versions; the
current store is the latest version of every file, and a user found in
several current files takes the list of the latest-written one (then the
greatest path). The library's own store is a Parquet table
``user_id, recommendations`` sorted by user id, so a point lookup reads
only the row groups whose min/max statistics cover the id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.joins import small_side
from ratewise.operators.numbering import number_rows

STORE_SCHEMA = "user_id string, recommendations array<string>"
BODY_TYPE = "map<string,array<string>>"


def parse_store_body(docs: DataFrame) -> DataFrame:
    """Each document's body as ``place, user_id, recommendations`` rows, keeping other columns.

    A body that repeats a user gives a row each time; the one with the largest ``place`` counts.
    """
    others = [c for c in docs.columns if c != "body"]
    entries = F.posexplode(F.from_json("body", BODY_TYPE)).alias("place", "user_id", "recommendations")
    return docs.select(*others, entries)


def latest_versions(store_docs: DataFrame) -> DataFrame:
    """The latest version (``path, written_at, body``) of each store file.

    Only ``(path, written_at)`` is aggregated; the result has one row per
    store file and is broadcast back (behind a counted size check) to pick
    the bodies, so document bodies need not pass through a shuffle. Copies of a version may remain; readers
    collapse them after parsing.
    """
    latest = store_docs.groupBy("path").agg(F.max("written_at").alias("written_at"))
    return store_docs.join(small_side(latest), ["path", "written_at"], "left_semi").select(
        "path", "written_at", "body"
    )


def current_store(store_docs: DataFrame) -> DataFrame:
    """``user_id, recommendations`` of the current store, one row per user."""
    entries = parse_store_body(latest_versions(store_docs))
    winner = F.max_by(F.col("recommendations"), F.struct("written_at", "path", "place"))
    return entries.groupBy("user_id").agg(winner.alias("recommendations"))


def write_store(store: DataFrame, path: str) -> None:
    """Replace the store at ``path`` in one overwrite, range-partitioned and sorted by user id.

    Columns besides ``user_id`` and ``recommendations`` (such as where a list
    came from) are kept.
    """
    (
        store.repartitionByRange("user_id")
        .sortWithinPartitions("user_id")
        .write.mode("overwrite")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_store`; a missing store is empty."""
    try:
        return spark.read.parquet(path).select("user_id", "recommendations")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def write_store_documents(store: DataFrame, path: str, most_users: int = 50) -> None:
    """Write the store as JSON documents from user to products, replacing all documents at ``path``.

    In UTF-8 order of their ids, ``most_users`` users at a time fill documents 0, 1, 2 and so on. Each is
    one file, ``<path>/document=<number>/part-*``, with one JSON object.
    """
    numbered, _ = number_rows(store.select("user_id", "recommendations"), [F.col("user_id").asc()])
    entry = F.struct("user_id", "recommendations")
    documents = numbered.groupBy(F.floor(F.col("index") / most_users).cast("int").alias("document")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    body = F.to_json(F.map_from_entries("entries"), {"ignoreNullFields": "false"})
    writer = documents.select("document", body.alias("value")).write.partitionBy("document")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)


def read_store_documents(spark: SparkSession, path: str) -> DataFrame:
    """``document, user_id, recommendations`` of the documents that :func:`write_store_documents` wrote."""
    bodies = spark.read.text(path)
    if "document" not in bodies.columns:  # the folder holds no documents
        return spark.createDataFrame([], f"document int, {STORE_SCHEMA}")
    return parse_store_body(bodies.withColumnRenamed("value", "body")).drop("place")


def lookup_user(store: DataFrame, user_id: str) -> DataFrame:
    """Exact, case-sensitive lookup: one row when found (an empty list is found), none otherwise."""
    return store.where(F.col("user_id") == F.lit(user_id)).select("user_id", "recommendations")
