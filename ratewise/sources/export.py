"""Readers for the review export, as CSV or as a typed Parquet table.

The CSV export has a header row; columns are picked by header name, never
by position, and read as text so that ids such as ``007`` keep their
leading zeros. Numbers are parsed later by the cleaning rules.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.sources.csv_records import csv_records

# Header names of the review CSV and the column each becomes.
CSV_COLUMNS = {
    "Id": "review_id",
    "ProductId": "product_id",
    "UserId": "user_id",
    "ProfileName": "profile_name",
    "HelpfulnessNumerator": "helpfulness_numerator",
    "HelpfulnessDenominator": "helpfulness_denominator",
    "Score": "score",
    "Time": "time",
    "Summary": "summary",
    "Text": "text",
}

EXPORT_COLUMNS = (
    ("review_id", "bigint"),
    ("product_id", "string"),
    ("user_id", "string"),
    ("profile_name", "string"),
    ("helpfulness_numerator", "bigint"),
    ("helpfulness_denominator", "bigint"),
    ("score", "string"),
    ("time", "string"),
    ("summary", "string"),
    ("text", "string"),
)


CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}


def read_reviews_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a review CSV by header name into the export's columns.

    ``multiline`` allows line breaks inside quoted fields; finding the record ends takes one more
    pass over the files, so turn it off for exports known to have none. Columns missing from the header come
    out as nulls, and so do empty fields. All files of a folder must have the same header; reading one that differs fails.
    """
    records = csv_records(spark, path) if multiline else None
    if records is None:
        return _by_name(_read_whole_files(spark, path, multiline))
    header = records.where("first").select("record").first()
    if header is None:
        return _by_name(spark.createDataFrame([], "Id string"))
    names = next(csv.reader([header[0]]))
    same = F.when(~F.col("first"), F.lit(True)).when(F.col("record") == header[0], F.lit(False))
    rows = records.where(same.otherwise(F.raise_error(F.lit("the CSV files have different headers")).cast("boolean")))
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    fields = F.from_csv("record", F.lit(schema.simpleString()[7:-1].replace(":", " ")), CSV_OPTIONS)
    parsed = rows.select(fields.alias("fields"))
    wanted = {name.lstrip("\ufeff"): i for i, name in reversed(list(enumerate(names)))}
    return _by_name(parsed.select(*(F.col(f"fields.c{i}").alias(name) for name, i in wanted.items() if name)))


def _read_whole_files(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Spark's own reader, which takes a multi-line file in one task."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false")
        .csv(path)
    )


def _by_name(raw: DataFrame) -> DataFrame:
    """The export's columns from text columns named as in the file's header; empty text becomes null."""
    by_header = {CSV_COLUMNS.get(c, c): c for c in raw.columns}
    cols = []
    for name, dtype in EXPORT_COLUMNS:
        source = by_header.get(name)
        if source is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif dtype == "string":
            cols.append(F.nullif(F.col(f"`{source}`"), F.lit("")).alias(name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(dtype).alias(name))
    return raw.select(*cols)


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export already stored as Parquet with the export's columns."""
    return spark.read.parquet(path)
