"""Cleaning the review export into rating rows.

Each stage is a narrow projection or filter, so Catalyst fuses a chain of
them into one whole-stage-codegen span right after the scan and pushes the
null checks into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.reviews import (
    all_present,
    is_clean,
    parse_decimal,
    parse_score,
    parse_whole,
    present,
    score_in_range,
    truncate_decimal,
)
from ratewise.operators.numbering import number_rows

CLEAN_COLUMNS = ("review_id", "user_id", "product_id", "score", "time")


def typed_reviews(export: DataFrame) -> DataFrame:
    """Every export row typed, before any filtering.

    Ids are kept as given, except that empty text becomes null; score is a
    float (``NaN`` stays NaN, words become null); time is a whole number or null.
    """
    return export.select(
        "review_id",
        F.when(present("user_id"), F.col("user_id")).alias("user_id"),
        F.when(present("product_id"), F.col("product_id")).alias("product_id"),
        parse_score("score").alias("score"),
        parse_whole("time").alias("time"),
    )


def drop_incomplete(export: DataFrame) -> DataFrame:
    """Rows whose user, product, score and time are all non-null and non-empty text."""
    return export.where(all_present("user_id", "product_id", "score", "time")).select(
        "review_id", "user_id", "product_id", "score", "time"
    )


def parse_scores(export: DataFrame) -> DataFrame:
    """Complete rows whose score text is a number; score becomes a float, time stays text."""
    parsed = drop_incomplete(export).withColumn("score", parse_score("score"))
    return parsed.where(F.col("score").isNotNull() & ~F.isnan("score"))


def filter_score_range(export: DataFrame) -> DataFrame:
    """Numerically scored complete rows with 1 <= score <= 5; fractions pass."""
    return parse_scores(export.where(score_in_range(F.col("score"))))


def clean_reviews(export: DataFrame) -> DataFrame:
    """The training input: complete rows, score in [1, 5] as float, time as whole-number bigint.

    Repeated rows and repeated (user, product) pairs all stay.
    """
    keep = is_clean(F.col("user_id"), F.col("product_id"), F.col("score"), F.col("time"))
    return export.where(keep).select(
        "review_id",
        "user_id",
        "product_id",
        parse_score("score").alias("score"),
        parse_whole("time").alias("time"),
    )


def quarantine_reasons(export: DataFrame) -> DataFrame:
    """Every row the cleaning rejects, with the first rule it fails.

    Together with :func:`clean_reviews` this partitions the export: each
    row is either clean or here with one reason.
    """
    score = parse_score("score")
    reason = (
        F.when(~all_present("user_id", "product_id", "score", "time"), F.lit("missing_field"))
        .when(score.isNull() | F.isnan(score), F.lit("bad_score"))
        .when(~score_in_range(F.col("score")), F.lit("score_out_of_range"))
        .when(parse_whole("time").isNull(), F.lit("bad_time"))
    )
    return export.select("review_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_clean_and_quarantine(export: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantine table side by side."""
    clean_reviews(export).write.mode("overwrite").parquet(clean_path)
    quarantine_reasons(export).write.mode("overwrite").parquet(quarantine_path)


# Largest ordered cap planned as a top-k (sort plus limit), which gathers
# the kept rows in one task; larger caps number the rows in a distributed sort.
TOP_K_CAP = 1_000_000


def cap_rows(reviews: DataFrame, n: int | None, order_by: tuple[str, ...] | None = None) -> DataFrame:
    """At most ``n`` rows; ``None`` or ``n <= 0`` means all rows.

    With ``order_by`` the cap is repeatable. Up to ``TOP_K_CAP`` rows Spark
    plans it as a top-k that keeps only ``n`` rows per task; beyond that the
    rows are numbered in a distributed sort and filtered, so no task holds
    the whole cap.
    """
    if n is None or n <= 0:
        return reviews
    if not order_by:
        return reviews.limit(n)
    order = [F.col(c).asc() for c in order_by]
    if n <= TOP_K_CAP:
        return reviews.orderBy(*order).limit(n)
    numbered, _ = number_rows(reviews, order, "_row")
    return numbered.where(F.col("_row") < n).drop("_row")


def cap_reviews(clean: DataFrame, n: int | None = 5000) -> DataFrame:
    """A repeatable first ``n`` clean reviews, by user, product, score, time and review id."""
    return cap_rows(clean, n, ("user_id", "product_id", "score", "time", "review_id"))


def dedupe_export(export: DataFrame) -> DataFrame:
    """One row per review id; rows sharing an id are copies of the same exported line."""
    return export.dropDuplicates(["review_id"])


def to_events(export: DataFrame) -> DataFrame:
    """Usable export rows as events: ids unchanged, score and time truncated to integers.

    A row is usable when all four fields are present and score and time are
    finite decimal numbers. No range check is applied; a number too large for
    its integer type leaves that field null.
    """
    numbers = parse_decimal("score").isNotNull() & parse_decimal("time").isNotNull()
    usable = export.where(all_present("user_id", "product_id", "score", "time") & numbers)
    return usable.select(
        "review_id",
        F.col("user_id").cast("string").alias("user_id"),
        F.col("product_id").cast("string").alias("product_id"),
        truncate_decimal("score", "int").alias("score"),
        truncate_decimal("time", "bigint").alias("time"),
    )
