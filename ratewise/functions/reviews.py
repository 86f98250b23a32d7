"""Parsing and validity rules for exported review rows.

The export stores every field as text. These expressions define, once,
what "present", "numeric score", "whole-number time" and the seeded
train/validation/test split mean, so that every job applies the same
rules and Catalyst can fold them into a single filter next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_FIELDS = ("user_id", "product_id", "score", "time")

# Characters stripped from both ends of numeric text: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number: optional sign and decimal digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# Seed and bucket bounds of the content-hash split: buckets 0-79 train,
# 80-89 validation, 90-99 test.
SPLIT_SEED = "42"
TRAIN_BUCKETS = 80
VALIDATION_BUCKETS = 90


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Strip white space from both ends of a text column."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def present(c: str | Column) -> Column:
    """True when the text is neither null nor empty."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def all_present(*cols: str | Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c)
    return cond


def parse_score(c: str | Column) -> Column:
    """Score text as a float: decimals parse, ``NaN`` gives NaN, anything else null."""
    t = trim_space(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
        .when(F.lower(t) == "nan", F.lit(float("nan")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def parse_decimal(c: str | Column) -> Column:
    """Finite decimal text as a double; anything else (including NaN) is null."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def truncate_decimal(c: str | Column, kind: str) -> Column:
    """Decimal text as an integer of type ``kind``, truncated toward zero and exact; null if it does not fit.

    The digits before the decimal point are taken as text, so nothing is rounded.
    An exponent first moves the point.
    """
    t = trim_space(c)
    part = lambda group: F.regexp_extract(t, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", group)
    digits = F.concat(part(2), part(3))
    point = F.char_length(part(2)) + F.least(part(4).try_cast("int"), F.lit(100))
    moved = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), point, "0")).otherwise("0")
    whole = F.when(t.rlike("[eE]"), F.concat(part(1), moved)).otherwise(F.concat(part(1), F.lit("0"), part(2)))
    return F.when(t.rlike(DECIMAL_PATTERN), whole.try_cast("decimal(38,0)").try_cast(kind))


def parse_whole(c: str | Column) -> Column:
    """Whole-number text as a bigint; fractions, words and overflow are null."""
    t = trim_space(c)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def score_in_range(score_text: Column) -> Column:
    """True for text that is a decimal number from 1 to 5; other text and nulls fail.

    The number is compared in double precision: as a float, 5.0000001 would be 5. Written
    as one distance test so that the text is parsed once per row.
    """
    return F.coalesce(F.abs(parse_decimal(score_text) - F.lit(3.0)) <= F.lit(2.0), F.lit(False))


def is_clean(user_id: Column, product_id: Column, score_text: Column, time_text: Column) -> Column:
    """The training job's row rule: all four fields present, score in [1, 5], whole-number time."""
    return (
        all_present(user_id, product_id, score_text, time_text)
        & score_in_range(score_text)
        & parse_whole(time_text).isNotNull()
    )


def split_bucket(user_id: str | Column, product_id: str | Column, time: str | Column) -> Column:
    """Bucket 0..99 from the md5 of '42|user|product|time'.

    A content hash instead of a random split, so the same review always lands
    in the same split whatever the partitioning, and identical rows share it.
    """
    key = F.concat_ws("|", F.lit(SPLIT_SEED), _col(user_id), _col(product_id), _col(time).cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(100)).cast("int")


def split_name(bucket: str | Column) -> Column:
    b = _col(bucket)
    return (
        F.when(b < TRAIN_BUCKETS, F.lit("train"))
        .when(b < VALIDATION_BUCKETS, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
