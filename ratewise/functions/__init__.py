"""Column expressions shared by batch and streaming jobs."""

from ratewise.functions.clock import as_instant, days_from_epoch_seconds, epoch_seconds, utc_date
from ratewise.functions.events import EVENT_FIELDS, EVENT_SCHEMA, encode_event_json, parse_event_json
from ratewise.functions.reviews import (
    REVIEW_FIELDS,
    all_present,
    is_clean,
    parse_decimal,
    parse_score,
    parse_whole,
    present,
    split_bucket,
    split_name,
    trim_space,
)
from ratewise.functions.vectors import cosine, dot, l2_norm

__all__ = [
    "as_instant",
    "days_from_epoch_seconds",
    "epoch_seconds",
    "utc_date",
    "EVENT_FIELDS",
    "EVENT_SCHEMA",
    "REVIEW_FIELDS",
    "all_present",
    "cosine",
    "dot",
    "encode_event_json",
    "is_clean",
    "l2_norm",
    "parse_decimal",
    "parse_event_json",
    "parse_score",
    "parse_whole",
    "present",
    "split_bucket",
    "split_name",
    "trim_space",
]
