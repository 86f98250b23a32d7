import pytest
from pyspark.sql import functions as F

from ratewise.functions.events import parse_event_json
from ratewise.functions.reviews import truncate_decimal
from ratewise.operators.cleaning import clean_reviews, filter_score_range, quarantine_reasons, to_events

GOOD = '{"user_id": "A", "product_id": "p", "score": 4, "time": 7}'


@pytest.fixture(scope="module")
def parse(spark):
    def run(payloads):
        rows = spark.createDataFrame(list(enumerate(payloads)), "i int, value string")
        found = rows.select("i", parse_event_json(F.col("value")).alias("e")).orderBy("i").collect()
        return [tuple(r.e) for r in found]

    return run


def test_only_single_objects_are_events(parse):
    """The payloads are corrupted on purpose for this test."""
    bad = [f"{GOOD} x", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD.replace('"', "'"), f"[{GOOD}]", GOOD[:-1], "", " ", "7", "null", None]
    bad.append(GOOD + ',{"_end":1}] ')
    assert parse(bad) == [(None,) * 4] * len(bad)
    assert parse([GOOD, f"  {GOOD}\n", "{}"]) == [("A", "p", 4, 7), ("A", "p", 4, 7), (None,) * 4]


def test_fields_of_other_types_are_null(parse):
    """The payloads are corrupted on purpose for this test."""
    got = parse(
        [
            '{"user_id": true, "product_id": {"a": 1}, "score": "4", "time": 1.5}',
            '{"user_id": [1], "product_id": 12, "score": 1, "time": 1700000000123456789}',
            '{"user_id": "true", "product_id": "[x]", "score": 4.5, "time": null}',
        ]
    )
    assert [e[:2] for e in got] == [(None, None), (None, "12"), ("true", "[x]")]
    assert got[1][3] == 1700000000123456789


def test_every_usable_row_becomes_an_exact_event(spark):
    rows = [(1, "u", "p", "4.9", "1700000000123456789"), (2, "u", "p", "3e9", "-1.5"), (3, "u", "p", "five", "1")]
    export = spark.createDataFrame(rows, "review_id long, user_id string, product_id string, score string, time string")
    got = {r.review_id: (r.score, r.time) for r in to_events(export).collect()}
    assert got == {1: (4, 1700000000123456789), 2: (None, -1)}


def test_numbers_are_truncated_without_rounding(spark):
    texts = {
        "4.99999999999": 4, " 5.0 ": 5, "-0.99999999999999999999": 0, "-4.9": -4, ".5": 0, "7.": 7, "+3": 3, "45e-1": 4,
        "0.0049999999999999999e3": 4, "1.5E2": 150, "12e-9": 0, "4e10": None, "9e999999999999": None, "four": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", truncate_decimal("t", "int").alias("n")).collect()} == texts


def test_scores_are_compared_before_they_are_rounded(spark):
    rows = [(i, "u", "p", s, "1") for i, s in enumerate(["5.0000001", "0.99999999", "5", " 1.0", "4.5", "NaN", "6"])]
    export = spark.createDataFrame(rows, "review_id long, user_id string, product_id string, score string, time string")
    assert {r.review_id for r in clean_reviews(export).collect()} == {2, 3, 4}
    assert {r.review_id for r in filter_score_range(export).collect()} == {2, 3, 4}
    refused = {r.review_id: r.reason for r in quarantine_reasons(export).collect()}
    assert refused == {0: "score_out_of_range", 1: "score_out_of_range", 5: "bad_score", 6: "score_out_of_range"}
