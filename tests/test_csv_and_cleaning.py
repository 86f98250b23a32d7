"""The CSV reader and the cleaning stages on a small dirty export built here."""

import pytest
from pyspark.sql import functions as F

from ratewise.functions.events import parse_event_json
from ratewise.operators import cleaning
from ratewise.plans.flow import review_payloads
from ratewise.sources.export import read_reviews_csv

# Made-up export for the test: the id columns are swapped against the usual
# header order and there are extra columns, so reading by position would fail.
DIRTY_CSV = '''Id,ProductId,UserId,Score,Time,Text
1,p1,u1,5,100,plain
2,p2,u1,1,101,"comma, ""quote""
and a second line"
3,p1,u2,4.5,102,fractional
4,p2,u2,0,103,too low
5,p3,u3,6,104,too high
6,p3,u3,NaN,105,not a number
7,p3,u3,abc,106,junk score
8,p1,,3,107,no user
9,,u3,3,108,no product
10,p1,u3,,109,no score
11,p1,u3,3,,no time
12,p3,007,2,110,
13,p1,u1,5,100,repeat of row 1
14,p2,NA,4,111,id that pandas reads as missing
'''


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "reviews.csv"
    path.write_text(DIRTY_CSV, encoding="utf-8")
    return read_reviews_csv(spark, str(path))


def ids(df):
    return sorted(r["review_id"] for r in df.select("review_id").collect())


def test_scan_reads_by_header_name(export):
    assert export.count() == 14
    row = export.where(F.col("review_id") == 12).first()
    assert (row["user_id"], row["product_id"], row["score"], row["time"]) == ("007", "p3", "2", "110")
    assert export.where(F.col("review_id") == 2).first()["text"] == 'comma, "quote"\nand a second line'


def test_drop_incomplete_keeps_rows_with_all_four_fields(export):
    assert ids(cleaning.drop_incomplete(export)) == [1, 2, 3, 4, 5, 6, 7, 12, 13, 14]


def test_parse_then_range_filter(export):
    assert ids(cleaning.parse_scores(export)) == [1, 2, 3, 4, 5, 12, 13, 14]
    assert ids(cleaning.filter_score_range(export)) == [1, 2, 3, 12, 13, 14]


def test_clean_and_quarantine_partition_the_export(export):
    clean = cleaning.clean_reviews(export)
    bad = cleaning.quarantine_reasons(export)
    assert ids(clean) == [1, 2, 3, 12, 13, 14]
    reasons = {r["review_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        4: "score_out_of_range",
        5: "score_out_of_range",
        6: "bad_score",
        7: "bad_score",
        8: "missing_field",
        9: "missing_field",
        10: "missing_field",
        11: "missing_field",
    }
    assert sorted(ids(clean) + list(reasons)) == list(range(1, 15))


def test_cap_is_repeatable_and_all_when_not_positive(export):
    clean = cleaning.clean_reviews(export)
    first = [tuple(r) for r in cleaning.cap_reviews(clean, 3).collect()]
    again = [tuple(r) for r in cleaning.cap_reviews(clean.repartition(3), 3).collect()]
    assert first == again and len(first) == 3
    assert cleaning.cap_reviews(clean, 0).count() == 6


def test_events_truncate_and_skip_range_check(export):
    ev = {r["review_id"]: (r["score"], r["time"]) for r in cleaning.to_events(export).collect()}
    assert ev[3] == (4, 102)
    assert ev[4] == (0, 103) and ev[5] == (6, 104)
    assert 6 not in ev and 7 not in ev and 11 not in ev


def test_large_caps_number_rows_in_a_distributed_sort(export, monkeypatch):
    clean = cleaning.clean_reviews(export).repartition(4)
    want = [tuple(r) for r in cleaning.cap_reviews(clean, 4).collect()]
    monkeypatch.setattr(cleaning, "TOP_K_CAP", 2)
    got = sorted(tuple(r) for r in cleaning.cap_reviews(clean, 4).collect())
    assert got == sorted(want)


def test_producer_payloads_respect_the_row_limit_and_decode_back(export):
    assert review_payloads(export, 2).count() == 2
    every = review_payloads(export)
    assert every.count() == cleaning.to_events(export).count()
    decoded = every.select("user_id", "product_id", "score", "time", parse_event_json(F.col("value")).alias("e"))
    mismatched = decoded.where(
        ~(F.col("e.user_id").eqNullSafe(F.col("user_id")))
        | ~(F.col("e.product_id").eqNullSafe(F.col("product_id")))
        | ~(F.col("e.score").eqNullSafe(F.col("score")))
        | ~(F.col("e.time").eqNullSafe(F.col("time")))
    )
    assert mismatched.count() == 0


def test_folder_with_different_headers_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Id,ProductId,UserId\n1,p1,u1\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("Id,UserId,ProductId\n2,u2,p2\n", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        read_reviews_csv(spark, str(tmp_path)).collect()
