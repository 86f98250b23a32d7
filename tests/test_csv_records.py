"""CSV files cut into many small blocks give the same rows as Spark's reader gives for whole files."""

import csv
import random

import pytest
from pyspark.errors import AnalysisException

from ratewise.sources.csv_records import csv_records
from ratewise.sources.export import _by_name, _read_whole_files, read_reviews_csv

HEADER = ["Text", "Id", "UserId", "Score", "Summary"]


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that records cross them and some hold none of their own."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def invented_rows(rng, n):
    """Review texts made up from what makes CSV hard to split."""
    parts = ["plain", '"', ",", "\n", "\n\n", "\r\n", "\\", " ", "é𝒳", '",\n"', "NaN", "x" * 40]
    text = lambda most: "".join(rng.choice(parts) for _ in range(rng.randint(0, most)))
    return [[text(4) if i % 50 else text(400), i, f"00{i}", rng.choice(["5", "", "NaN"]), text(3)] for i in range(n)]


def write(path, rows, header=HEADER, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        out.writerow(header)
        out.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_blocks_give_the_same_rows(spark, tmp_path, small_blocks, line_end):
    rows = invented_rows(random.Random(3), 400)
    write(tmp_path / "a.csv", rows[:250], line_end=line_end)
    write(tmp_path / "b.csv", rows[250:], line_end=line_end)
    loaded = read_reviews_csv(spark, str(tmp_path))
    got = {r.review_id: (r.text, r.user_id, r.score, r.summary) for r in loaded.collect()}
    assert loaded.count() == len(rows)
    assert got == {i: (text or None, user, score or None, summary or None) for text, i, user, score, summary in rows}
    tasks = csv_records(spark, str(tmp_path)).rdd.getNumPartitions()
    assert tasks > 20


def test_same_rows_as_the_whole_file_reader(spark, tmp_path, small_blocks):
    rows = [[t.replace("\r", ""), i, u, s, m.replace("\r", "")] for t, i, u, s, m in invented_rows(random.Random(4), 120)]
    write(tmp_path / "a.csv", rows)
    whole = _by_name(_read_whole_files(spark, str(tmp_path), True))
    assert sorted(read_reviews_csv(spark, str(tmp_path)).collect()) == sorted(whole.collect())


def test_quotes_that_do_not_pair_up_and_missing_files(spark, tmp_path):
    (tmp_path / "odd.csv").write_text('Id,Text\n1,5" pipe\n2,b\n')
    assert csv_records(spark, str(tmp_path)) is None
    assert {(r.review_id, r.text) for r in read_reviews_csv(spark, str(tmp_path)).collect()} == {(1, '5" pipe'), (2, "b")}
    with pytest.raises(AnalysisException):
        read_reviews_csv(spark, str(tmp_path / "none.csv"))
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty/a.csv").write_text("")
    assert read_reviews_csv(spark, str(tmp_path / "empty")).count() == 0
