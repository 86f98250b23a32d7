import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ratewise.llm.secret_scan import find_secrets, redact
from ratewise.llm.spans import apart, excerpt, find_spans, pieces_of, running


def test_running_totals_match_python(spark):
    rng = random.Random(1)
    lists = [[rng.randint(0, 9) for _ in range(n)] for n in (0, 1, 63, 64, 65, 128, 1000)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<int>")
    total = running(F.col("x"), lambda a, b: a + b)
    got = rows.select("i", total.alias("sum"), running(F.col("x"), F.greatest).alias("most")).orderBy("i").collect()
    for r, x in zip(got, lists, strict=True):
        assert r["sum"] == [sum(x[: k + 1]) for k in range(len(x))]
        assert r["most"] == [max(x[: k + 1]) for k in range(len(x))]


def test_spans_and_excerpts_match_python(spark):
    rng = random.Random(2)
    texts = ["", "ab", *("".join(rng.choice("ab é𝒳\n") for _ in range(n)) for n in (10, 255, 256, 257, 3000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    cut = excerpt(pieces_of(F.col("text")), F.col("s.start"), F.col("s.end") + 300)
    for r in rows.select("text", F.explode(find_spans(F.col("text"), "ab+")).alias("s")).select("*", cut.alias("cut")).collect():
        assert r.cut == r.text[r.s.start : r.s.end + 300]
    for r in rows.select("text", find_spans(F.col("text"), "ab+").alias("found")).collect():
        assert [tuple(s) for s in r.found] == [(m.start(), m.end(), m[0]) for m in re.finditer("ab+", r.text)]


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    spans = lambda n: [(s, s + rng.randint(1, 9)) for s in (rng.randint(0, 400) for _ in range(n))]
    rows = [(spans(a), spans(b)) for a, b in ((0, 3), (3, 0), (1, 1), (40, 30), (90, 20), (200, 12))]
    kind = "array<struct<start:int,end:int>>"
    for r in spark.createDataFrame(rows, f"a {kind}, b {kind}").select("*", apart(F.col("a"), F.col("b")).alias("free")).collect():
        assert r.free == [not any(o.start < s.end and s.start < o.end for o in r.b) for s in r.a]


@pytest.mark.parametrize("keys", [8000])
def test_many_matches_take_time_in_proportion(spark, keys):
    """The keys are made up for this test."""

    def seconds(n: int) -> float:
        text = " ".join(f"{i:016x}" for i in range(n))
        found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
        start = time.monotonic()
        row = found.select(F.size("spans").alias("n"), redact(F.col("text"), F.col("spans")).alias("clean")).first()
        assert (row.n, row.clean) == (n, " ".join(["[secret]"] * n))
        return time.monotonic() - start

    seconds(100)
    assert seconds(8 * keys) < 20 * max(seconds(keys), 0.5)
