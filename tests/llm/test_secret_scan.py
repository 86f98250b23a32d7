import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm.secret_scan import find_secrets, highest_entropy, redact

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def known_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def invented_texts(rng):
    """Texts with credentials that are made up for this test."""
    key = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    parts = [
        lambda: f'token = "{key("0123456789abcdef", rng.randint(8, 40))}"',
        lambda: f"API_KEY:{key(string.ascii_letters + '+/=', rng.randint(10, 14))}",
        lambda: "AKIA" + key(string.ascii_uppercase, rng.randint(12, 16)),
        lambda: "token: token=abcdefghijklmnop",
        lambda: "passwort 𝒳é 'secret' = 'x'",
        lambda: key("0123456789abcdef", rng.randint(14, 18)),
        lambda: "\n",
    ]
    return [rng.choice(["", "é "]).join(rng.choice(parts)() for _ in range(rng.randint(0, 8))) for _ in range(300)]


def test_known_shapes_match_brute_force(spark):
    texts = [None, "", "token" + " " * 5000, "a" * 100_000, "-".join(["AKIA" + "A" * 20] * 300), *invented_texts(random.Random(6))]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    got = {r.doc_id: r for r in find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].known] == known_spans(text)
        assert set(got[i].known) <= set(got[i].spans)


def test_entropy_matches_each_window(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("abcdefXYZ0123"[: rng.randint(1, 13)]) for _ in range(n)) for n in (5, 20, 21, 60, 450, 1000)]

    def bits(part):
        return -sum(c / len(part) * math.log2(c / len(part)) for c in Counter(part).values())

    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", highest_entropy(F.col("text")))
    for i, got in rows.collect():
        best = max((bits(texts[i][j : j + 20]) for j in range(len(texts[i]) - 19)), default=None)
        assert got == (pytest.approx(best, abs=1e-9) if best is not None else None)


def test_random_strings_and_the_allow_list(spark):
    """The keys are made up for this test."""
    texts = {
        "key Zx81kQpR7vLm2NtY5wJc0HsB ok": 1,
        "id 123e4567-e89b-42d3-a456-426614174000": 0,
        "see release-notes-2024-12-31-final-version": 0,
        "an extraordinarilylongwordwithoutdigits": 0,
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa1": 0,
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.text: [s.kind for s in r.spans if s.kind == "random"] for r in find_secrets(docs).collect()}
    assert {t: len(k) for t, k in got.items()} == texts


def test_redaction_and_empty_tables(spark):
    """The token is made up for this test."""
    docs = spark.createDataFrame([(1, 'é token = "0123456789abcdef0123" end'), (2, "clean"), (3, None)], "doc_id long, text string")
    found = find_secrets(docs)
    out = [r[0] for r in found.orderBy("doc_id").select(redact(F.col("text"), F.col("spans"))).collect()]
    assert out == ['é [secret]" end', "clean", None]
    assert find_secrets(docs.where("doc_id > 5")).count() == 0
