import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ratewise.llm.filter_audit import audit_filters, mark_failures, removal_steps

NAMES = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"}
LABELS = "doc_id long, quality int, toxic int"


def failures(docs):
    """The letters of the filters that each row fails, found one row at a time."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [d for d, t, _ in docs if (t or "") == text and d is not None and (doc_id is None or d < doc_id)]
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        out.append(failed + "E" * bool(smaller))
    return out


def brute_force(docs, labels):
    good = {d for d, q, _ in labels if q == 1} - {None}
    toxic = {d for d, _, t in labels if t == 1} - {None}
    failed = failures(docs)
    report = {}
    for part in {lang or "" for _, _, lang in docs}:
        rows = [(d, f) for (d, _, lang), f in zip(docs, failed) if (lang or "") == part]
        by_filter = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [(d, f) for d, f in left if letter in f]
                left = [r for r in left if r not in gone]
                by_filter[letter] += len(gone)
                report[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(letter in f for _, f in rows) - len(gone),
                    sum(f == letter for _, f in rows),
                    sum(d in good for d, _ in gone),
                    sum(d in toxic for d, _ in gone),
                ]
        for (p, order, step), row in report.items():
            if p == part:
                row.append(by_filter[order[step - 1]])
    return {(*k, *v) for k, v in report.items()}


def sample():
    rng = np.random.default_rng(5)
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", plain, plain + " #", "SHOUT " * 230, "a b " * 150, plain.upper(), "é𝒳 \x0b\n A|", "x " * 99_999, plain + "\n"]
    langs = [None, "", "en", "de"]
    docs = [(int(i), texts[rng.integers(len(texts))], langs[rng.integers(4)]) for i in rng.permutation(120)]
    docs += [docs[3], docs[3], (None, plain, "en"), (None, "only here $", "en")]
    labels = [(i, int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 120, 2)]
    return docs, labels + [labels[0], (500, 1, 1), (1, None, 1), (None, 1, 1)]


def test_report_matches_running_every_order(spark):
    docs, labels = sample()
    frame = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, lang string, n long, part string")
    got = audit_filters(mark_failures(frame, spark.createDataFrame(labels, LABELS)), NAMES).collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(r) for r in got} == brute_force(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(mark_failures(docs, spark.createDataFrame([], LABELS)), NAMES).count() == 0


def test_any_filters_can_be_audited(spark):
    marked = spark.createDataFrame([("p", True, None, 3, 1, 0), ("p", True, True, 2, 0, 2)], "part string, x boolean, y boolean, n long, good long, toxic long")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant) for r in audit_filters(marked, ["x", "y"]).collect()}
    assert got == {("xy", 1): (0, 5, 0), ("xy", 2): (0, 0, 2), ("yx", 1): (3, 2, 0), ("yx", 2): (0, 3, 2)}
    with pytest.raises(ValueError):
        audit_filters(marked, [f"f{i}" for i in range(9)])


def test_removal_steps_are_the_first_failed_positions():
    positions = np.argsort(np.array([[2, 0, 1]]), axis=1).T.astype(float)
    assert removal_steps(positions)[:, 0].tolist() == [np.inf, 1, 2, 1, 0, 0, 0, 0]
