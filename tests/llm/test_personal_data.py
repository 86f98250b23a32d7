import random
import re

from ratewise.llm.personal_data import find_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def luhn(value):
    digits = [int(c) for c in reversed(value) if c.isdigit() and c.isascii()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def known_spans(text):
    text = text or ""
    digits = lambda m: sum(c in "0123456789" for c in m[0])
    rules = [
        ("email", EMAIL, lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= digits(m) <= 19 and luhn(m[0])),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits(m) <= 15),
    ]
    return [(m.start(), i, m.end(), kind) for i, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m)]


def invented_texts(rng, n):
    """Texts with personal data that is made up for this test."""
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    parts = [
        lambda: f"write to b{number(2)}@mail.example.com",
        lambda: f"x.y@a@b.example..org@c",
        lambda: ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 9))),
        lambda: rng.choice(["", "-", " "]).join(number(4) for _ in range(4)),
        lambda: "4111 1111 1111 1111",
        lambda: f"+1 ({number(3)}) 555-{number(4)}",
        lambda: f"+{number(rng.randint(5, 18))}-",
        lambda: "𝒳é, ",
        lambda: "words between",
    ]
    return [rng.choice(["", " "]).join(rng.choice(parts)() for _ in range(rng.randint(0, 7))) for _ in range(n)]


def announced_texts(rng, n):
    """Usual phone numbers, n other numbers and, last, two unusual phone numbers, all made up for this test."""
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    usual = [lambda: f"please call +1 ({number(3)}) 555-{number(4)} today", lambda: f"my phone: +44 {number(4)} {number(6)}"]
    other = [lambda: f"order {number(8)} has left", lambda: f"they sold {number(7)} units", lambda: f"in all {number(9)} of them"]
    texts = [rng.choice(kind)() for kind in (usual, other) for _ in range(n)]
    return [*texts, "please call (212) 555-0147 today", "my phone: 0151 5550147 or later"]


def test_known_kinds_match_brute_force(spark):
    texts = [None, "", "x" * 100_000, "1" * 50_000, "1-" * 20_000, "+1" + " " * 5000, *invented_texts(random.Random(9), 400)]
    texts += announced_texts(random.Random(9), 400)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].known] == known_spans(text), text
        assert got[i].spans[: len(got[i].known)] == got[i].known
    assert any(s.kind == "likely" for r in got.values() for s in r.spans)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no data here"), (None, None)], "doc_id long, text string")
    assert [r.spans for r in find_personal_data(docs).collect()] == [[], []]
    assert find_personal_data(docs.where("doc_id > 5")).count() == 0


def test_unusual_formats_are_found_by_their_surroundings(spark):
    texts = announced_texts(random.Random(4), 600)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    likely = [[text[s.start : s.end] for s in got[i].spans if s.kind == "likely"] for i, text in enumerate(texts)]
    assert likely[-2:] == [["(212) 555-0147"], ["0151 5550147"]]
    assert not any(likely[:-2])
    assert all([tuple(s) for s in r.known] == known_spans(r.text) for r in got.values())
