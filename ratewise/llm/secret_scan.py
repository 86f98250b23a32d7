"""Find credentials in texts with column expressions only.

Known shapes are found by pattern. Other random-looking strings are found by
their Shannon entropy over a sliding window. Moving the window by one character
changes two character counts, so the sum behind the entropy is updated from
those two instead of being taken anew. How much entropy is suspicious depends
on the characters in use: sixteen hex digits can't reach what mixed letters do.
An allow list suppresses identifiers that look random but are no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.spans import excerpt, find_spans, given, of_kind, outside, pieces_of, running

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?+[A-Za-z0-9+/_.=-]++"""
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?+"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
#: Long runs of key characters with a letter and a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
)
WINDOW = 20
#: Least bits a character, by the first class that holds the whole string.
ENTROPY_BY_CLASS = ((r"^[0-9a-fA-F-]+$", 3.1), (r"^([^A-Z]+|[^a-z]+)$", 3.6), (r"", 3.8))
#: UUIDs, dated or numbered names of plain words, and paths.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"
    r"|^(?:[A-Za-z]{2,}+|[0-9]{1,8}+)(?:[_/=+-]++(?:[A-Za-z]{2,}+|[0-9]{1,8}+))++$"
)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row; null if there are fewer."""
    overlap = lambda pieces: F.transform(
        pieces,
        lambda p, i: F.when(i > 0, F.concat(F.right(F.get(pieces, i - 1), F.lit(window - 1)), p)).otherwise(p),
    )
    joined = given(F.regexp_extract_all(text, F.lit(r".{1,200}+"), F.lit(0)), overlap)
    count = lambda part, char: F.char_length(part) - F.char_length(F.replace(part, char, F.lit("")))
    weigh = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def best_of(piece: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            held = F.substring(piece, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
            leaving = F.when(i > window, F.left(held, F.lit(1))).otherwise(F.lit(""))
            gone = F.when(i > window, count(held, leaving)).otherwise(F.lit(0))
            kept = F.when(i > window, F.substring(held, F.lit(2), F.lit(window - 1))).otherwise(held)
            there = count(kept, F.substring(piece, i, F.lit(1)))
            total = state["total"] - weigh(gone) + weigh(gone - 1) + weigh(there + 1) - weigh(there)
            bits = F.when(i >= window, F.log2(F.lit(float(window))) - total / window)
            return F.struct(total.alias("total"), F.greatest(state["best"], bits).alias("best"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.char_length(piece)), start, slide, lambda s: s["best"])

    return F.array_max(F.transform(joined, best_of))


def _looks_random(value: Column) -> Column:
    least = F.lit(None)
    for pattern, bits in reversed(ENTROPY_BY_CLASS):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(value.rlike(ALLOWED), F.lit(False)).otherwise(highest_entropy(value) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text, known and spans.

    Both are lists of start, order, end and kind, sorted by start and then by
    kind as listed here: ``known`` has assign (a name such as token given a
    value of 12 characters or more), access (access key ids) and hex (16 or more
    hex digits); ``spans`` adds random (high entropy outside all those).
    Positions count code points and ends are exclusive. Null and empty texts
    have no spans. Other columns are ignored, equal rows give equal results and
    an empty table an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        find_spans(text, ASSIGNMENT),
        lambda s: F.char_length(F.regexp_replace(s["value"], ASSIGNED_VALUE, "")) >= 12,
    )
    known = F.concat(
        of_kind(assigned, "assign", 0),
        of_kind(find_spans(text, ACCESS_KEY), "access", 1),
        of_kind(find_spans(text, HEX), "hex", 2),
    )
    found = docs.select("doc_id", "text", F.array_sort(known).alias("known"), find_spans(text, CANDIDATE).alias("other"))
    random = F.filter(outside(F.col("other"), F.col("known")), lambda s: _looks_random(s["value"]))
    return found.select(
        "doc_id", "text", "known", F.array_sort(F.concat("known", of_kind(random, "random", 3))).alias("spans")
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, and spans that overlap as one, replaced by ``mark``."""

    def cut(pieces: Column, ends: Column) -> Column:
        """The text before each span that doesn't begin inside an earlier one, and what follows the last."""
        after = lambda i: F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
        before = F.transform(
            spans,
            lambda s, i: F.when(
                s["start"] >= after(i), F.concat(excerpt(pieces, after(i), s["start"]), F.lit(mark))
            ).otherwise(""),
        )
        return F.concat(F.array_join(before, ""), excerpt(pieces, F.element_at(ends, -1), F.char_length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    whole = given(pieces_of(text), lambda pieces: given(ends, lambda e: cut(pieces, e)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
