"""Find personal data in texts with column expressions only.

Four kinds have strict rules (e-mail and IP addresses, card and phone numbers).
Around them, generous generators propose spans that may overlap, and boosted
trees judge each proposal by its surroundings and its rough layout. They learn
from the proposals that the strict rules accept or refuse, but never see what
those rules ask for (digits, check digits, the plus sign, dots), so an unusual
format scores like the usual ones that stand in the same places. Half of the
proposals are held out. A proposal that the rules refuse is added where at least
PRECISION of the held-out ones with scores like its own are accepted by them.
Texts are searched once: what was found is written out, and the trees are
applied to it as one column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.llm.spans import SPAN, apart, excerpt, find_spans, given, of_kind, pieces_of

_LOCAL = "[A-Za-z0-9._%+-]"
# A match can only begin where a run of its characters does or where the match before it ended.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

NUMBERS = r"[+(]?[0-9][0-9().\x20/-]{5,38}[0-9]"
ADDRESSES = r"(?:(?<![^\s@])|\G)[^\s@]+?\x20?(?:@|\(at\)|\[at\])\x20?[^\s@]{2,64}"
PROPOSALS = "array<struct<start:int,end:int,features:array<double>>>"
SAMPLE = 20_000
PRECISION, STEP = 0.9, 50
FEATURES = ("named", "counted", "measured", "colon", "glued", "address", "brackets", "groups")
#: Words that announce personal data, in English, German, French and Spanish.
NAMED = (
    r"(?i)\b(?:e?-?mail|phone|tel|telephone|call|ring|text|fax|mobile|reach|contact|write|card|visa|ip|host|login"
    r"|telefon|anruf|kontakt|karte|appel\w*|carte|llam\w*|correo|tarjeta)\b[^0-9]{0,16}$"
)
#: Words and signs that announce other numbers, and what follows amounts.
COUNTED = r"(?i)(?:\b(?:no|nr|id|order|batch|item|part|page|isbn|invoice|version|serial|lot)\b|[#$€£])[^0-9]{0,8}$"
MEASURED = r"(?i)^\x20?(?:[%€$]|(?:kg|km|cm|mm|mb|gb|ms|units|items|pieces|people|years)\b)"
CONTEXT = 32


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` end in a right check digit."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)))

    def weigh(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (1 + i % 2)
        return n - F.when(n > 9, F.lit(9)).otherwise(F.lit(0))

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def _found(text: Column, pattern: str, *marks: str) -> Column:
    """The matches of a pattern that holds one of ``marks``; most texts have none and skip the search."""
    return F.when(reduce(lambda a, b: a | b, (F.contains(text, F.lit(m)) for m in marks)), find_spans(text, pattern)).otherwise(
        F.array().cast(SPAN)
    )


def _digits(value: Column) -> Column:
    return F.char_length(F.regexp_replace(value, "[^0-9]", ""))


def _known(text: Column) -> Column:
    """The spans that the strict rules accept, by kind and then by start."""
    small = r"^0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    ip = F.filter(
        find_spans(text, IP),
        lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(small) | part.rlike("^0+$")),
    )
    card = F.filter(
        find_spans(text, CARD),
        lambda s: F.when(_digits(s["value"]).between(13, 19), passes_luhn(s["value"])).otherwise(F.lit(False)),
    )
    phone = F.filter(_found(text, PHONE, "+"), lambda s: _digits(s["value"]).between(9, 15))
    return F.concat(
        of_kind(_found(text, EMAIL, "@"), "email", 0), of_kind(ip, "ip", 1), of_kind(card, "card", 2), of_kind(phone, "phone", 3)
    )


def _proposals(text: Column) -> Column:
    """Spans of both generators, each with the features that the trees judge."""

    def describe(s: Column, pieces: Column) -> Column:
        value = s["value"]
        before = excerpt(pieces, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"])
        after = excerpt(pieces, s["end"], s["end"] + CONTEXT)
        flag = lambda c: c.cast("double")
        features = F.array(
            flag(before.rlike(NAMED)),
            flag(before.rlike(COUNTED)),
            flag(after.rlike(MEASURED)),
            flag(before.rlike(r"[:=]\s*$")),
            flag(before.rlike(r"\w$") | after.rlike(r"^\w")),
            flag(value.rlike("@|[(\\[]at[)\\]]")),
            flag(value.rlike(r"[(][0-9]")),
            F.least(F.size(F.split(value, "[^0-9]+")), F.lit(4)).cast("double"),
        )
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), features.alias("features"))

    found = F.concat(find_spans(text, NUMBERS), _found(text, ADDRESSES, "@", "(at)", "[at]"))
    described = lambda spans: given(pieces_of(text), lambda pieces: F.transform(spans, lambda s: describe(s, pieces)))
    return given(found, lambda spans: F.when(F.size(spans) > 0, described(spans)).otherwise(F.array().cast(PROPOSALS)))


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


def _judge(found: DataFrame):
    """A function from features to whether the trees accept them; None if there is nothing to learn from."""
    examples = found.select(F.posexplode("proposals").alias("at", "p"), "apart", "digest").select(
        "p.features", (~F.get("apart", F.col("at"))).cast("double").alias("label"), F.xxhash64("digest", "at").alias("order")
    )
    held_out = F.col("order") % 2 == 0
    sample = saved(examples.where(~held_out).orderBy("order").limit(SAMPLE), "span-examples")
    if sample.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(
        sample.select("label", *(F.col("features")[i].alias(name) for i, name in enumerate(FEATURES)))
    )
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, seed=1).fit(vectors)
    roots = [(float(w), t._java_obj.rootNode()) for w, t in zip(trees.treeWeights, trees.trees, strict=True)]

    def score(features: Column) -> Column:
        return F.round(reduce(lambda a, b: a + b, (w * _tree(root, features) for w, root in roots)), 3)

    # Scores have three decimals, so a few thousand rows at most come back.
    judged = examples.where(held_out).groupBy(score(F.col("features")).alias("score"))
    right = seen = 0
    threshold = None
    for row in judged.agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
        right, seen = right + row.right, seen + row.n
        if seen >= STEP:
            if right < PRECISION * seen:
                break
            threshold, right, seen = row.score, 0, 0
    return None if threshold is None else lambda features: score(features) >= threshold


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text, known and spans.

    Both lists hold start, order, end and kind, sorted by kind as listed here
    and then by start. ``known`` has email, ip (parts up to 255), card (13 to 19
    digits with a right check digit) and phone (a plus sign and 9 to 15 digits);
    ``spans`` adds likely, the spans that only the trees accept. The trees fit
    on at most SAMPLE proposals, chosen by hash. There are no likely spans where
    the rules accept no proposal, or all, or where fewer than STEP are held out.

    Positions count code points and ends are exclusive. Null and empty texts
    have no spans. Other columns are ignored, equal rows give equal results and
    an empty table an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    searched = docs.select("doc_id", "text", _known(text).alias("known"), _proposals(text).alias("proposals"))
    own = saved(
        searched.select("*", apart(F.col("proposals"), F.col("known")).alias("apart"), F.xxhash64("text").alias("digest")),
        "personal-data",
    )
    accepts = _judge(own)
    if accepts is None:
        return own.select("doc_id", "text", "known", F.col("known").alias("spans"))
    likely = F.filter("proposals", lambda s, i: F.get("apart", i) & accepts(s["features"]))
    once = lambda spans: F.filter(spans, lambda s, i: (i == 0) | (s != F.get(spans, i - 1)))
    added = given(F.array_sort(of_kind(likely, "likely", 4)), once)
    return own.select("doc_id", "text", "known", F.concat("known", added).alias("spans"))
