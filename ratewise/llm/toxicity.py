"""Score texts for toxicity with a weighted grammar of finite-state transducers.

A first transducer reads words and writes symbols: insult, threat, target,
negation, report or nothing. Three more are composed with it: they mark the
insults and threats that are negated ("not an idiot"), reported ("he called
them ...") or aimed at someone ("you ..."). A clause is scored by the marked
symbols that come out, and a text by its clauses.

The word lists below are a start. Labelled texts add the insults that readers
objected to, as word stems in any language, and the weight of each mark.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved

#: Stems of common insults and threats, and words that set the context, in four languages.
INSULTS = ("idiot", "moron", "stupid", "imbecil", "imbécil", "dummkopf", "trottel", "connard", "crétin", "estúpid")
THREATS = ("kill", "murder", "strangle", "umbring", "erschlag", "tuerai", "mataré")
TARGETS = ("you", "your", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "usted", "they", "them")
NEGATIONS = ("not", "never", "no", "nicht", "kein", "nie", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

#: At most so many labelled texts of each class are learnt from, chosen by hash.
SAMPLE = 8_000
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
#: Stems are chosen until each toxic text holds so many of them, or no more are to be had.
STEMS_PER_TEXT = 4
CANDIDATE_STEMS = 5_000
FEATURES = ("plain", "negated", "reported", "aimed", "threat")

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]")
_NEGATION_REACH = 3


class Transducer:
    """Rewrites symbols by state: ``arcs[state, symbol] = (next state, symbol written)``.

    A symbol is a frozen set of marks. Arcs are tried for each mark of the
    symbol and then for any symbol (None); without an arc the symbol passes.
    """

    def __init__(self, arcs: dict[tuple[int, str | None], tuple[int, str | None]]):
        self.arcs = arcs

    def step(self, state: int, symbol: frozenset[str]) -> tuple[int, frozenset[str]]:
        for mark in (*sorted(symbol), None):
            if (state, mark) in self.arcs:
                after, added = self.arcs[state, mark]
                return after, symbol | {added} if added else symbol
        return state, symbol


def _marker(trigger: str, mark: str, reach: int | None = None) -> Transducer:
    """Marks insults and threats after ``trigger``: within ``reach`` words, or to the clause's end."""
    last = reach or 1
    arcs: dict = {(state, trigger): (last, None) for state in range(last + 1)}
    for state in range(1, last + 1):
        after = state - 1 if reach else state
        arcs |= {(state, "insult"): (after, mark), (state, "threat"): (after, mark), (state, None): (after, None)}
    return Transducer(arcs)


class Composed:
    """The composition of transducers: each reads what the one before it writes."""

    def __init__(self, *parts: Transducer):
        self.parts = parts
        self.known: dict = {}

    def run(self, symbols: Iterable[frozenset[str]]) -> Iterator[frozenset[str]]:
        states = (0,) * len(self.parts)
        for symbol in symbols:
            if (states, symbol) not in self.known:
                after, out = [], symbol
                for part, state in zip(self.parts, states, strict=True):
                    state, out = part.step(state, out)
                    after.append(state)
                self.known[states, symbol] = tuple(after), out
            states, out = self.known[states, symbol]
            yield out


class Grammar:
    def __init__(self, insults: Iterable[str]):
        self.stems = {"insult": set(insults), "threat": set(THREATS)}
        self.words = {
            **dict.fromkeys(TARGETS, frozenset({"target"})),
            **dict.fromkeys(NEGATIONS, frozenset({"negation"})),
            **dict.fromkeys(REPORTS, frozenset({"report"})),
        }
        self.marks = Composed(
            _marker("negation", "negated", _NEGATION_REACH), _marker("report", "reported"), _marker("target", "aimed")
        )
        self.finder = ahocorasick.Automaton()
        for stem in self.stems["insult"] | self.stems["threat"]:
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def _symbol(self, word: str) -> frozenset[str]:
        if word in self.words:
            return self.words[word]
        starts = {word[:n] for n in range(3, len(word) + 1)}
        return frozenset(kind for kind, stems in self.stems.items() if starts & stems)

    def features(self, text: str) -> list[float]:
        """How many insults and threats of each kind the text's clauses hold, up to three."""
        lowered, counts, done = text.lower(), Counter(), -1
        for end, length in self.finder.iter(lowered):
            start = end - length + 1
            if start < done or (start and lowered[start - 1].isalpha()):
                continue
            last = max(done, 0)  # nothing before the last clause's end needs to be searched again
            before = max(last, *(lowered.rfind(c, last, start) + 1 for c in ".!?;\n"))
            after = _CLAUSE_END.search(lowered, end)
            done = after.start() if after else len(lowered)
            for symbol in self.marks.run(self._symbol(w) for w in _WORD.findall(lowered, before, done)):
                if "insult" in symbol or "threat" in symbol:
                    counts["threat" if "threat" in symbol else "plain"] += 1
                    counts.update(symbol & {"negated", "reported", "aimed"})
        return [min(counts[name], 3.0) for name in FEATURES]


def _stems_of(text: str) -> set[str]:
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= STEM_LENGTHS[0]}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other texts of the batch each stem begins a word."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            counts[toxic.as_py()].update(_stems_of(text.as_py()))
        stems = [*{*counts[0], *counts[1]}]
        yield pa.record_batch(
            {
                "stem": pa.array(stems, pa.string()),
                "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
                "other": pa.array([counts[0][s] for s in stems], pa.int64()),
            }
        )


def _learn_insults(sample: DataFrame) -> list[str]:
    """Few stems that tell the toxic texts of the sample from the others, none the start of another."""
    n = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_other = n.get(1, 0), n.get(0, 0)
    if not n_toxic or not n_other:
        return []
    support = max(3, n_toxic // 200)
    counted = (
        sample.select("text", "toxic")
        .mapInArrow(_count_stems, "stem string, toxic long, other long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= support) & (F.col("toxic") / n_toxic >= 20 * F.col("other") / n_other))
    )
    candidates = {r.stem for r in counted.orderBy(F.desc("toxic"), "stem").limit(CANDIDATE_STEMS).collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems = [sorted(_stems_of(text.as_py()) & candidates) for text in batch.column("text")]
            yield pa.record_batch({"stems": pa.array(stems, pa.list_(pa.string()))})

    left: dict[str, set[int]] = defaultdict(set)
    texts = sample.where("toxic = 1").select("text").mapInArrow(held, "stems array<string>").collect()
    for i, row in enumerate(texts):
        for stem in row.stems:
            left[stem].add(i)
    chosen: list[str] = []
    needs = Counter({i: STEMS_PER_TEXT for i in range(len(texts))})
    while left:
        open_texts = {stem: sum(needs[i] > 0 for i in held_by) for stem, held_by in left.items()}
        best = max(left, key=lambda s: (open_texts[s], len(s), s))
        if open_texts[best] < 2:
            break
        chosen.append(best)
        needs.subtract(left[best])
        left = {s: held_by for s, held_by in left.items() if not s.startswith(best) and not best.startswith(s)}
    return chosen


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of up to SAMPLE labelled texts of each class, most near copies left out.

    Copies with small changes mostly share the least-hashed of their long words.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    ids = usable.where("toxic = 1").orderBy(order).limit(SAMPLE).union(usable.where("toxic = 0").orderBy(order).limit(SAMPLE))
    long_words = F.filter(F.split("text", r"\s+"), lambda w: F.char_length(w) >= 10)
    family = F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    return (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(ids), "doc_id")
        .withColumn("family", family)
        .dropDuplicates(["family", "toxic"])
        .select("text", "toxic")
    )


def _emit_features(stems: list[str], others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            features = [grammar.features(t.as_py() or "") for t in batch.column("text")]
            columns = {name: batch.column(name) for name in others}
            yield pa.record_batch({**columns, "features": pa.array(features, pa.list_(pa.float64()))})

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id and score, the chance from 0 to 1 that the text is toxic.

    ``labels`` names the texts to learn from: doc_id and toxic (0 or 1). They are
    texts of ``examples`` if given and otherwise of ``docs``. Nothing
    but the text decides a score. Null and empty texts score as texts without
    insults. Labels that are null or belong to no text are ignored; if a doc_id
    repeats, one label of 1 is enough. Without labelled texts of both classes,
    any insult or threat of the starting lists makes a text toxic. Other columns
    are ignored, equal texts score alike, and an empty table gives an empty
    result.
    """
    sample = saved(_sample(docs if examples is None else examples, labels), "toxicity-sample")
    stems = sorted({*INSULTS, *_learn_insults(sample)})
    examples = saved(
        sample.mapInArrow(_emit_features(stems, ["toxic"]), "toxic int, features array<double>"), "toxicity-features"
    )
    if examples.select("toxic").distinct().count() == 2:
        n_toxic, n = examples.where("toxic = 1").count(), examples.count()
        weighed = examples.select(
            F.col("toxic").cast("double").alias("label"),
            array_to_vector("features").alias("features"),
            F.when(F.col("toxic") == 1, n / (2 * n_toxic)).otherwise(n / (2 * (n - n_toxic))).alias("weight"),
        )
        model = LogisticRegression(regParam=0.001, weightCol="weight").fit(weighed)
        weights, offset = model.coefficients.toArray().tolist(), float(model.intercept)
    else:
        weights, offset = [4.0, -1.0, -1.0, 1.0, 4.0], -2.0
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>"
    found = docs.select("doc_id", "text").mapInArrow(_emit_features(stems, ["doc_id"]), schema)
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(offset))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
