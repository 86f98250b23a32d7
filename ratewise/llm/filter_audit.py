"""Which filter of a chain removes a text, for every order in which the chain may run.

A text that fails several filters is removed by the first of them to run. What
a filter removes therefore depends on its place, and two filters may do the
same work twice. All of that follows from how many texts fail each set of
filters: Spark counts those sets, and small matrices give the removals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved

MOST_FILTERS = 8
WORD = r"[^ \t-\r]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Four conditions under which a text is unfit, by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "shouting": 100 * capitals.cast("long") > 3 * F.char_length(text),
        "symbols": text.rlike(r"[#$%&*|]"),
    }


def mark_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, short, repetitive, shouting, symbols, copy, n, good, toxic): texts counted by what they fail.

    ``part`` is the language, empty for null. A text is a ``copy`` if a row with
    a smaller doc_id holds the same text, null and empty texts being the same; a
    null doc_id counts as larger than all others, and rows that share doc_id and
    text aren't copies of each other. ``good`` and ``toxic`` count the texts that
    ``labels`` marks so; of repeated labels, one is enough. Texts without a label or a doc_id
    count as neither. Only digests of the texts are shuffled.
    """
    failures = quality_failures(F.col("text"))
    rows = documents.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        *(c.alias(name) for name, c in failures.items()),
    )
    rows = saved(rows.groupBy(rows.columns).agg(F.count("*").alias("n")), "failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "same")
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("bad")
    )
    original = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first"))
    marked = rows.join(first, original, "left").join(known, F.col("doc_id") == F.col("labelled"), "left")
    return marked.groupBy("part", *failures, F.col("same").isNull().alias("copy")).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("bad")), F.lit(0)).alias("toxic"),
    )


def removal_steps(positions: np.ndarray) -> np.ndarray:
    """steps[s, o]: the position of the first filter in order o that set s of filters fails.

    ``positions[f, o]`` is the place of filter f in order o. Set s holds the
    filters whose bits are set in s; the empty set is never removed (infinity).
    This is the min-plus product of the sets' masks, 0 for a failed filter and
    infinity for a passed one, with the positions.
    """
    n, orders = positions.shape
    failed = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    masks = np.where(failed == 1, 0.0, np.inf)
    steps = np.full((1 << n, orders), np.inf)
    for f in range(n):
        np.minimum(steps, masks[:, f, None] + positions[f], out=steps)
    return steps


def _audit(counts: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """The report's columns for one part, each of shape (orders, filters).

    ``counts[:, s]`` holds the texts that fail set s: all, good and toxic ones.
    ``orders[o]`` lists the filters of order o.
    """
    n_orders, n = orders.shape
    steps = removal_steps(np.argsort(orders, axis=1).T.astype(float))
    sets, at = np.nonzero(np.isfinite(steps))
    cell = at * n + steps[sets, at].astype(int)
    removed, good, toxic = np.zeros((3, n_orders * n), np.int64)
    for lost, weight in zip((removed, good, toxic), counts):
        np.add.at(lost, cell, weight[sets])
    removed = removed.reshape(n_orders, n)
    has = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    failing = counts[0] @ has
    by_filter = np.zeros(n, np.int64)
    np.add.at(by_filter, orders, removed)
    return {
        "kept": counts[0].sum() - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": failing[orders] - removed,
        "unique_fails": counts[0][1 << orders],
        "good_lost": good.reshape(n_orders, n),
        "toxic_lost": toxic.reshape(n_orders, n),
        "shapley": by_filter[orders],
    }


def audit_filters(marked: DataFrame, filters: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step: what the filter at that step does there.

    ``marked`` has the columns ``part``, ``n``, ``good``, ``toxic`` and one true or
    false column per filter, true for texts that fail it (null: they pass);
    ``filters`` lists those columns, or maps them to single-letter names.
    All orders of up to eight filters are given. ``removed`` counts the texts
    that the step takes away, ``kept`` those left after it, ``redundant`` those
    that fail its filter but were gone before, ``unique_fails`` those that fail no
    other filter, ``good_lost`` and ``toxic_lost`` the labelled ones among the
    removed, and ``shapley`` all that the filter removes over all orders. An empty
    table gives no rows.
    """
    names = dict(filters) if isinstance(filters, Mapping) else {f: f for f in filters}
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be audited, not {len(names)}")
    orders = np.array(list(permutations(range(len(names)))))
    labels = ["".join(np.array(list(names.values()))[o]) for o in orders]
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def report(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for part, sets in zip(batch["part"], batch["sets"]):
                counts = np.zeros((3, 1 << len(names)), np.int64)
                for s in sets:
                    counts[:, s["failed"]] += (s["n"], s["good"], s["toxic"])
                found = _audit(counts, orders)
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": np.repeat(labels, len(names)),
                        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(labels)),
                        **{m: found[m].ravel() for m in measures},
                    }
                )

    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(names)), F.lit(0))
    sets = marked.groupBy("part", failed.alias("failed")).agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures)
    return parts.mapInPandas(report, schema)
