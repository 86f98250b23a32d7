"""Mix the sources of a collection towards target sizes, by repeating and sampling whole texts.

Every text has an expected number of copies. Its whole part is taken for
certain; the rest, a share between 0 and 1, is its chance of one copy more.
Pareto sampling settles these chances: each text draws random odds u / (1 - u),
divides them by the odds of its share, and the texts with the lowest quotients
are taken until the source has its words. So a source's total is fixed, while
likelier texts still come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved
from ratewise.operators.joins import small_side

WORD = r"[^ \t-\r]+"
#: Slices of the ranking. Only texts in the slice where a source's words run out are sorted.
SLICES = 1 << 16
#: Texts beyond that point that may fill what is still missing from a source.
FILLERS = 2


def share_out(rows: DataFrame, total: str, weight: str, cap: str, within: str) -> DataFrame:
    """``rows`` with ``share``, each row's part of ``total`` by ``weight``, with what exceeds ``cap`` shared out again.

    That is the smaller of the cap and weight x level, with one level for all rows
    that agree in ``within``. With the rows sorted by cap / weight, a row's own level
    is what the rows before it leave over when they take their caps, per weight;
    the level for all is the largest of them.
    """
    ordered = Window.partitionBy(within).orderBy(F.try_divide(cap, weight))
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    left = F.col(total) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = rows.withColumn("level", F.try_divide(left, F.sum(weight).over(after)))
    share = F.least(cap, F.max("level").over(Window.partitionBy(within)) * F.col(weight))
    return levels.withColumn("share", F.coalesce(share, F.lit(0.0))).drop("level", total, weight, cap)


def source_targets(sources: DataFrame, weights: Sequence[int], growth: float, most: float) -> DataFrame:
    """(key, source_size, target): how many words the mix should take from each source.

    In code-point order, a null last, the sources weigh as ``weights`` says, over
    and over. Together they get ``growth`` times all words, none more than
    ``most`` times its own. ``sources`` has one row each, which one task sorts.
    """
    everything = Window.partitionBy("all")
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = (
        sources.withColumn("all", F.lit(0))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))
        .withColumn("total", growth * F.sum("source_size").over(everything))
        .withColumn("cap", most * F.col("source_size"))
    )
    return share_out(rows, "total", "weight", "cap", "all").select("key", "source_size", F.col("share").alias("target"))


def _expected_copies(classes: DataFrame, targets: DataFrame, most: float, tilt: float) -> DataFrame:
    """``targets`` by length class, with the ``copies`` that a text of that length should get."""
    rows = (
        classes.join(targets, "key")
        .withColumn("total", F.col("target"))
        .withColumn("weight", F.col("words") * F.pow(F.lit(2.0), -tilt * F.col("length_class")))
        .withColumn("cap", most * F.col("words"))
    )
    copies = F.least(F.lit(most), F.coalesce(F.try_divide("share", "words"), F.lit(0.0)))
    return share_out(rows, "total", "weight", "cap", "key").withColumn("copies", copies).drop("words", "share")


def _draw(texts: DataFrame, expected: DataFrame) -> DataFrame:
    """The texts with their ``certain`` copies and their ``rank``, from 0 to 1, for one copy more.

    The rank is null where no chance is left over. It depends on the row alone, so reruns agree.
    """
    u = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(2.0**53)
    chance = F.col("copies") - F.col("certain")
    quotient = u / (1 - u) * (1 - chance) / chance
    return (
        texts.join(expected, ["key", "length_class"])
        .withColumn("certain", F.floor("copies"))
        .withColumn("rank", F.when(chance > 0, quotient / (1 + quotient)))
        .withColumn("slice", F.floor(F.col("rank") * SLICES))
    )


def _borders(drawn: DataFrame, n_sources: int) -> DataFrame:
    """(key, last, gap): the rank up to which a source's texts are taken, and the words still missing then.

    Counts of each slice of the ranking show where the words run out; only the texts of that slice are sorted.
    """
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        drawn.groupBy("key", "target", "slice")
        .agg(F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"))
        .withColumn("open", F.col("target") - F.sum("sure").over(Window.partitionBy("key")))
        .where("slice is not null")
        .withColumn("passed", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    )
    border = slices.where("passed <= open").groupBy("key").agg(F.max(F.struct("slice", "passed", "open")).alias("border"))
    upto = Window.partitionBy("key").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    reach = F.col("border.passed") + F.sum("size").over(upto)
    fits = F.col("reach") <= F.col("border.open")
    return (
        drawn.join(small_side(border, rows=n_sources), "key")
        .where("slice = border.slice")
        .withColumn("reach", reach)
        .groupBy("key", "border")
        .agg(F.max(F.when(fits, F.col("rank"))).alias("last"), F.max(F.when(fits, F.col("reach"))).alias("reach"))
        .select(
            "key",
            F.coalesce("last", F.col("border.slice") / SLICES).alias("last"),
            (F.col("border.open") - F.coalesce("reach", "border.passed")).alias("gap"),
            F.array().cast("array<long>").alias("fillers"),
        )
    )


def _one_more(drawn: DataFrame, borders: DataFrame, n_sources: int) -> DataFrame:
    """``borders`` with one more text per source, the one that best fills the gap, if any makes it smaller."""
    off = F.abs(F.col("size") - F.col("gap"))
    best = (
        drawn.join(small_side(borders, rows=n_sources), "key")
        .where((F.col("rank") > F.col("last")) & ~F.array_contains("fillers", F.col("draw")) & (off < F.abs("gap")))
        .groupBy("key")
        .agg(F.min(F.struct(off.alias("off"), "rank", "size", "draw")).alias("best"))
    )
    return borders.join(best, "key", "left").select(
        "key",
        "last",
        (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
        F.when(F.col("best").isNull(), F.col("fillers")).otherwise(F.array_append("fillers", F.col("best.draw"))).alias("fillers"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    growth: float = 1.5,
    most: float = 2.0,
    tilt: float = 0.1,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each text the mix takes.

    ``size`` counts a text's words, runs of anything but ASCII white space; a null
    text has none. Targets come from ``source_targets``; a null source is a source
    of its own, other than the empty one. ``taken`` is the size times the copies
    taken. Within a source, longer texts are repeated less: the expected copies fall
    with the length, rounded down to a power of two, to the power ``tilt``. Rows that
    share doc_id, source and size are drawn one by one and each returned. What a
    source takes misses its target by less than its shortest spare text could
    mend; texts are never cut. The result depends on the rows alone, not on their
    order. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    texts = (
        documents.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("key"), size.alias("size"))
        .groupBy("doc_id", "source", "key", "size")
        .agg(F.count("*").alias("n"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .withColumn("draw", F.xxhash64("doc_id", "key", "size", "copy"))
        .withColumn("length_class", F.char_length(F.bin("size")))
        .drop("n", "copy")
    )
    texts = saved(texts, "sizes")
    classes = saved(texts.groupBy("source", "key", "length_class").agg(F.sum("size").alias("words")), "length-classes")
    sources = classes.groupBy("source", "key").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, growth, most)
    expected = saved(_expected_copies(classes.drop("source"), targets, most, tilt), "expected-copies")
    n_rows = expected.count()
    drawn = _draw(texts, small_side(expected, rows=n_rows))
    borders = saved(_borders(drawn, n_rows), "borders")
    for _ in range(FILLERS):
        borders = saved(_one_more(drawn, borders, n_rows), "borders")
    extra = (F.col("rank") <= F.col("last")) | F.array_contains("fillers", F.col("draw"))
    copies = F.col("certain") + F.coalesce(extra, F.lit(False)).cast("long")
    return drawn.join(small_side(borders, rows=n_rows), "key", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )
