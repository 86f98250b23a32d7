"""Records of large CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark reads such a file in one task, because a line break inside quotes doesn't end
a record and a task that starts in the middle can't tell. The number of quotes before
it can: after an odd number it starts inside a quoted field. So one pass counts the
quotes of each block, a running sum gives each block's start, and a second
pass cuts the blocks at true record ends. Records that cross blocks are put
together from their pieces. Spark's own CSV parser then reads each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import shared_root

#: What a piece of text is: a whole record, the end of one that began in an earlier block, its beginning, or neither.
WHOLE, END, BEGINNING, MIDDLE = range(4)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    return spark.read.option("lineSep", "\n").text(path).select("value", *place)


def _blocks(lines: DataFrame) -> DataFrame:
    """(file, start, block, inside, closed): whether each block starts inside quotes, and whether its file's quotes pair up."""
    quotes = F.char_length("value") - F.char_length(F.translate("value", '"', ""))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        lines.groupBy("file", "start")
        .agg(F.sum(quotes).alias("quotes"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
        .withColumn("closed", F.sum("quotes").over(Window.partitionBy("file")) % 2 == 0)
        .withColumn("block", F.monotonically_increasing_id())
        .drop("quotes")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each block as pieces (block, kind, first, record); a block's lines come in order."""
    block, inside, kind, first, held = None, False, WHOLE, False, []

    def row(kind: int, text: list[str]) -> tuple:
        return block, kind, first, "\n".join(text)

    def rest() -> list[tuple]:
        """What is left at the end of a block: a record without its end."""
        return [row(MIDDLE if kind == END else BEGINNING, held)] if held else []

    for batch in batches:
        out = []
        ids = batch["block"].to_numpy()
        odd = pc.count_substring(batch["value"], '"').to_numpy() % 2 == 1
        lines = batch["value"].to_pylist()
        borders = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for lo, hi in zip(borders, borders[1:]):
            if lo == hi:
                continue
            if ids[lo] != block:
                out += rest()
                block, inside, held = int(ids[lo]), batch["inside"][lo].as_py(), []
                first, kind = batch["start"][lo].as_py() == 0, END if inside else WHOLE
            open_after = np.logical_xor.accumulate(np.append(inside, odd[lo:hi]))[1:]
            begin = lo
            for end in (np.flatnonzero(~open_after) + lo + 1).tolist():
                out.append(row(kind, held + lines[begin:end]))
                begin, held, kind, first = end, [], WHOLE, False
            held += lines[begin:hi]
            inside = bool(open_after[-1])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["block", "kind", "first", "record"])
    if last := rest():
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*last)], ["block", "kind", "first", "record"])


def _joined(pieces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Records that cross blocks, from their pieces: a beginning, whole blocks between, and an end."""
    along = Window.partitionBy("file").orderBy("start", F.col("kind") == BEGINNING)
    numbered = pieces.join(F.broadcast(blocks.select("block", "file", "start")), "block").withColumn(
        "number", F.sum((F.col("kind") == BEGINNING).cast("int")).over(along)
    )
    parts = F.sort_array(F.collect_list(F.struct("start", F.col("kind") == BEGINNING, "record")))
    return numbered.groupBy("file", "number").agg(
        F.max("first").alias("first"), F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record")
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """(record, first) for every record of the CSV files at ``path``; ``first`` marks the first record of each file.

    Blank lines between records are left out, and so is a carriage return at a record's end. Fields that
    hold quotes must be quoted, with inner quotes doubled. None if some file's quotes don't pair up. A missing path is an error.
    """
    shared_root(spark)
    lines = _lines(spark, path)
    blocks = _blocks(lines).checkpoint()
    if not blocks.where("not closed").isEmpty():
        return None
    # One row per block of input (128 MB by default). A line whose block is unknown means that the files changed.
    known = F.broadcast(blocks.select("file", "start", "block", "inside"))
    placed = lines.join(known, ["file", "start"], "left").select(
        F.coalesce("block", F.raise_error(F.lit("the CSV files or their splits changed while being read")).cast("long")).alias("block"),
        "inside",
        "start",
        "value",
    )
    pieces = placed.mapInArrow(_cut, "block long, kind long, first boolean, record string")
    whole = pieces.where(F.col("kind") == WHOLE).select("record", "first")
    records = whole
    if blocks.where("inside").count():
        records = whole.unionByName(_joined(pieces.where(F.col("kind") != WHOLE), blocks).select("record", "first"))
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where(F.trim("record") != "")
