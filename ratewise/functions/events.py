"""The review event: four nullable fields carried as one JSON object.

Batch and stream share this schema. ``time`` is a bigint so that
millisecond values and times after 2038 survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_FIELDS = ("user_id", "product_id", "score", "time")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("score", T.IntegerType(), True),
        T.StructField("time", T.LongType(), True),
    ]
)


def _is_not_text(text: Column, field: str, value: Column) -> Column:
    """Whether the JSON value behind ``value`` is a boolean, object or array, and not a string that reads like one."""
    read = lambda kind: F.from_json(text, f"{field} {kind}")[field].isNotNull()
    looks_so = F.coalesce(value.rlike(r"^(true|false)$|^\s*[\[{]"), F.lit(False))
    return F.when(looks_so, read("boolean") | read("map<string,string>") | read("array<string>")).otherwise(F.lit(False))


def parse_event_json(text: Column) -> Column:
    """Parse JSON text (or UTF-8 bytes) into the event struct.

    Anything but a single JSON object gives a struct of nulls: nulls, arrays,
    malformed text, and objects with something behind them. A mistyped field is
    null on its own; a number in a string field becomes its text.
    """
    text = text.cast("string")
    # JSON readers stop after the first value. Behind the text, an end mark shows that nothing else is there;
    # it holds the text's own hash, which the text cannot bring along.
    marked = T.ArrayType(T.StructType([*EVENT_SCHEMA.fields, T.StructField("_end", T.LongType())]))
    end = F.xxhash64(text)
    closed = F.concat(F.lit("["), text, F.lit(',{"_end":'), end.cast("string"), F.lit("}]"))
    values = F.from_json(closed, marked, {"allowSingleQuotes": "false"})
    single = F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1))["_end"] == end), F.lit(False))
    event = F.get(values, F.lit(0))

    def field(name: str) -> Column:
        usable = single
        if isinstance(EVENT_SCHEMA[name].dataType, T.StringType):
            usable = single & ~_is_not_text(text, name, event[name])
        return F.when(usable, event[name]).alias(name)

    return F.struct(*(field(name) for name in EVENT_FIELDS))


def encode_event_json(
    user_id: Column, product_id: Column, score: Column, time: Column
) -> Column:
    """UTF-8 JSON payload with exactly the four event fields, nulls included."""
    body = F.struct(
        user_id.cast("string").alias("user_id"),
        product_id.cast("string").alias("product_id"),
        score.cast("int").alias("score"),
        time.cast("bigint").alias("time"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def event_outcome(user_id: Column, product_id: Column, score: Column, time: Column) -> Column:
    """'complete' when all four fields are set, 'empty' when none is, else 'partial'."""
    fields = [user_id, product_id, score, time]
    all_set = fields[0].isNotNull()
    none_set = fields[0].isNull()
    for f in fields[1:]:
        all_set = all_set & f.isNotNull()
        none_set = none_set & f.isNull()
    return F.when(all_set, F.lit("complete")).when(none_set, F.lit("empty")).otherwise(F.lit("partial"))
