"""Factor-vector arithmetic as JVM-side higher-order functions.

Products are taken in double precision and summed in index order, so a
score does not depend on where it is computed: identical vectors always
tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; exactly 1.0 for identical non-zero vectors."""
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))
