"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the columns a and b of ``edges``.

    The component is its smallest id. Every round, ids take the smallest label
    among their neighbours and then their label's label, which halves the
    distance to the smallest id; the rounds end when no label changes. Each
    round's labels are written out, so lost executors cost one round at most.
    """
    links = saved(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = saved(
        links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")),
        "components",
    )
    while True:
        nearest = (
            links.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        hooked = labels.join(nearest, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        further = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        after = saved(
            hooked.join(further, "to").select("id", "old", F.least("to", "further").alias("component")), "components"
        )
        labels = after.select("id", "component")
        if after.where("old <> component").isEmpty():
            return labels
