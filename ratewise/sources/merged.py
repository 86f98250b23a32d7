"""A keyed table that grows by merging: each key keeps its newest row, and readers see whole versions.

Every merge writes its rows to a new part. When ``FAN`` parts of one size class
have come together, they are merged into one part of the next class, so a
table of n merges has at most ``FAN`` parts per class and log(n) classes, and a
row is rewritten once per class. A manifest lists the parts of each
version. A merge only writes folders that neither the current version nor the one
before it uses, then writes the new manifest last. So a reader
sees a version whole or not at all, and a failed merge leaves the table as it was.

Merging is idempotent: a batch that comes twice, late or in another
order gives the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of one size class that are merged into one of the next.
FAN = 4
#: Versions that stay readable: the current one and the one before it.
VERSIONS = 2

MANIFEST_SCHEMA = "version long, parts array<struct<folder: string, class: int>>"


class MergedTable:
    """The table at ``path`` with one row per ``keys``: the one with the largest ``newest`` columns.

    Equal rows count once. If two rows agree in keys and ``newest``, the larger one of
    the remaining columns stays, so the result never depends on the order of merges.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], newest: Sequence[str]):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.newest = list(keys), list(newest)

    def _versions(self) -> list[dict]:
        """The manifests that can be read, newest first."""
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.path}/manifests/*").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return []
        found = [r.asDict(recursive=True) for r in rows if r["version"] is not None]
        return sorted(found, key=lambda v: -v["version"])

    def _newest_rows(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys and c not in self.newest]
        if not self.newest + others:
            return rows.distinct()
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.newest, *others)).alias("_row"))
        return best.select(*(c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in rows.columns))

    def _rows(self, parts: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/parts/{p['folder']}" for p in parts))

    def read(self) -> DataFrame | None:
        """The current version, or None while nothing has been merged."""
        versions = self._versions()
        if not versions or not versions[0]["parts"]:
            return None
        return self._newest_rows(self._rows(versions[0]["parts"]))

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` in as the next version; rows with the same keys are merged among themselves first."""
        versions = self._versions()
        parts = list(versions[0]["parts"]) if versions else []
        used = {p["folder"] for v in versions[:VERSIONS] for p in v["parts"]}

        def write(frame: DataFrame, size_class: int) -> dict:
            folder = next(f"part-{i:03d}" for i in range(len(used) + 1) if f"part-{i:03d}" not in used)
            used.add(folder)
            self._newest_rows(frame).write.mode("overwrite").parquet(f"{self.path}/parts/{folder}")
            return {"folder": folder, "class": size_class}

        parts.append(write(rows, 0))
        size_class = 0
        while len(same := [p for p in parts if p["class"] == size_class]) >= FAN:
            parts = [p for p in parts if p["class"] != size_class]
            size_class += 1
            parts.append(write(self._rows(same), size_class))
        version = versions[0]["version"] + 1 if versions else 0
        manifest = self.spark.createDataFrame([(json.dumps({"version": version, "parts": parts}),)], "value string")
        manifest.coalesce(1).write.mode("overwrite").text(f"{self.path}/manifests/{version % (VERSIONS + 1)}")
