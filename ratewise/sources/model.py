"""A saved factor model: vectors per side plus the id dictionaries that name them.

``model_vectors`` holds ``side, vec_id, features`` and ``id_labels`` holds
``side, label, vec_id``. An id's vector is the row of the same side and
vec_id; labels without a vector are cold, vectors without a label cannot
be named and are left out of anything that reports ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.store import write_store

USER = "user"
PRODUCT = "product"


def side_vectors(model_vectors: DataFrame, side: str) -> DataFrame:
    """``id bigint, features array<float>`` for one side, labelled or not."""
    return model_vectors.where(F.col("side") == side).select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("features").cast("array<float>")
    )


def side_labels(id_labels: DataFrame, side: str) -> DataFrame:
    return id_labels.where(F.col("side") == side).select(
        "label", F.col("vec_id").cast("bigint").alias("id")
    )


def labelled_vectors(model_vectors: DataFrame, id_labels: DataFrame, side: str) -> DataFrame:
    """``label, id, features`` for vectors of one side that carry a label."""
    return side_labels(id_labels, side).join(side_vectors(model_vectors, side), "id")


@dataclass(frozen=True)
class FactorModel:
    """A factor model read from a vectors table and a labels table."""

    vectors: DataFrame
    labels: DataFrame
    _rows: dict = field(default_factory=dict, compare=False, repr=False)

    def labelled(self, side: str) -> DataFrame:
        return labelled_vectors(self.vectors, self.labels, side)

    def side_rows(self, side: str) -> int:
        """Vectors of one side, labelled or not: an upper bound on the labelled ones.

        Counting reads only the ``side`` column of the vectors table, once
        per side for the life of this object.
        """
        if side not in self._rows:
            self._rows[side] = self.vectors.where(F.col("side") == side).count()
        return self._rows[side]

    def names(self, side: str) -> DataFrame:
        """``id, label`` pairs of one side, from the labels table alone."""
        return side_labels(self.labels, side)

    def users(self) -> DataFrame:
        return self.labelled(USER)

    def products(self) -> DataFrame:
        return self.labelled(PRODUCT)


def save_model_bundle(model: FactorModel, path: str) -> DataFrame:
    """Write factors and dictionaries under ``path``, replacing what was there.

    Returns one row ``model_path, model_saved, model_save_error``; a failed
    save is reported in that row instead of stopping the caller.
    """
    spark = model.vectors.sparkSession
    saved, error = True, None
    try:
        model.vectors.select("side", "vec_id", "features").write.mode("overwrite").parquet(
            f"{path}/vectors"
        )
        model.labels.select("side", "label", "vec_id").write.mode("overwrite").parquet(
            f"{path}/labels"
        )
    except Exception as exc:  # the report records any failure, of any kind
        saved = False
        lines = str(exc).strip().splitlines()
        error = lines[0] if lines else type(exc).__name__
    return spark.createDataFrame(
        [(path, saved, error)], "model_path string, model_saved boolean, model_save_error string"
    )


def publish_model(model: FactorModel, store: DataFrame, path: str) -> str:
    """Publish ``model`` with its ``store`` of recommendations under ``path`` as the next release; returns its folder.

    Vectors, id dictionaries and store get a folder of their own. The release counts only once its
    number has been added to ``<path>/releases``, so readers get all of one release and never a mixture.
    """
    release = published_release(model.vectors.sparkSession, path)
    release = 0 if release is None else release + 1
    folder = f"{path}/release-{release}"
    model.vectors.select("side", "vec_id", "features").write.mode("overwrite").parquet(f"{folder}/vectors")
    model.labels.select("side", "label", "vec_id").write.mode("overwrite").parquet(f"{folder}/labels")
    write_store(store, f"{folder}/store")
    model.vectors.sparkSession.createDataFrame([(str(release),)], "value string").coalesce(1).write.mode("append").text(f"{path}/releases")
    return folder


def published_release(spark: SparkSession, path: str) -> int | None:
    """The number of the newest release under ``path``, or None before the first."""
    try:
        return spark.read.text(f"{path}/releases").agg(F.max(F.col("value").cast("long"))).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def load_model_bundle(spark: SparkSession, path: str) -> FactorModel:
    return FactorModel(spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/labels"))
