"""Ranking products for users (and users for products) from a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.fold_in import fold_in_users
from ratewise.operators.joins import small_side
from ratewise.operators.numbering import number_rows
from ratewise.operators.topk import top_k
from ratewise.sources.model import PRODUCT, USER, FactorModel, side_vectors

NEW_USER_SCHEMA = (
    "user_id string, ratings long, recommendations array<struct<rank: int, product_id: string, predicted_score: double>>"
)


def recommend_top_n(model_vectors: DataFrame, n: int = 5) -> DataFrame:
    """For every user vector, the ``n`` best product vectors by dot product.

    All vectors take part, labelled or not; ties go to the smaller product id.
    """
    top = top_k(side_vectors(model_vectors, USER), side_vectors(model_vectors, PRODUCT), n)
    return top.select(
        F.col("qid").alias("user_vec_id"),
        "rank",
        F.col("iid").alias("product_vec_id"),
        F.col("score").cast("float").alias("score"),
    )


def _name(top: DataFrame, model: FactorModel, q_side: str, i_side: str, q_name: str, i_name: str) -> DataFrame:
    """Replace vector ids by labels, reading only the labels table."""
    q = model.names(q_side).select(F.col("id").alias("qid"), F.col("label").alias(q_name))
    i = small_side(
        model.names(i_side).select(F.col("id").alias("iid"), F.col("label").alias(i_name)),
        rows=model.side_rows(i_side),
    )
    return top.join(i, "iid").join(q, "qid")


def labelled_top_n(
    model: FactorModel,
    n: int = 5,
    *,
    users: DataFrame | None = None,
    exclude_pairs: DataFrame | None = None,
) -> DataFrame:
    """``user_id, rank, product_id, predicted_score`` over labelled vectors only.

    ``users`` restricts the ranking to some labelled users (``label, id,
    features``); ``exclude_pairs`` holds ``user_id, product_id`` pairs that
    may not be recommended, such as products the user already reviewed.
    """
    user_vecs = model.users() if users is None else users
    product_vecs = model.products()
    n_users, n_products = model.side_rows(USER), model.side_rows(PRODUCT)
    exclude = None
    if exclude_pairs is not None:
        product_names = model.names(PRODUCT).select(F.col("label").alias("product_id"), F.col("id").alias("iid"))
        exclude = (
            exclude_pairs.select("user_id", "product_id")
            .distinct()
            .join(small_side(product_names, rows=n_products), "product_id")
            .join(model.names(USER).select(F.col("label").alias("user_id"), F.col("id").alias("qid")), "user_id")
            .select("qid", "iid")
        )
    top = top_k(
        user_vecs.select("id", "features"),
        product_vecs.select("id", "features"),
        n,
        exclude=exclude,
        query_rows=None if users is not None else n_users,
        item_rows=n_products,
    )
    named = _name(top, model, USER, PRODUCT, "user_id", "product_id")
    return named.select(
        "user_id", "rank", "product_id", F.col("score").cast("float").alias("predicted_score")
    )


def new_user_top_n(model: FactorModel, ratings: DataFrame, n: int = 5, reg_param: float = 0.1) -> DataFrame:
    """``user_id, ratings, recommendations`` for users whom the model has no vector for, from their ratings.

    The saved product vectors stay as they are; each user gets the vector that fits their
    ratings best, and ``recommendations`` lists the ``n`` labelled products with the highest
    ``predicted_score``, best first. ``ratings`` (user_id, product_id, rating) of products without a vector
    don't count, and users without any other get no row.
    """
    products = model.products()
    first = products.select(F.size("features")).first()
    if first is None:
        return ratings.sparkSession.createDataFrame([], NEW_USER_SCHEMA)
    rated = small_side(products.select(F.col("label").alias("product_id"), "features"), rows=model.side_rows(PRODUCT))
    known = model.users().select(F.col("label").alias("user_id"))
    folded = fold_in_users(ratings.join(known, "user_id", "left_anti"), rated, first[0], reg_param)
    users, n_users = number_rows(folded, [F.col("user_id").asc()], "qid")
    top = top_k(
        users.select(F.col("qid").alias("id"), "features"),
        products.select("id", "features"),
        n,
        query_rows=n_users,
        item_rows=model.side_rows(PRODUCT),
    )
    names = small_side(
        model.names(PRODUCT).select(F.col("id").alias("iid"), F.col("label").alias("product_id")), rows=model.side_rows(PRODUCT)
    )
    entry = F.struct("rank", "product_id", F.col("score").alias("predicted_score"))
    lists = top.join(names, "iid").groupBy("qid").agg(F.sort_array(F.collect_list(entry)).alias("recommendations"))
    return lists.join(users, "qid").select("user_id", "ratings", "recommendations")


def top_users_for_product(model: FactorModel, n: int = 5) -> DataFrame:
    """For each labelled product, the ``n`` labelled users predicted to rate it highest."""
    products, users = model.products(), model.users()
    top = top_k(
        products.select("id", "features"),
        users.select("id", "features"),
        n,
        query_rows=model.side_rows(PRODUCT),
        item_rows=model.side_rows(USER),
    )
    named = _name(top, model, PRODUCT, USER, "product_id", "user_id")
    return named.select(
        "product_id", "rank", "user_id", F.col("score").cast("float").alias("predicted_score")
    )


def similar_products(model: FactorModel, n: int = 10) -> DataFrame:
    """For each labelled non-zero product vector, the ``n`` most similar other products by cosine."""
    products = model.products().where(F.exists("features", lambda x: x != 0))
    vecs = products.select("id", "features")
    bound = model.side_rows(PRODUCT)
    top = top_k(vecs, vecs, n, cosine=True, skip_self=True, query_rows=bound, item_rows=bound)
    named = _name(top, model, PRODUCT, PRODUCT, "product_id", "similar_product_id")
    return named.select("product_id", "rank", "similar_product_id", F.col("score").alias("similarity"))


def requested_users(model: FactorModel, requests: DataFrame) -> DataFrame:
    """Labelled user vectors named by ``recommendations`` requests (exact id match)."""
    asked = (
        requests.where((F.col("route") == "recommendations") & F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("label"))
        .distinct()
    )
    return model.users().join(asked, "label", "left_semi")
