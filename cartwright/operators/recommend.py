"""Matrix factorisation, scoring, top-N lists and their reshaping.

Training uses ``pyspark.ml``'s ALS, which partitions both factor matrices into
blocks and shuffles factors between blocks in each round.  Its defaults differ
from the recommender's settings, so every parameter is passed explicitly.  The
seed **and** the block counts decide the factors, so a fitted model is saved and
read again rather than fitted twice.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators.ids import IdDictionary
from cartwright.operators.top_goods import best_goods
from cartwright.sources import stages

log = logging.getLogger(__name__)

USER_COL = "member_index"
ITEM_COL = "internal_index"


@dataclass(frozen=True)
class AlsSettings:
    """Factorisation settings; the defaults are the recommender's production values.

    Without block counts, there is one block for every two tasks that the session runs at once.
    In each round, most vectors are sent to every block of the other side, so more blocks send more.
    """

    rank: int = 20
    max_iter: int = 10
    reg_param: float = 0.01
    alpha: float = 0.01
    implicit: bool = True
    seed: int = 20_260_901
    user_blocks: int | None = None
    item_blocks: int | None = None
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class Factors:
    """Member and goods factors of an explicit model, as tables of ``id`` and ``features``."""

    userFactors: DataFrame
    itemFactors: DataFrame


def default_blocks(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism // 2)


def fit_als(encoded: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel | Factors:
    """Fit ALS on ``(member_index, internal_index, rating)`` rows.

    Implicit mode: preference 1 where rating > 0 else 0, confidence
    ``1 + alpha*|rating|``; explicit mode fits the observed ratings.  The
    regulariser is scaled by each id's rating count, and repeated pairs stay
    separate observations.  Without any ratings the result is two empty factor tables.
    """
    if encoded.isEmpty():
        none = encoded.sparkSession.createDataFrame([], "id int, features array<float>")
        return Factors(none, none)
    blocks = default_blocks(encoded.sparkSession)
    scale = 1.0
    if not settings.implicit:
        # One corrupt counter makes the normal equations numerically indefinite.  In units of
        # the ratings' deviation they are solvable, and the objective is the same.
        scale = encoded.agg(F.stddev_pop("rating")).first()[0] or 1.0
        encoded = encoded.withColumn("rating", F.col("rating") / scale)
    model = ALS(
        rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param / scale,
        alpha=settings.alpha, implicitPrefs=settings.implicit,
        userCol=USER_COL, itemCol=ITEM_COL, ratingCol="rating",
        numUserBlocks=settings.user_blocks or blocks, numItemBlocks=settings.item_blocks or blocks,
        checkpointInterval=settings.checkpoint_interval, seed=settings.seed,
        coldStartStrategy="drop",
    ).fit(encoded)
    if settings.implicit:
        return model
    grown = F.transform("features", lambda x: (x * math.sqrt(scale)).cast("float")).alias("features")
    return Factors(model.userFactors.select("id", grown), model.itemFactors.select("id", grown))


def load_or_fit(encoded: DataFrame, path: str, settings: AlsSettings = AlsSettings()) -> ALSModel | Factors:
    """The model committed under ``path``, or a newly fitted one that is committed there first."""
    spark = encoded.sparkSession

    def build(attempt: str) -> dict:
        model = fit_als(encoded, settings)
        if isinstance(model, ALSModel):
            model.save(attempt)
            return {"as_tables": 0}
        model.userFactors.write.parquet(f"{attempt}/members")
        model.itemFactors.write.parquet(f"{attempt}/goods")
        return {"as_tables": 1}

    marker = stages.reuse_or_build(spark, path, build)
    saved = marker["attempt"]
    if not marker["as_tables"]:
        return ALSModel.load(saved)
    return Factors(spark.read.parquet(f"{saved}/members"), spark.read.parquet(f"{saved}/goods"))


def factor_table(model: ALSModel, members: IdDictionary, goods: IdDictionary) -> DataFrame:
    """Both factor matrices keyed by original id: ``(side, id, features)``."""
    users = (model.userFactors.join(members.join_side(), F.col("id") == F.col(members.index_col))
             .select(F.lit("member").alias("side"), F.col(members.id_col).alias("id"), "features"))
    items = (model.itemFactors.join(goods.join_side(), F.col("id") == F.col(goods.index_col))
             .select(F.lit("goods").alias("side"), F.col(goods.id_col).alias("id"), "features"))
    return users.unionByName(items)


def dot(a: Column, b: Column) -> Column:
    """Double-precision dot product of two float arrays, as a built-in expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def score_pairs(pairs: DataFrame, model: ALSModel) -> DataFrame:
    """Add ``prediction``: the dot product of the pair's member and goods factors.

    Pairs are joined to both factor tables (one row per id) and the product is
    summed in double precision.
    """
    users = model.userFactors.select(F.col("id").alias(USER_COL), F.col("features").alias("_u"))
    items = model.itemFactors.select(F.col("id").alias(ITEM_COL), F.col("features").alias("_i"))
    return (pairs.join(users, USER_COL).join(items, ITEM_COL)
            .withColumn("prediction", dot(F.col("_u"), F.col("_i"))).drop("_u", "_i"))


def actual_vs_predicted(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair each observed rating with the prediction for the same member and goods.

    ``predictions`` must hold one row per pair, so every observation, repeated
    ones included, is counted exactly once.
    """
    return ratings.join(predictions, [USER_COL, ITEM_COL]).select(
        USER_COL, ITEM_COL, F.col("rating").alias("actual"), F.col("prediction").alias("predicted"))


def regression_error(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: number of pairs, mean squared error and its root.  The figures are logged."""
    err = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse"))
    return err.select("pairs", "mse", F.sqrt("mse").alias("rmse"))


def log_regression_error(err: DataFrame) -> tuple[float, float]:
    """Log the MSE and RMSE of a one-row error table and return them."""
    row = err.first()
    mse, rmse = row["mse"], row["rmse"]
    log.warning("model error on training ratings: MSE=%s RMSE=%s", mse, rmse)
    return mse, rmse


def top_n_arrays(model: ALSModel | Factors, n: int, members: DataFrame | None = None) -> DataFrame:
    """Each member's ``n`` best-scoring goods as ``(member_index, recommendations)``, best first.

    ``members`` may name some by ``member_index``; others then get no list.  Goods the member already
    rated are not excluded.  A model without members gives no rows.
    """
    users = model.userFactors
    if members is not None:
        users = users.join(members.select(F.col(USER_COL).alias("id")), "id", "left_semi")
    entries = F.arrays_zip(F.col("goods").alias(ITEM_COL), F.col("scores").alias("rating"))
    return best_goods(users, model.itemFactors, n).select(
        F.col("member").alias(USER_COL),
        entries.cast(f"array<struct<{ITEM_COL}: int, rating: float>>").alias("recommendations"))


def ranked_entries(arrays: DataFrame) -> DataFrame:
    """Flatten top-N arrays to ``(member_index, rank, internal_index, score)``.

    Entries are ordered by score descending, ties to the smaller goods index,
    inside each row's array before numbering: no shuffle is needed.
    """
    ordered = F.array_sort(
        "recommendations",
        lambda a, b: F.when(a["rating"] > b["rating"], -1).when(a["rating"] < b["rating"], 1)
        .when(a[ITEM_COL] < b[ITEM_COL], -1).when(a[ITEM_COL] > b[ITEM_COL], 1).otherwise(0))
    return arrays.select(USER_COL, F.posexplode(ordered).alias("_pos", "_e")).select(
        USER_COL, (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_e.{ITEM_COL}").alias(ITEM_COL), F.col("_e.rating").cast("float").alias("score"))


def flatten_recommendations(arrays: DataFrame, item_field: str = ITEM_COL,
                            score_field: str = "rating") -> DataFrame:
    """One ``(member_index, internal_index, score)`` row per array element, each exactly once."""
    return arrays.select(USER_COL, F.inline("recommendations")).select(
        USER_COL, F.col(item_field).alias(ITEM_COL), F.col(score_field).cast("float").alias("score"))


def recommendation_lists(decoded: DataFrame, item_col: str = "internal_id") -> DataFrame:
    """Per member, the distinct recommended goods sorted in code-point order, joined by ','."""
    return decoded.groupBy("member_id").agg(
        F.concat_ws(",", F.sort_array(F.collect_set(item_col))).alias("recommend_result"))


def ranked_recommendation_lists(decoded: DataFrame, score_col: str = "rating",
                                item_col: str = "internal_id") -> DataFrame:
    """Per member, goods in score order (best first, ties by id), each once, joined by ','.

    A member's list is bounded by N, so the per-member array stays small.
    """
    best = decoded.groupBy("member_id", item_col).agg(F.max(score_col).alias("_s"))
    entries = best.groupBy("member_id").agg(
        F.collect_list(F.struct(F.col("_s"), F.col(item_col))).alias("_e"))
    ordered = F.array_sort(
        "_e", lambda a, b: F.when(a["_s"] > b["_s"], -1).when(a["_s"] < b["_s"], 1)
        .when(a[item_col] < b[item_col], -1).when(a[item_col] > b[item_col], 1).otherwise(0))
    return entries.select(
        "member_id",
        F.array_join(F.transform(ordered, lambda e: e[item_col]), ",").alias("recommend_result"))
