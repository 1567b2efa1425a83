"""The nightly recommendation job.

behaviour counts -> weighted ratings -> dense ids -> implicit ALS -> top-N per
member -> original ids -> one list per member -> keyed store, with the upstream
best-seller table published beside the lists.

Every stage that a restart must not redo differently is persisted under
``work_dir``: the two id dictionaries, the encoded ratings, the fitted model and
the lists.  A resumed run finds them and continues with the same numbering and
the same factors.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators import behavior as beh
from cartwright.operators import ids, recommend
from cartwright.operators.recommend import AlsSettings
from cartwright.sources import stages, store

log = logging.getLogger(__name__)

TOP_N = 12


@dataclass
class TrainingSet:
    """Encoded training ratings with the dictionaries that produced them."""

    encoded: DataFrame
    members: ids.IdDictionary
    goods: ids.IdDictionary


def prepare_training(ratings: DataFrame, work_dir: str) -> TrainingSet:
    """Dictionaries and encoded ratings, persisted under ``work_dir`` and reused on resume.

    ``ratings`` are ``(member_id, internal_id, rating)`` rows with both ids set.
    """
    members = ids.build_dictionary(ratings, "member_id", "member_index", f"{work_dir}/dict_member")
    goods = ids.build_dictionary(ratings, "internal_id", "internal_index", f"{work_dir}/dict_goods")
    encoded = stages.reuse_or_write(ids.encode(ratings, members, goods), f"{work_dir}/encoded")
    return TrainingSet(encoded, members, goods)


def training_error(model, encoded: DataFrame) -> DataFrame:
    """MSE and RMSE of the model's scores against the training ratings (logged)."""
    scored = recommend.score_pairs(encoded, model)
    err = recommend.regression_error(scored, actual="rating", predicted="prediction")
    recommend.log_regression_error(err)
    return err


def recommend_for_members(model, training: TrainingSet, top_n: int = TOP_N) -> DataFrame:
    """``(member_id, internal_id, rating)`` rows: each member's top-N goods, decoded."""
    flat = recommend.flatten_recommendations(recommend.top_n_arrays(model, top_n))
    scored = flat.select("member_index", "internal_index", F.col("score").cast("double").alias("rating"))
    return ids.decode(scored, training.members, training.goods)


def run_nightly(ratings: DataFrame, hot_goods: DataFrame | None, work_dir: str, store_root: str,
                settings: AlsSettings = AlsSettings(), top_n: int = TOP_N,
                run_time: dt.datetime | None = None) -> DataFrame:
    """Train, list, publish.  Returns the published lists ``(member_id, recommend_result)``.

    ``ratings`` must already exclude rows with a null id or count.  The member
    namespace of the store is replaced as a whole and hot goods are published
    unchanged; other namespaces are left alone.
    """
    spark = ratings.sparkSession
    training = prepare_training(ratings, work_dir)
    model = recommend.load_or_fit(training.encoded, f"{work_dir}/model", settings)
    training_error(model, training.encoded)

    lists = recommend.recommendation_lists(recommend_for_members(model, training, top_n))
    lists = stages.reuse_or_write(lists, f"{work_dir}/lists")

    stamp = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    member_records = store.to_records(
        lists, store.MEMBER_NAMESPACE, "member_id",
        F.create_map(F.lit("recommend_result"), F.col("recommend_result")), written_at=stamp)
    store.publish(member_records, store_root, namespaces=(store.MEMBER_NAMESPACE,))
    if hot_goods is not None:
        publish_hot_goods(hot_goods, store_root, stamp)
    return lists


def publish_hot_goods(hot_goods: DataFrame, store_root: str, stamp: dt.datetime | None = None) -> None:
    """Publish the upstream best-seller table unchanged, keyed by goods category."""
    records = store.to_records(
        hot_goods, store.HOT_GOODS_NAMESPACE, "goods_type",
        store.columns_as_text_map(hot_goods, exclude=["goods_type"]), written_at=stamp)
    store.publish(records, store_root, namespaces=(store.HOT_GOODS_NAMESPACE,))


def nightly_from_behavior(behavior: DataFrame, hot_goods: DataFrame, work_dir: str,
                          store_root: str, **kwargs) -> DataFrame:
    """The nightly job on the warehouse behaviour table read by position.

    Rows with a null id or count are written to ``<work_dir>/quarantine`` and
    not trained on.
    """
    from cartwright.sources.behavior import load_behavior

    table = load_behavior(behavior)
    stages.reuse_or_write(beh.untrainable_rows(table), f"{work_dir}/quarantine")
    return run_nightly(beh.training_ratings(table), hot_goods, work_dir, store_root, **kwargs)


def nightly_from_lines(lines: DataFrame, hot_goods: DataFrame, work_dir: str,
                       store_root: str, **kwargs) -> DataFrame:
    """The nightly job fed by headerless text lines; bad lines go to quarantine with a reason."""
    from cartwright.sources.behavior import parse_behavior_lines

    parsed = parse_behavior_lines(lines, quarantine_path=stages.new_attempt(f"{work_dir}/quarantine"))
    # Both dictionaries and the encoding read the ratings, so the lines are parsed for them once.
    ratings = stages.reuse_or_write(parsed, f"{work_dir}/ratings")
    return run_nightly(ratings, hot_goods, work_dir, store_root, **kwargs)
