"""Refreshing published lists from the event stream, between nightly runs.

Members who were active since the nightly run get a new list from the saved model.  What they have
bought since leaves it, and their next best goods take its place.  No model is fitted here, so
activity can't be counted twice: the next nightly run learns from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.timefmt import wall_clock_literal
from cartwright.operators import behavior as beh
from cartwright.operators import ids, recommend
from cartwright.operators.events import counted_actions
from cartwright.plans import nightly
from cartwright.session import run_dir
from cartwright.sources.behavior import load_behavior
from cartwright.sources.tables import read_table
from cartwright.streaming import incremental as inc
from cartwright.streaming.jobs import start_new_events

# The nightly run whose lists the registered job refreshes.
TRAINED_AT = dt.datetime(2026, 11, 24)


def refresh_lists(batch: DataFrame, batch_id: int, kept_dir: str, model, training: nightly.TrainingSet,
                  since: dt.datetime, top_n: int = nightly.TOP_N) -> None:
    """Write new lists for the members that one micro-batch shows active since the nightly run.

    Only the members of the batch are scored.  Each is given as many goods more as any of them has bought,
    so that ``top_n`` are left.
    """
    spark = batch.sparkSession
    events = counted_actions(inc.new_events(batch)).where(F.col("ingest_ts") >= wall_clock_literal(since))
    inc.write_batch(events.select("member_id", "internal_id", "action").distinct(), f"{kept_dir}/activity", batch_id)
    activity = inc.read_or_none(spark, f"{kept_dir}/activity")
    if activity is None:
        return
    active = activity.where(F.col("batch_id") == batch_id).select("member_id").distinct().join(
        training.members.join_side(), "member_id")
    bought = (activity.where((F.col("batch_id") <= batch_id) & (F.col("action") == "buy")).join(active, "member_id")
              .select("member_index", "internal_id").distinct().join(training.goods.join_side(), "internal_id")
              .select("member_index", "internal_index"))
    most = bought.groupBy("member_index").count().agg(F.max("count")).first()[0] or 0
    scored = recommend.flatten_recommendations(
        recommend.top_n_arrays(model, min(top_n + most, training.goods.size), active.select("member_index")))
    order = Window.partitionBy("member_index").orderBy(F.desc("score"), "internal_index")
    left = (scored.join(bought, ["member_index", "internal_index"], "left_anti")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_n))
    lists = recommend.recommendation_lists(ids.decode(left, training.members, training.goods))
    inc.write_batch(lists, f"{kept_dir}/lists", batch_id)


def start_refresh(events: DataFrame, kept_dir: str, checkpoint: str, model, training: nightly.TrainingSet,
                  since: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Start the refreshing stream; started again with both folders, it goes on where it stopped."""
    return start_new_events(events, lambda df, batch_id: refresh_lists(df, batch_id, kept_dir, model, training, since),
                            checkpoint, available_now)


def refreshed_lists(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The latest refreshed list of each member: ``(member_id, recommend_result)``."""
    lists = inc.read_or_none(spark, f"{kept_dir}/lists")
    if lists is None:
        return spark.createDataFrame([], "member_id string, recommend_result string")
    return lists.groupBy("member_id").agg(F.max_by("recommend_result", "batch_id").alias("recommend_result"))


def stream_recommend_refresh(spark: SparkSession, data_dir: str, trained_at: dt.datetime = TRAINED_AT) -> DataFrame:
    """Lists of members active since a nightly run, which learned from what was loaded before it."""
    work = run_dir(spark, "stream_recommend_refresh")
    table = read_table(spark, data_dir, "member_behavior").where(F.col("load_ts") < wall_clock_literal(trained_at))
    training = nightly.prepare_training(beh.training_ratings(load_behavior(table)), work)
    model = recommend.load_or_fit(training.encoded, f"{work}/model")
    if training.members.size:
        schema = read_table(spark, data_dir, "member_events").schema
        stream = inc.event_stream(spark, data_dir, "member_events.parquet", schema)
        start_refresh(stream, f"{work}/kept", f"{work}/checkpoint", model, training, trained_at).awaitTermination()
    return refreshed_lists(spark, f"{work}/kept")
