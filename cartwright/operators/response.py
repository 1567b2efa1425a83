"""How members respond to published lists: clicks and buys while a list was live.

Listed goods and events are stacked and ordered in time per member and goods.  Going back in
time, the last click seen is the first one after a list was written, so one pass tells whether
it came while the list was live, however long that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.catalog import listed_ids
from cartwright.operators.events import with_action, with_event_time
from cartwright.sources.store import MEMBER_NAMESPACE, NO_EXPIRY, id_from_key


def live_spans(records: DataFrame, namespace: str = MEMBER_NAMESPACE) -> DataFrame:
    """Every distinct write of a member list with the span in which it was live.

    Columns: ``member_id``, ``goods`` (distinct ids), ``since`` (inclusive) and ``until`` (exclusive,
    null for lists that stay).  Writes of a key at one moment replace each other at once, but each
    counts as a list until the key's next later write.
    """
    lists = records.where(F.col("record_key").startswith(f"{namespace}:")).distinct()
    writes = lists.select("record_key", "written_at").distinct().withColumn(
        "replaced_at", F.lead("written_at").over(Window.partitionBy("record_key").orderBy("written_at")))
    expires = F.when(F.col("ttl_seconds") != NO_EXPIRY, F.timestamp_add("SECOND", F.col("ttl_seconds"), F.col("written_at")))
    none = F.array().cast("array<string>")
    return lists.join(writes, ["record_key", "written_at"]).select(
        id_from_key(F.col("record_key")).alias("member_id"),
        F.coalesce(listed_ids(F.col("record_value")), none).alias("goods"), F.col("written_at").alias("since"),
        F.least("replaced_at", expires).alias("until"))


def list_response(records: DataFrame, events: DataFrame) -> DataFrame:
    """Per publishing day: lists, and how many of their goods were listed, clicked and bought while live."""
    acts = with_event_time(with_action(events)).where(F.col("action").isin("click", "buy")).where(
        "member_id is not null and internal_id is not null and event_ts is not null")
    lists = live_spans(records)
    listed = lists.select("member_id", "since", "until", F.explode("goods").alias("internal_id"))
    marks = listed.select("member_id", "internal_id", F.col("since").alias("at"), F.lit(True).alias("listed"), "until").unionByName(
        acts.select("member_id", "internal_id", F.col("event_ts").alias("at"), F.lit(False).alias("listed"), "action"),
        allowMissingColumns=True)
    back = Window.partitionBy("member_id", "internal_id").orderBy(F.desc("at"), "listed").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    def while_live(action: str) -> Column:
        following = F.min(F.when(F.col("action") == action, F.col("at"))).over(back)
        return (following.isNotNull() & (F.col("until").isNull() | (following < F.col("until")))).cast("long")

    per_day = marks.withColumns({"clicked": while_live("click"), "bought": while_live("buy")}).where("listed").groupBy(
        F.to_date("at").alias("day")).agg(F.sum("clicked").alias("clicked"), F.sum("bought").alias("bought"))
    published = lists.groupBy(F.to_date("since").alias("day")).agg(
        F.count(F.lit(1)).alias("lists"), F.sum(F.size("goods")).alias("listed"))
    return published.join(per_day, "day", "left").select(
        "day", "lists", "listed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("clicked", "bought")))
