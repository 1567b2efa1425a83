"""Operators on the raw member event log: redelivery, counting, delays and checks.

The log is delivered at least once: exact copies and later redeliveries of an
event id occur.  ``first_arrivals`` reduces it to one row per event id with an
ordinary aggregate (the least arrival time and row), which combines on the map
side, so copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.text import trimmed_lower
from cartwright.functions.timefmt import epoch_millis, parse_event_time

EVENT_COLUMNS = ["event_id", "member_id", "internal_id", "action", "event_time", "ingest_ts", "channel"]
ACTIONS = ["click", "cart", "buy"]
LATE_MS = 3_600_000


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the earliest ``ingest_ts``, all columns as stored.

    Copies arriving at the same instant are decided by the rest of the row
    (smallest values first, nulls last), so the choice is repeatable.
    """
    others = [c for c in EVENT_COLUMNS if c != "event_id"]
    first = events.groupBy("event_id").agg(F.min(arrival_order()).alias("_f"))
    return first.select("event_id", *[F.col(f"_f.{c}").alias(c) for c in others])


def arrival_order() -> Column:
    """A struct of an event's columns that is least for its first arrival."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingest_ts")]
    return F.struct("ingest_ts", *(x for c in rest for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``: the event-time text read strictly, null when it does not parse."""
    return events.withColumn("event_ts", parse_event_time(F.col("event_time")))


def with_action(events: DataFrame) -> DataFrame:
    """Replace ``action`` by its trimmed, lower-cased form."""
    return events.withColumn("action", trimmed_lower(F.col("action")))


def counted_actions(events: DataFrame) -> DataFrame:
    """Events whose normalised action is click, cart or buy."""
    return with_action(events).where(F.col("action").isin(ACTIONS))


def delay_ms(ingest_ts: Column, event_ts: Column) -> Column:
    """Arrival delay: ingest time truncated to milliseconds minus the event time."""
    return epoch_millis(ingest_ts) - epoch_millis(event_ts)


def events_to_behavior(events: DataFrame) -> DataFrame:
    """Daily click/cart/buy counts per (member, goods, day) in the behaviour layout."""
    ev = with_event_time(counted_actions(first_arrivals(events)))
    ev = ev.where(F.col("member_id").isNotNull() & F.col("internal_id").isNotNull()
                  & F.col("event_ts").isNotNull())
    daily = ev.groupBy("member_id", "internal_id",
                       F.date_format("event_ts", "yyyy-MM-dd").alias("dt")).agg(
        *[F.count_if(F.col("action") == a).cast("int").alias(f"{a}_cnt") for a in ACTIONS])
    return daily.select("member_id", "internal_id", "click_cnt", "cart_cnt", "buy_cnt", "dt")


def left_in_cart(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Per member, the goods carted and not bought since that are on sale, latest first.

    Columns: ``member_id``, ``cart_goods`` (comma-joined ids), ``goods_count`` and ``last_cart_at``.
    """
    # Channels and the times of other actions never decide which copy of an event counts here, so they aren't shuffled.
    # Without a time, other actions drop out as soon as the first arrivals are known.
    for_cart = trimmed_lower(F.col("action")).isin("cart", "buy")
    events = events.withColumns({"channel": F.lit(None).cast("string"), "event_time": F.when(for_cart, F.col("event_time"))})
    ev = with_action(with_event_time(first_arrivals(events)).where(
        F.col("event_ts").isNotNull() & F.col("internal_id").isNotNull() & (F.col("member_id") != GUEST_MEMBER)))

    def latest(action: str) -> Column:
        return F.max(F.when(F.col("action") == action, F.col("event_ts")))

    pairs = ev.groupBy("member_id", "internal_id").agg(latest("cart").alias("carted"), latest("buy").alias("bought"))
    open_carts = pairs.where(F.col("carted").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("carted"))))
    listed = open_carts.join(goods.where(F.col("status") == "on_sale").select("internal_id"), "internal_id", "left_semi")
    age = F.timestamp_diff("MICROSECOND", F.col("carted"), F.lit("9999-12-31").cast("timestamp_ntz")).alias("age")
    per_member = listed.groupBy("member_id").agg(
        F.array_sort(F.collect_list(F.struct(age, "internal_id"))).alias("cart"), F.max("carted").alias("last_cart_at"))
    return per_member.select("member_id", F.array_join("cart.internal_id", ",").alias("cart_goods"),
                             F.size("cart").cast("long").alias("goods_count"), "last_cart_at")


def write_behavior_days(daily: DataFrame, path: str) -> None:
    """Write daily counts partitioned by ``dt``, replacing only the days being rewritten."""
    (daily.sortWithinPartitions("dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))


# Data rules checked on the raw event log, in report order.
EVENT_CHECKS = [
    "null_member_id", "guest_member", "null_internal_id", "unknown_action",
    "bad_event_time", "redelivered", "late_arrival", "future_event",
]
GUEST_MEMBER = "0"


def event_rule_flags() -> dict[str, Column]:
    """Row-level rule columns over events carrying ``event_ts``."""
    ets = F.col("event_ts")
    return {
        "null_member_id": F.col("member_id").isNull(),
        "guest_member": F.coalesce(F.col("member_id") == GUEST_MEMBER, F.lit(False)),
        "null_internal_id": F.col("internal_id").isNull(),
        "unknown_action": ~F.coalesce(trimmed_lower(F.col("action")).isin(ACTIONS), F.lit(False)),
        "bad_event_time": ets.isNull(),
        "late_arrival": F.coalesce(F.col("ingest_ts") > ets + F.expr("INTERVAL 1 HOUR"), F.lit(False)),
        "future_event": F.coalesce(ets > F.col("ingest_ts"), F.lit(False)),
    }


def redelivered_rows(events: DataFrame) -> DataFrame:
    """Every copy of an event after its first arrival, whole.

    Ids that occur more than once are found first, so only their rows are sorted.
    """
    often = (events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .select(F.col("event_id").alias("_id")))
    order = Window.partitionBy("event_id").orderBy(arrival_order())
    return (events.join(often, events["event_id"].eqNullSafe(often["_id"]), "left_semi")
            .withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") > 1).drop("_nth"))


def validate_events(events: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Rows breaking each event rule, one row per rule.

    Without a quarantine, row rules are summed per event id and the copies
    counted in the same aggregation: one shuffle by event id with map-side
    combining, then one tiny global sum.  With ``quarantine_path``, failing
    rows (with their rule names) and redelivered rows are written there and the
    counts are read back from those tables, so each rule is evaluated once per row.
    """
    ev = with_event_time(events)
    flags = event_rule_flags()
    row_checks = [c for c in EVENT_CHECKS if c != "redelivered"]
    stacked = ", ".join(f"'{c}', {c}" for c in EVENT_CHECKS)
    if quarantine_path is None:
        per_event = ev.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(flags[c]).alias(c) for c in row_checks])
        totals = per_event.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in row_checks],
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("redelivered"))
        return totals.selectExpr(f"stack({len(EVENT_CHECKS)}, {stacked}) as (check_name, bad_rows)")

    spark = events.sparkSession
    failed = F.filter(F.array(*[F.when(flags[c], F.lit(c)) for c in row_checks]),
                      lambda x: x.isNotNull())
    (ev.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)
     .write.mode("errorifexists").parquet(f"{quarantine_path}/rows"))
    (redelivered_rows(events).withColumn("failed_checks", F.array(F.lit("redelivered")))
     .write.mode("errorifexists").parquet(f"{quarantine_path}/redelivered"))
    rows = spark.read.parquet(f"{quarantine_path}/rows")
    extra = spark.read.parquet(f"{quarantine_path}/redelivered")
    totals = rows.agg(
        *[F.count_if(F.array_contains("failed_checks", c)).alias(c) for c in row_checks],
        extra.agg(F.count(F.lit(1))).scalar().cast("long").alias("redelivered"))
    return totals.selectExpr(f"stack({len(EVENT_CHECKS)}, {stacked}) as (check_name, bad_rows)")


def channel_activity(events: DataFrame) -> DataFrame:
    """Events, distinct members and distinct goods per (channel, action)."""
    ev = counted_actions(first_arrivals(events))
    return ev.groupBy("channel", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("member_id").alias("members"),
        F.countDistinct("internal_id").alias("goods"))


def approx_distinct_members_per_goods(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per goods (relative std. error ``rsd``)."""
    ev = events.where(F.col("member_id").isNotNull() & F.col("internal_id").isNotNull())
    return ev.groupBy("internal_id").agg(
        F.approx_count_distinct("member_id", rsd).alias("members"))


def frequent_clicked_goods(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Goods taking at least ``min_share`` of all clicks, with their clicks and share.

    Click counts per goods are combined on the map side, so each task keeps one
    counter per goods it sees; the total comes from the same counts through a
    scalar subquery, and only goods above the share survive.
    """
    clicks = (counted_actions(first_arrivals(events))
              .where((F.col("action") == "click") & F.col("internal_id").isNotNull()))
    per_goods = clicks.groupBy("internal_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = per_goods.agg(F.sum("clicks")).scalar()
    return (per_goods.where(F.col("clicks") >= total * F.lit(min_share))
            .select("internal_id", "clicks", (F.col("clicks") / total).cast("double").alias("share")))


def timed_first_arrivals(events: DataFrame) -> DataFrame:
    """First arrivals that have an event time, with ``day`` and ``delay_ms``."""
    ev = with_event_time(first_arrivals(events)).where(F.col("event_ts").isNotNull())
    return ev.select("*", F.to_date("event_ts").alias("day"),
                     delay_ms(F.col("ingest_ts"), F.col("event_ts")).alias("delay_ms"))


def ingest_delay_by_day(events: DataFrame) -> DataFrame:
    """Per event day: events, late arrivals (over one hour), maximum and mean delay."""
    return timed_first_arrivals(events).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_ms") > LATE_MS).alias("late_events"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("mean_delay_ms"))


def approx_delay_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per event day, approximate 50th, 95th and 99th percentile delays (rank error 1/accuracy)."""
    probs = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    per_day = timed_first_arrivals(events).groupBy("day").agg(
        F.percentile_approx("delay_ms", probs, accuracy).alias("p"))
    return per_day.select("day", F.col("p")[0].cast("long").alias("p50_ms"),
                          F.col("p")[1].cast("long").alias("p95_ms"),
                          F.col("p")[2].cast("long").alias("p99_ms"))
