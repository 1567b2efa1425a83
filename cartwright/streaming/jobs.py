"""Streaming jobs: running behaviour counts and closed daily buy counts.

Both read the event log as a stream.  Spark's state store remembers the events seen, and each
micro-batch adds its results to kept tables exactly once (see ``incremental``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwright.functions.timefmt import wall_clock_literal
from cartwright.operators.events import ACTIONS, counted_actions, with_event_time
from cartwright.session import run_dir
from cartwright.streaming import incremental as inc

COUNT_KEY = ["member_id", "internal_id"]
COUNTS_SCHEMA = ("member_id string, internal_id string, click_cnt bigint, cart_cnt bigint, buy_cnt bigint, "
                 "last_ingest_ts timestamp_ntz")
LATENESS = dt.timedelta(days=2)
BUYS_SCHEMA = "day date, internal_id string, buys bigint, buyers bigint"


#: Seen events are kept on the executors' disks, with bounded memory, as they are too many for memory on a long log.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Put ``settings`` into the session for a while; a stream started meanwhile keeps them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_new_events(events: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                     available_now: bool) -> StreamingQuery:
    """Start a stream that hands the first arrivals of each micro-batch to ``handle``."""
    writer = (inc.first_arrivals_stream(events).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_settings(events.sparkSession, STATE_ON_DISK):
        return writer.start()


# --- running behaviour counts ---------------------------------------------------------

def sum_counts(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*COUNT_KEY).agg(*(F.sum(f"{a}_cnt").alias(f"{a}_cnt") for a in ACTIONS),
                                        F.max("last_ingest_ts").alias("last_ingest_ts"), *more)


def add_behavior_counts(batch: DataFrame, batch_id: int, kept_dir: str) -> None:
    """Add what one micro-batch's new events change to the kept counts."""
    counted = counted_actions(inc.new_events(batch)).where("member_id is not null and internal_id is not null")
    changes = counted.groupBy(*COUNT_KEY).agg(
        *(F.count_if(F.col("action") == a).alias(f"{a}_cnt") for a in ACTIONS), F.max("ingest_ts").alias("last_ingest_ts"))
    inc.write_batch(changes, f"{kept_dir}/changes", batch_id)


def start_behavior_counts(events: DataFrame, kept_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the running-count stream; started again with both folders, it goes on where it stopped."""
    return start_new_events(events, lambda df, batch_id: add_behavior_counts(df, batch_id, kept_dir), checkpoint, available_now)


def _counts_and_changes(spark: SparkSession, kept_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The last folded counts, and the changes of later micro-batches."""
    changes, folds = inc.read_or_none(spark, f"{kept_dir}/changes"), inc.read_or_none(spark, f"{kept_dir}/folds")
    if folds is None or changes is None:
        return None, changes
    last = folds.orderBy(F.desc("up_to")).first()
    return spark.read.parquet(last["path"]), changes.where(F.col("batch_id") > last["up_to"])


def current_counts(spark: SparkSession, kept_dir: str, stop: dt.datetime | None = None) -> DataFrame:
    """The running counts: ``(member_id, internal_id, click_cnt, cart_cnt, buy_cnt, last_ingest_ts)``.

    Given a ``stop`` before which some micro-batches' events arrived and after which those of all others did, the column
    ``before_stop`` adds how many events had been counted by then.
    """
    names = [*COUNT_KEY, *(f"{a}_cnt" for a in ACTIONS), "last_ingest_ts"]
    if stop is not None:  # folded counts don't tell their micro-batches apart, but the changes stay
        changes = inc.read_or_none(spark, f"{kept_dir}/changes")
        if changes is None:
            return spark.createDataFrame([], f"{COUNTS_SCHEMA}, before_stop bigint")
        counted = F.when(F.col("last_ingest_ts") < wall_clock_literal(stop), sum(F.col(f"{a}_cnt") for a in ACTIONS)).otherwise(0)
        return sum_counts(changes, F.sum(counted).alias("before_stop"))
    counts, changes = _counts_and_changes(spark, kept_dir)
    if changes is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    changes = changes.select(*names)
    return sum_counts(changes if counts is None else counts.select(*names).union(changes)).select(*names)


def fold_counts(spark: SparkSession, kept_dir: str) -> None:
    """Sum the changes so far into one table, so that readers needn't go through all micro-batches.

    Run it now and then between micro-batches.  The last batch is left out, as a stop may replay it.
    """
    _, changes = _counts_and_changes(spark, kept_dir)
    up_to = None if changes is None else changes.agg(F.max("batch_id") - 1).first()[0]
    if up_to is None or changes.where(F.col("batch_id") <= up_to).isEmpty():
        return
    counts, changes = _counts_and_changes(spark, kept_dir)
    changes = changes.where(F.col("batch_id") <= up_to).drop("batch_id")
    path = run_dir(spark, "folded-counts")
    sum_counts(changes if counts is None else counts.unionByName(changes)).write.parquet(path)
    spark.createDataFrame([(up_to, path)], "up_to long, path string").write.mode("append").parquet(f"{kept_dir}/folds")


def stream_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click/cart/buy counts per member and goods from the streamed event log."""
    work = run_dir(spark, "stream_behavior_counts")
    schema = spark.read.parquet(f"{data_dir}/member_events.parquet").schema
    stream = inc.event_stream(spark, data_dir, "member_events.parquet", schema)
    start_behavior_counts(stream, f"{work}/kept", f"{work}/checkpoint").awaitTermination()
    return current_counts(spark, f"{work}/kept")


# --- daily buys, closed after a lateness allowance ------------------------------------

def latest_arrival(spark: SparkSession, kept_dir: str, up_to: int) -> dt.datetime | None:
    """The latest ``ingest_ts`` of all micro-batches up to one; there is one small row for each."""
    arrivals = inc.read_or_none(spark, f"{kept_dir}/arrivals")
    return None if arrivals is None else arrivals.where(F.col("batch_id") <= up_to).agg(F.max("ingest_ts")).first()[0]


def add_daily_buys(batch: DataFrame, batch_id: int, kept_dir: str, lateness: dt.timedelta = LATENESS) -> None:
    """Keep on-time buys of new events by day, send late ones aside, and close finished days.

    A day closes once the latest arrival passes the day's end plus the lateness allowance.  Its counts are
    then appended to the output, once.  A buy that comes after its day has closed is late too, whatever
    its own delay.
    """
    spark = batch.sparkSession
    before = latest_arrival(spark, kept_dir, batch_id - 1)
    fresh = with_event_time(counted_actions(inc.new_events(batch))).persist()
    inc.write_batch(fresh.agg(F.max("ingest_ts").alias("ingest_ts")), f"{kept_dir}/arrivals", batch_id)
    buys = fresh.where("action = 'buy' and internal_id is not null and event_ts is not null").withColumn(
        "day", F.to_date("event_ts"))
    late = F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    if before is not None:
        late = late | _ended(before - lateness)
    inc.write_batch(buys.where(late), f"{kept_dir}/late_events", batch_id)
    inc.write_batch(buys.where(~late).select("day", "internal_id", "member_id"), f"{kept_dir}/open_buys", batch_id, "day")
    fresh.unpersist()
    now = latest_arrival(spark, kept_dir, batch_id)
    if now is not None:
        close_days(spark, kept_dir, batch_id, None if before is None else before - lateness, now - lateness)


def _ended(moment: dt.datetime):
    """Whether a row's ``day`` had ended at ``moment``."""
    return F.col("day") < F.to_date(wall_clock_literal(moment))


def close_days(spark: SparkSession, kept_dir: str, batch_id: int, after: dt.datetime | None, until: dt.datetime | None) -> None:
    """Append the counts of the days that ended between two moments; None is the start and the end of time."""
    buys = inc.read_or_none(spark, f"{kept_dir}/open_buys")
    if buys is None:  # no buy on time so far
        return
    buys = buys.where(F.col("batch_id") <= batch_id)
    if after is not None:
        buys = buys.where(~_ended(after))
    if until is not None:
        buys = buys.where(_ended(until))
    inc.write_batch(buys.groupBy("day", "internal_id").agg(
        F.count(F.lit(1)).alias("buys"), F.countDistinct("member_id").alias("buyers")), f"{kept_dir}/daily_buys", batch_id)


def start_daily_buys(events: DataFrame, kept_dir: str, checkpoint: str, available_now: bool = True,
                     lateness: dt.timedelta = LATENESS) -> StreamingQuery:
    """Start the daily-buys stream; started again with both folders, it goes on where it stopped."""
    return start_new_events(events, lambda df, batch_id: add_daily_buys(df, batch_id, kept_dir, lateness), checkpoint, available_now)


def finish_daily_buys(spark: SparkSession, kept_dir: str, lateness: dt.timedelta = LATENESS) -> None:
    """Close all days that are still open, once the log has ended."""
    arrivals = inc.read_or_none(spark, f"{kept_dir}/arrivals")
    if arrivals is not None:
        last, moment = arrivals.agg(F.max("batch_id"), F.max("ingest_ts")).first()
        close_days(spark, kept_dir, last + 1, None if moment is None else moment - lateness, None)


def closed_daily_buys(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The closed days so far: ``(day, internal_id, buys, buyers)``."""
    closed = inc.read_or_none(spark, f"{kept_dir}/daily_buys")
    return spark.createDataFrame([], BUYS_SCHEMA) if closed is None else closed.select("day", "internal_id", "buys", "buyers")


def stream_daily_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buys per goods and event day from the streamed log, days closed after two days' lateness."""
    kept = run_dir(spark, "stream_daily_buys")
    schema = spark.read.parquet(f"{data_dir}/member_events.parquet").schema
    stream = inc.event_stream(spark, data_dir, "member_events.parquet", schema)
    start_daily_buys(stream, kept, f"{kept}-checkpoint").awaitTermination()
    finish_daily_buys(spark, kept)
    return closed_daily_buys(spark, kept)


# --- SQL statements for DuckDB: the final state once the whole log has streamed -------

_FIRST = ("(SELECT * FROM member_events QUALIFY row_number() OVER "
          "(PARTITION BY event_id ORDER BY ingest_ts, member_id NULLS LAST, internal_id NULLS LAST, "
          "action NULLS LAST, event_time NULLS LAST, channel NULLS LAST) = 1)")

RUNNING_BEHAVIOR_COUNTS_SQL = rf"""
WITH e AS (SELECT member_id, internal_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
                  ingest_ts FROM {_FIRST})
SELECT member_id, internal_id,
       CAST(count(*) FILTER (WHERE action = 'click') AS BIGINT) AS click_cnt,
       CAST(count(*) FILTER (WHERE action = 'cart') AS BIGINT) AS cart_cnt,
       CAST(count(*) FILTER (WHERE action = 'buy') AS BIGINT) AS buy_cnt,
       max(ingest_ts) AS last_ingest_ts
FROM e WHERE member_id IS NOT NULL AND internal_id IS NOT NULL AND action IN ('click', 'cart', 'buy')
GROUP BY member_id, internal_id
"""

CLOSED_DAILY_BUYS_SQL = rf"""
WITH e AS (SELECT member_id, internal_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action,
                  ingest_ts,
                  CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
                       THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_ts
           FROM {_FIRST})
SELECT CAST(event_ts AS DATE) AS day, internal_id, CAST(count(*) AS BIGINT) AS buys,
       CAST(count(DISTINCT member_id) AS BIGINT) AS buyers
FROM e
WHERE action = 'buy' AND internal_id IS NOT NULL AND event_ts IS NOT NULL
  AND ingest_ts <= event_ts + INTERVAL 2 DAY
GROUP BY ALL
"""
