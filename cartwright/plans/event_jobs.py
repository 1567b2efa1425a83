"""Event-log and calendar jobs: redelivery, daily behaviour, checks, delays, day types.

Each job takes ``(spark, data_dir)`` and reads ``member_events`` (and
``work_calendar`` / ``member_behavior`` where noted).  Event times are the
``event_time`` text read strictly as 'yyyy-MM-dd HH:mm:ss' UTC wall time.
A SQL statement for DuckDB stands beside each job whose result it can state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.timefmt import epoch_millis, format_seconds, parse_day, whole_days
from cartwright.operators import calendar as cal
from cartwright.operators import events as ev
from cartwright.operators.behavior import dedupe_behavior
from cartwright.session import run_dir
from cartwright.sources.tables import read_table

# Span of the event log covered by the working-day calendar job.
EVENT_SPAN = (dt.date(2026, 9, 1), dt.date(2026, 11, 30))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_events")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_calendar")


# Shared pieces of the SQL statements.
_EVENT_TS = (r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
             r"THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END")
_ACTION = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))"
_FIRST = ("(SELECT * FROM member_events QUALIFY row_number() OVER "
          "(PARTITION BY event_id ORDER BY ingest_ts, member_id NULLS LAST, internal_id NULLS LAST, "
          "action NULLS LAST, event_time NULLS LAST, channel NULLS LAST) = 1)")
_DAY_TYPES = """cal AS (SELECT day, bool_or(kind = 'holiday') AS h, bool_or(kind = 'workday') AS w
             FROM work_calendar GROUP BY day)"""


def _day_type_sql(d: str) -> str:
    return (f"CASE WHEN {d} IS NULL THEN NULL WHEN cal.h THEN 'holiday' WHEN cal.w THEN 'weekDay' "
            f"WHEN dayofweek({d}) IN (0, 6) THEN 'weekEnd' ELSE 'weekDay' END")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with each event id once, at its first arrival."""
    return ev.first_arrivals(_events(spark, data_dir))


FIRST_ARRIVALS_SQL = f"SELECT * FROM {_FIRST}"


def events_to_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily behaviour counts built from the event log, written partitioned by day."""
    daily = ev.events_to_behavior(_events(spark, data_dir))
    out = run_dir(spark, "events_to_behavior") + "/member_behavior_daily"
    ev.write_behavior_days(daily, out)
    # The declared schema keeps the ``dt`` partition as text instead of an inferred date.
    return spark.read.schema(daily.schema).parquet(out).select(
        "member_id", "internal_id", "click_cnt", "cart_cnt", "buy_cnt", "dt")


DAILY_BEHAVIOR_FROM_EVENTS_SQL = f"""
WITH e AS (SELECT member_id, internal_id, {_ACTION} AS action, {_EVENT_TS} AS event_ts FROM {_FIRST})
SELECT member_id, internal_id,
       CAST(count(*) FILTER (WHERE action = 'click') AS INTEGER) AS click_cnt,
       CAST(count(*) FILTER (WHERE action = 'cart') AS INTEGER) AS cart_cnt,
       CAST(count(*) FILTER (WHERE action = 'buy') AS INTEGER) AS buy_cnt,
       strftime(event_ts, '%Y-%m-%d') AS dt
FROM e
WHERE member_id IS NOT NULL AND internal_id IS NOT NULL AND event_ts IS NOT NULL
  AND action IN ('click', 'cart', 'buy')
GROUP BY member_id, internal_id, dt
"""


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log rows breaking each data rule; failing rows go to a quarantine table."""
    quarantine = run_dir(spark, "validate_events") + "/quarantine"
    return ev.validate_events(_events(spark, data_dir), quarantine_path=quarantine)


EVENT_RULE_VIOLATIONS_SQL = f"""
WITH e AS (SELECT *, {_EVENT_TS} AS event_ts,
                  row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) AS copy_no
           FROM member_events),
f AS (SELECT
        member_id IS NULL AS null_member_id,
        coalesce(member_id = '0', false) AS guest_member,
        internal_id IS NULL AS null_internal_id,
        NOT coalesce({_ACTION} IN ('click', 'cart', 'buy'), false) AS unknown_action,
        event_ts IS NULL AS bad_event_time,
        copy_no > 1 AS redelivered,
        coalesce(ingest_ts > event_ts + INTERVAL 1 HOUR, false) AS late_arrival,
        coalesce(event_ts > ingest_ts, false) AS future_event
      FROM e)
SELECT * FROM (
  SELECT 'null_member_id' AS check_name, CAST(count(*) FILTER (WHERE null_member_id) AS BIGINT) AS bad_rows FROM f
  UNION ALL SELECT 'guest_member', CAST(count(*) FILTER (WHERE guest_member) AS BIGINT) FROM f
  UNION ALL SELECT 'null_internal_id', CAST(count(*) FILTER (WHERE null_internal_id) AS BIGINT) FROM f
  UNION ALL SELECT 'unknown_action', CAST(count(*) FILTER (WHERE unknown_action) AS BIGINT) FROM f
  UNION ALL SELECT 'bad_event_time', CAST(count(*) FILTER (WHERE bad_event_time) AS BIGINT) FROM f
  UNION ALL SELECT 'redelivered', CAST(count(*) FILTER (WHERE redelivered) AS BIGINT) FROM f
  UNION ALL SELECT 'late_arrival', CAST(count(*) FILTER (WHERE late_arrival) AS BIGINT) FROM f
  UNION ALL SELECT 'future_event', CAST(count(*) FILTER (WHERE future_event) AS BIGINT) FROM f)
"""


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, members and goods per channel and action."""
    return ev.channel_activity(_events(spark, data_dir))


CHANNEL_ACTIVITY_SQL = f"""
SELECT channel, {_ACTION} AS action, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       CAST(count(DISTINCT internal_id) AS BIGINT) AS goods
FROM {_FIRST}
WHERE {_ACTION} IN ('click', 'cart', 'buy')
GROUP BY channel, {_ACTION}
"""


def approx_distinct_members_per_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per goods (HyperLogLog++, 1% relative error)."""
    return ev.approx_distinct_members_per_goods(_events(spark, data_dir))


def approx_top_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods taking at least one percent of all clicks."""
    return ev.frequent_clicked_goods(_events(spark, data_dir), 0.01)


def ingest_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, late arrivals, maximum and mean arrival delay."""
    return ev.ingest_delay_by_day(_events(spark, data_dir))


INGEST_DELAY_BY_DAY_SQL = f"""
WITH e AS (SELECT ingest_ts, {_EVENT_TS} AS event_ts FROM {_FIRST}),
d AS (SELECT CAST(event_ts AS DATE) AS day, (epoch_us(ingest_ts) // 1000) - epoch_ms(event_ts) AS delay_ms
      FROM e WHERE event_ts IS NOT NULL)
SELECT day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE delay_ms > 3600000) AS BIGINT) AS late_events,
       CAST(max(delay_ms) AS BIGINT) AS max_delay_ms, avg(delay_ms) AS mean_delay_ms
FROM d GROUP BY day
"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, approximate median, 95th and 99th percentile arrival delays."""
    return ev.approx_delay_percentiles(_events(spark, data_dir))


# --- calendar and time jobs -------------------------------------------------------


def workday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day working calendar of the event span with a running working-day count."""
    return cal.workday_calendar(_calendar(spark, data_dir), *EVENT_SPAN).select(
        "day", "day_type", "is_workday", "workday_no")


WORKDAY_CALENDAR_SQL = f"""
WITH {_DAY_TYPES},
days AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2026-09-01', DATE '2026-11-30', INTERVAL 1 DAY) t(g)),
typed AS (SELECT days.day, {_day_type_sql('days.day')} AS day_type FROM days LEFT JOIN cal ON cal.day = days.day)
SELECT day, day_type, day_type = 'weekDay' AS is_workday,
       CAST(sum(CASE WHEN day_type = 'weekDay' THEN 1 ELSE 0 END) OVER (ORDER BY day) AS INTEGER) AS workday_no
FROM typed
"""


def _timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_event_time(_events(spark, data_dir))


def classify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's day labelled holiday, working weekday or weekend."""
    timed = _timed_events(spark, data_dir).withColumn("day", F.to_date("event_ts"))
    return cal.classify(timed, "day", _calendar(spark, data_dir)).select(
        "event_id", "ingest_ts", "day", "day_type")


CLASSIFIED_EVENT_DAYS_SQL = f"""
WITH {_DAY_TYPES},
e AS (SELECT event_id, ingest_ts, CAST({_EVENT_TS} AS DATE) AS day FROM member_events)
SELECT e.event_id, e.ingest_ts, e.day, {_day_type_sql('e.day')} AS day_type
FROM e LEFT JOIN cal ON cal.day = e.day
"""


def shift_workdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event time moved 1 and 3 working days forward and 1 back, time of day kept."""
    timed = _timed_events(spark, data_dir)
    shifted = cal.shift_by_workdays(timed, "event_ts", _calendar(spark, data_dir),
                                    {"next_ts": 1, "third_ts": 3, "prev_ts": -1})
    return shifted.select("event_id", "ingest_ts", "event_ts", "next_ts", "third_ts", "prev_ts")


SHIFTED_WORKDAYS_SQL = f"""
WITH {_DAY_TYPES},
days AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-06-01', DATE '2027-06-30', INTERVAL 1 DAY) t(g)),
typed AS (SELECT days.day, {_day_type_sql('days.day')} = 'weekDay' AS work FROM days LEFT JOIN cal ON cal.day = days.day),
num AS (SELECT day, CAST(work AS INTEGER) AS w,
               sum(CAST(work AS INTEGER)) OVER (ORDER BY day) AS c FROM typed),
wd AS (SELECT c, day FROM num WHERE w = 1),
e AS (SELECT event_id, ingest_ts, {_EVENT_TS} AS event_ts FROM member_events),
j AS (SELECT e.*, num.c, num.w FROM e LEFT JOIN num ON num.day = CAST(e.event_ts AS DATE))
SELECT j.event_id, j.ingest_ts, j.event_ts,
       j.event_ts + (n1.day - CAST(j.event_ts AS DATE)) * INTERVAL 1 DAY AS next_ts,
       j.event_ts + (n3.day - CAST(j.event_ts AS DATE)) * INTERVAL 1 DAY AS third_ts,
       j.event_ts + (p1.day - CAST(j.event_ts AS DATE)) * INTERVAL 1 DAY AS prev_ts
FROM j
LEFT JOIN wd n1 ON n1.c = j.c + 1
LEFT JOIN wd n3 ON n3.c = j.c + 3
LEFT JOIN wd p1 ON p1.c = j.c - j.w
"""


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed milliseconds and whole days from each event's time to its arrival."""
    timed = _timed_events(spark, data_dir)
    ms = F.coalesce(ev.delay_ms(F.col("ingest_ts"), F.col("event_ts")), F.lit(0)).cast("long")
    return timed.select("event_id", "ingest_ts", ms.alias("elapsed_ms"),
                        whole_days(ms).alias("elapsed_days"))


ELAPSED_TIME_SQL = f"""
WITH e AS (SELECT event_id, ingest_ts,
                  coalesce((epoch_us(ingest_ts) // 1000) - epoch_ms({_EVENT_TS}), 0) AS elapsed_ms
           FROM member_events)
SELECT event_id, ingest_ts, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(trunc(elapsed_ms / 86400000) AS BIGINT) AS elapsed_days
FROM e
"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as epoch milliseconds and arrival time as 'yyyy-MM-dd HH:mm:ss' text.

    Rows whose event-time text does not parse are written to a quarantine table.
    """
    timed = _timed_events(spark, data_dir)
    quarantine = run_dir(spark, "normalize_timestamps") + "/quarantine"
    timed.where(F.col("event_ts").isNull()).drop("event_ts").write.mode("errorifexists").parquet(quarantine)
    return timed.select("event_id", "ingest_ts", epoch_millis(F.col("event_ts")).alias("event_ms"),
                        format_seconds(F.col("ingest_ts")).alias("ingest_text"))


NORMALIZED_TIMESTAMPS_SQL = f"""
SELECT event_id, ingest_ts, epoch_ms({_EVENT_TS}) AS event_ms,
       strftime(ingest_ts, '%Y-%m-%d %H:%M:%S') AS ingest_text
FROM member_events
"""


def events_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, members and active days per day type and action."""
    events = ev.with_event_time(ev.counted_actions(ev.first_arrivals(_events(spark, data_dir))))
    timed = events.where(F.col("event_ts").isNotNull()).withColumn("day", F.to_date("event_ts"))
    typed = cal.classify(timed, "day", _calendar(spark, data_dir))
    return typed.groupBy("day_type", "action").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("member_id").alias("members"),
        F.countDistinct("day").alias("days"))


EVENTS_BY_DAY_TYPE_SQL = f"""
WITH {_DAY_TYPES},
e AS (SELECT member_id, {_ACTION} AS action, CAST({_EVENT_TS} AS DATE) AS day FROM {_FIRST})
SELECT {_day_type_sql('e.day')} AS day_type, e.action, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT e.member_id) AS BIGINT) AS members,
       CAST(count(DISTINCT e.day) AS BIGINT) AS days
FROM e LEFT JOIN cal ON cal.day = e.day
WHERE e.day IS NOT NULL AND e.action IN ('click', 'cart', 'buy')
GROUP BY ALL
"""


def behavior_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour totals per day type over distinct behaviour rows."""
    rows = dedupe_behavior(read_table(spark, data_dir, "member_behavior"))
    typed = cal.classify(rows.withColumn("day", parse_day(F.col("dt"))), "day",
                         _calendar(spark, data_dir))
    return typed.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long").alias(f"{c.split('_')[0]}_total")
          for c in ("click_cnt", "cart_cnt", "buy_cnt")],
        F.countDistinct("dt").alias("snapshot_days"))


BEHAVIOR_BY_DAY_TYPE_SQL = rf"""
WITH {_DAY_TYPES},
b AS (SELECT DISTINCT * FROM member_behavior),
d AS (SELECT b.*, CASE WHEN regexp_full_match(dt, '\d{{4}}-\d{{2}}-\d{{2}}')
                       THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day FROM b)
SELECT {_day_type_sql('d.day')} AS day_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(click_cnt), 0) AS BIGINT) AS click_total,
       CAST(coalesce(sum(cart_cnt), 0) AS BIGINT) AS cart_total,
       CAST(coalesce(sum(buy_cnt), 0) AS BIGINT) AS buy_total,
       CAST(count(DISTINCT dt) AS BIGINT) AS snapshot_days
FROM d LEFT JOIN cal ON cal.day = d.day
GROUP BY ALL
"""
