"""Working-day calendar: day types, running working-day numbers and working-day shifts.

The override table lists holidays and make-up workdays.  A day's type is
``holiday`` if it is listed as a holiday (even when also listed as a workday),
else ``weekDay`` if listed as a workday, else ``weekEnd`` on Saturday or Sunday,
else ``weekDay``.  Working days are the ``weekDay`` ones.

Calendars have one row per day, so they are small and bounded by the span of
days; facts meet them through broadcast joins and never shuffle.  Shifting by
n working days uses the running working-day number ``c`` of each day: the
n-th working day after a day is the working day numbered ``c + n``; the n-th
before it is the one numbered ``c - w - n + 1`` (``w`` = 1 on a working day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLIDAY = "holiday"
WORKDAY = "workday"
WEEKDAY = "weekDay"
WEEKEND = "weekEnd"

# Largest calendar (in days) shipped whole to every task.
MAX_CALENDAR_DAYS = 400_000


def overrides_by_day(calendar: DataFrame) -> DataFrame:
    """One row per listed day with ``is_holiday`` and ``is_workday`` flags; repeats ignored."""
    return calendar.groupBy("day").agg(
        F.max(F.col("kind") == HOLIDAY).alias("is_holiday"),
        F.max(F.col("kind") == WORKDAY).alias("is_listed_workday"))


def day_type(day: Column, is_holiday: Column, is_listed_workday: Column) -> Column:
    """Classify a date given its override flags (null flags mean not listed)."""
    weekend = F.dayofweek(day).isin(1, 7)
    return (F.when(day.isNull(), F.lit(None).cast("string"))
            .when(F.coalesce(is_holiday, F.lit(False)), F.lit(HOLIDAY))
            .when(F.coalesce(is_listed_workday, F.lit(False)), F.lit(WEEKDAY))
            .when(weekend, F.lit(WEEKEND))
            .otherwise(F.lit(WEEKDAY)))


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_CALENDAR_DAYS else df


def classify(facts: DataFrame, day_col: str, calendar: DataFrame) -> DataFrame:
    """Add ``day_type`` for the date column ``day_col`` of each fact row."""
    overrides = overrides_by_day(calendar)
    listed = overrides.count()
    joined = facts.join(_bounded(overrides, listed).withColumnRenamed("day", "_cal_day"),
                        F.col(day_col) == F.col("_cal_day"), "left")
    return joined.withColumn(
        "day_type", day_type(F.col(day_col), F.col("is_holiday"), F.col("is_listed_workday"))
    ).drop("_cal_day", "is_holiday", "is_listed_workday")


def workday_calendar(calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Day-by-day calendar from ``start`` to ``end`` inclusive.

    Columns: ``day``, ``day_type``, ``is_workday`` and ``workday_no``, the number
    of working days from ``start`` up to and including the day.  The running
    count orders the span's days in one task; the span is a bounded number of
    days, not fact rows.
    """
    spark = calendar.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return _number_days(days, calendar)


def _number_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    typed = classify(days, "day", calendar)
    typed = typed.withColumn("is_workday", F.col("day_type") == WEEKDAY)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return typed.withColumn(
        "workday_no", F.sum(F.col("is_workday").cast("int")).over(running).cast("int"))


def shift_by_workdays(facts: DataFrame, ts_col: str, calendar: DataFrame,
                      shifts: dict[str, int]) -> DataFrame:
    """Add one column per entry of ``shifts``: ``ts_col`` moved by n working days.

    Positive n moves forward, negative n backward; the start day is never
    counted and may itself be a non-working day, and the time of day is kept.
    A shift of 0 keeps the time as it is.  The calendar holds the facts' own days
    and enough days around each for every target, so one far date adds little.
    """
    day = F.to_date(F.col(ts_col))
    listed = overrides_by_day(calendar).count()
    reach = max((abs(n) for n in shifts.values()), default=0)
    pad = 2 * (reach + listed) + 14
    near = facts.select(day.alias("_day")).where("_day is not null").distinct().select(
        F.explode(F.sequence(F.date_sub("_day", pad), F.date_add("_day", pad))).alias("day")).distinct()
    # Built once and shared by all the joins below.
    cal = _number_days(near, calendar).select(
        "day", "workday_no", F.col("is_workday").cast("int").alias("w")).cache()
    days = cal.count()
    by_day = _bounded(cal, days)
    by_number = _bounded(cal.where(F.col("w") == 1).select(
        F.col("workday_no").alias("_target"), F.col("day").alias("_target_day")), days)

    out = facts.withColumn("_day", day).join(
        by_day.withColumnRenamed("day", "_day"), "_day", "left")
    for name, n in shifts.items():
        if n == 0:
            out = out.withColumn(name, F.col(ts_col))
            continue
        target = (F.col("workday_no") + F.lit(n) if n > 0
                  else F.col("workday_no") - F.col("w") + F.lit(n + 1))
        out = (out.withColumn("_t", target)
               .join(by_number, F.col("_t") == F.col("_target"), "left")
               .withColumn(name, F.when(
                   F.col(ts_col).isNotNull() & F.col("_target_day").isNull(),
                   F.raise_error(F.lit(f"working-day target of {name} lies outside the calendar"))
               ).when(
                   F.col(ts_col).isNotNull(),
                   F.timestamp_add("DAY", F.datediff(F.col("_target_day"), F.col("_day")),
                                   F.col(ts_col))))
               .drop("_t", "_target", "_target_day"))
    return out.drop("_day", "workday_no", "w")
