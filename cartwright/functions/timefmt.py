"""Strict event-time parsing and epoch arithmetic on UTC wall-clock timestamps.

Timestamps in the tables are stored as ``timestamp_ntz`` holding UTC wall time.
Everything here works on that representation, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The one accepted event-time text layout, 'yyyy-MM-dd HH:mm:ss', as a regex with
# a group per field.  Nothing may stand around it: no 'T', no fraction, no spaces.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

MS_PER_DAY = 86_400_000
EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """Read text strictly as 'yyyy-MM-dd HH:mm:ss' into a ``timestamp_ntz``.

    Impossible dates (31 September, month 13), other layouts, surrounding text,
    empty strings and nulls all give null.
    """
    well_formed = text.rlike(EVENT_TIME_PATTERN)
    if _session_is_utc():
        # Parsing in a UTC session and casting back to wall time is exact.
        parsed = F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)).cast("timestamp_ntz")
        return F.when(well_formed, parsed)

    def part(i: int) -> Column:
        return F.regexp_extract(text, EVENT_TIME_PATTERN, i).cast("int")

    # Elsewhere build the wall time field by field, so daylight-saving gaps of
    # the session zone cannot shift it.
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(well_formed, made)


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone") in ("UTC", "GMT", "Etc/UTC", "Z", "+00:00")


def parse_day(text: Column) -> Column:
    """Read text strictly as 'yyyy-MM-dd' into a ``date``; anything else gives null."""
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, DAY_FORMAT))


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts_ntz)


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since the epoch, truncating any sub-millisecond part toward minus infinity."""
    return F.floor(epoch_micros(ts_ntz) / F.lit(1000)).cast("long")


def whole_days(ms: Column) -> Column:
    """Whole 24-hour spans in a signed millisecond count, truncated toward zero."""
    return F.when(ms >= 0, F.floor(ms / F.lit(MS_PER_DAY))).otherwise(
        F.ceil(ms / F.lit(MS_PER_DAY))).cast("long")


def format_seconds(ts_ntz: Column) -> Column:
    """Render a wall-clock timestamp as 'yyyy-MM-dd HH:mm:ss', dropping the fraction."""
    return F.date_format(ts_ntz, EVENT_TIME_FORMAT)


def epoch_millis_to_text(ms: Column, pattern: str = EVENT_TIME_FORMAT) -> Column:
    """Render epoch milliseconds as UTC wall-clock text in a datetime pattern."""
    wall = F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    return F.date_format(wall, pattern)


def text_to_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds of 'yyyy-MM-dd HH:mm:ss' text read strictly as UTC; null if it does not parse."""
    return epoch_millis(parse_event_time(text))
