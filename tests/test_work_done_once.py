"""Results that are read from kept tables instead of working out their input again."""

from __future__ import annotations

import datetime as dt
import tempfile

from cartwright.plans import nightly, review_jobs
from cartwright.sources.behavior import parse_behavior_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_equal_keys_are_counted_from_the_kept_comparison(spark):
    # Made-up behaviour and events.
    at = dt.datetime(2026, 10, 6)
    behavior = spark.createDataFrame([("1", "a", 1, 0, 0, "2026-10-05", at), ("1", "b", 1, 0, 2, "2026-10-05", at)],
                                     "member_id string, internal_id string, click_cnt int, cart_cnt int, buy_cnt int, dt string, load_ts timestamp_ntz")
    events = spark.createDataFrame([(1, "1", "a", "click", "2026-10-05 01:00:00", at, "app"), (2, "2", "a", "buy", "2026-10-05 01:00:00", at, "app")],
                                   "event_id long, member_id string, internal_id string, action string, event_time string, ingest_ts timestamp_ntz, channel string")
    got = review_jobs.reconciled_days(behavior, events, tempfile.mkdtemp(prefix="days-") + "/differences")
    assert "event_time" not in _plan(got) and "load_ts" not in _plan(got)
    assert list(map(tuple, got.collect())) == [("2026-10-05", 1, 0, 1, 1, 1, 0, 1)]


def test_nightly_lists_parse_each_line_once_for_all_steps(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([("m1,g1,1,0,2",), ("m2,g1,x,0,0",), ("m2,g2, 3 ,1,0\r",)], "line string")
    assert _plan(parse_behavior_lines(lines)).count("split(") <= 6
    monkeypatch.setattr(nightly, "run_nightly", lambda ratings, *_: ratings)
    ratings = nightly.nightly_from_lines(lines, None, str(tmp_path), f"{tmp_path}/store")
    assert "split(" not in _plan(ratings)
    assert sorted(map(tuple, ratings.collect())) == [("m1", "g1", 7.0), ("m2", "g2", 5.0)]
