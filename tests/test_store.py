"""Keyed store: namespace replacement, untouched neighbours, key checks, reading back."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

AT = dt.datetime(2026, 12, 1)


def test_daily_table_rewrite_replaces_only_its_days(spark):
    from cartwright.operators.events import write_behavior_days

    schema = "member_id string, internal_id string, click_cnt int, cart_cnt int, buy_cnt int, dt string"
    path = tempfile.mkdtemp(prefix="daily-") + "/t"
    write_behavior_days(spark.createDataFrame([("m", "g", 1, 0, 0, "2026-09-01"),
                                               ("m", "g", 2, 0, 0, "2026-09-02")], schema), path)
    write_behavior_days(spark.createDataFrame([("m", "g", 5, 1, 0, "2026-09-02")], schema), path)
    got = sorted((r["dt"], r["click_cnt"]) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("2026-09-01", 1), ("2026-09-02", 5)]
