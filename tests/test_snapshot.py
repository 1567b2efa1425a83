"""Incremental snapshot: loads applied in steps equal one pass; re-applying changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cartwright.plans.snapshot import incremental_latest_snapshot
from tests.compare import assert_same
from cartwright.plans.behavior_jobs import LATEST_BEHAVIOR_PER_DAY_SQL

COLS = ["member_id", "internal_id", "dt", "click_cnt", "cart_cnt", "buy_cnt", "load_ts"]


def test_stepwise_loads_match_one_pass(spark, odd_dir):
    behavior = spark.read.parquet(f"{odd_dir}/member_behavior.parquet")
    kept = tempfile.mkdtemp(prefix="kept-")
    early = behavior.where(F.col("load_ts") < F.lit("2026-10-20").cast("timestamp_ntz"))
    incremental_latest_snapshot(early, kept)
    incremental_latest_snapshot(behavior, kept)
    final = incremental_latest_snapshot(behavior, kept).select(*COLS)
    assert_same(final, odd_dir, LATEST_BEHAVIOR_PER_DAY_SQL)
    commits = spark.read.parquet(f"{kept}/_commits").count()
    assert commits == 2


def test_late_load_replaces_earlier_counts(spark):
    # Made-up loads of one pair: a first load, then a late reload and a new day.
    schema = ("member_id string, internal_id string, click_cnt int, cart_cnt int, buy_cnt int, "
              "dt string, load_ts timestamp_ntz")
    kept = tempfile.mkdtemp(prefix="kept-")
    first = spark.createDataFrame([("m", "g", 1, 0, 0, "2026-09-01", dt.datetime(2026, 9, 2, 1))], schema)
    incremental_latest_snapshot(first, kept)
    late = spark.createDataFrame([("m", "g", 5, 1, 0, "2026-09-01", dt.datetime(2026, 9, 12, 1)),
                                  ("m", "g", 2, 0, 0, "2026-09-03", dt.datetime(2026, 9, 12, 1))], schema)
    out = incremental_latest_snapshot(late, kept).orderBy("dt").collect()
    assert [(r["dt"], r["click_cnt"]) for r in out] == [("2026-09-01", 5), ("2026-09-03", 2)]
    # A second file of the same load arrives after the first was merged.
    more = spark.createDataFrame([("m", "h", 7, 0, 0, "2026-09-03", dt.datetime(2026, 9, 12, 1))], schema)
    out = incremental_latest_snapshot(late.union(more), kept).orderBy("dt", "internal_id").collect()
    assert [(r["internal_id"], r["click_cnt"]) for r in out] == [("g", 5), ("g", 2), ("h", 7)]
