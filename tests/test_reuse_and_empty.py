"""Jobs on empty tables, jobs that share a saved model, and lists refreshed from it."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwright.functions.timefmt import wall_clock_literal
from cartwright.streaming import refresh


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name.startswith(("member_", "behavior_", "goods", "hot_", "work_", "published_", "embeddings")):
            spark.read.parquet(f"{data_root}/sf0.001/{name}").limit(0).coalesce(1).write.parquet(f"{folder}/{name}")
    return folder


def test_refreshed_lists_drop_what_was_bought(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    lists = {r["member_id"]: r["recommend_result"].split(",") for r in refresh.stream_recommend_refresh(spark, data_dir).collect()}
    events = spark.read.parquet(f"{data_dir}/member_events.parquet")
    first = events.groupBy("event_id").agg(F.min(F.struct("ingest_ts", "member_id", "internal_id", "action")).alias("e")).select("e.*")
    recent = first.where(F.col("ingest_ts") >= wall_clock_literal(refresh.TRAINED_AT)).collect()
    bought = defaultdict(set)
    for r in recent:
        if (r["action"] or "").strip().lower() == "buy":
            bought[r["member_id"]].add(r["internal_id"])
    assert lists and set(lists) <= {r["member_id"] for r in recent}
    assert all(len(goods) == 12 and not bought[m] & set(goods) for m, goods in lists.items())
    assert any(bought[m] for m in lists)
