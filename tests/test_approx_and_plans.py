"""Approximate aggregates stay within their stated error; plans keep work in the JVM."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartwright.operators import behavior as beh
from cartwright.operators import events as ev
from cartwright.plans import behavior_jobs, event_jobs, text_jobs
from cartwright.sources.tables import read_table


def _rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    target = q * n
    return value in sorted_values and lo - slack <= target <= hi + slack


def test_rating_quantiles_within_rank_error(spark, sf001):
    out = {r["q"]: r["value"] for r in behavior_jobs.approx_rating_quantiles(spark, sf001).collect()}
    ratings = sorted(r["rating"] for r in beh.training_ratings(
        read_table(spark, sf001, "member_behavior")).collect())
    assert set(out) == {0.5, 0.9, 0.99, 0.999}
    for q, v in out.items():
        assert _rank_ok(ratings, v, q, 0.001 * len(ratings))


def test_delay_percentiles_within_rank_error(spark, sf001):
    events = read_table(spark, sf001, "member_events")
    out = event_jobs.approx_delay_percentiles(spark, sf001).collect()
    delays: dict = {}
    for r in ev.timed_first_arrivals(events).select("day", "delay_ms").collect():
        delays.setdefault(r["day"], []).append(r["delay_ms"])
    assert {r["day"] for r in out} == set(delays)
    for r in out:
        vals = sorted(delays[r["day"]])
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals))


def test_distinct_members_within_five_percent(spark, sf001):
    est = {r["internal_id"]: r["members"] for r in event_jobs.approx_distinct_members_per_goods(spark, sf001).collect()}
    exact = (read_table(spark, sf001, "member_events")
             .where(F.col("member_id").isNotNull() & F.col("internal_id").isNotNull())
             .groupBy("internal_id").agg(F.countDistinct("member_id").alias("n")).collect())
    assert set(est) == {r["internal_id"] for r in exact}
    for r in exact:
        assert abs(est[r["internal_id"]] - r["n"]) <= round(0.05 * r["n"])


def test_frequent_goods_cover_every_heavy_hitter(spark, sf001):
    out = {r["internal_id"]: r for r in event_jobs.approx_top_goods(spark, sf001).collect()}
    clicks = (ev.counted_actions(ev.first_arrivals(read_table(spark, sf001, "member_events")))
              .where((F.col("action") == "click") & F.col("internal_id").isNotNull()))
    counts = {r["internal_id"]: r["n"] for r in clicks.groupBy("internal_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for g, n in counts.items():
        if n >= 0.01 * total:
            assert g in out
        if n < 0.005 * total:
            assert g not in out
    for g, r in out.items():
        assert abs(r["clicks"] - counts[g]) <= 0.005 * total
        assert math.isclose(r["share"], r["clicks"] / total)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_relational_plans(spark, sf001):
    for job in (behavior_jobs.hot_goods_by_type, behavior_jobs.validate_behavior,
                event_jobs.events_to_behavior, event_jobs.shift_workdays, text_jobs.term_weights):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_terms_are_hashed_without_python(spark, sf001):
    plan = _plan(text_jobs.term_frequencies(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    df = behavior_jobs.hot_goods_by_type(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartialWindowGroupLimit" in plan.replace(" ", "") or "WindowGroupLimit" in plan
    text = _plan(event_jobs.dedupe_events(spark, sf001).select("event_id", "ingest_ts"))
    assert "ReadSchema: struct<event_id:bigint,member_id:string" in text  # ties need the whole row
    text = _plan(behavior_jobs.rating_cutoff_counts(spark, sf001))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "click_cnt" in schema and "load_ts" not in schema and "member_id" not in schema
    assert "IsNotNull(click_cnt)" in text
