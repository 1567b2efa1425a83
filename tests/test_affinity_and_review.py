"""Purchases bought together, ranking reviews and responses to lists against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import tempfile
from collections import defaultdict
from fractions import Fraction

import pytest

from cartwright.operators import affinity, response
from cartwright.plans import review_jobs

BEHAVIOR = "member_id string, internal_id string, click_cnt int, cart_cnt int, buy_cnt int, dt string"


def _together(baskets: dict[str, set[str]], top_n: int = 12) -> dict:
    buyers = defaultdict(set)
    for member, goods in baskets.items():
        for g in goods:
            buyers[g].add(member)
    out = {}
    for x in buyers:
        scored = [(-(len(buyers[x] & buyers[y]) - Fraction(len(buyers[x]) * len(buyers[y]), len(baskets))), y)
                  for y in buyers if y != x]
        for rank, (excess, y) in enumerate(sorted(s for s in scored if s[0] < 0)[:top_n], 1):
            out[x, rank] = (y, len(buyers[x] & buyers[y]), pytest.approx(float(-excess)))
    return out


@pytest.mark.parametrize("block_goods", [100, 3])
def test_bought_together_equals_brute_force(spark, block_goods):
    rng = random.Random(8)
    goods = [f"G{i}" for i in range(30)]
    baskets = {f"m{i}": set(rng.sample(goods, rng.choice([1, 2, 5, 9]))) for i in range(60)} | {"all": set(goods)}
    rows = [(m, g, 0, 0, rng.randint(1, 3), "2026-09-01") for m, own in baskets.items() for g in own for _ in range(rng.randint(1, 2))]
    rows += [("0", g, 0, 0, 1, "d") for g in goods] + [("m1", None, 0, 0, 1, "d"), (None, "G1", 0, 0, 1, "d"), ("m2", "G2", 0, 0, -1, "d")]
    frame = spark.createDataFrame(rows, BEHAVIOR)
    got = {(r["internal_id"], r["rank"]): (r["other_id"], r["shared_members"], r["excess"])
           for r in affinity.bought_together(frame, block_goods=block_goods).collect()}
    assert got == _together(baskets)


def test_reasons_count_only_the_pairs_they_need(spark, monkeypatch):
    rng = random.Random(3)
    goods = [f"G{i:02}" for i in range(25)]
    baskets = {f"m{i}": set(rng.sample(goods, rng.choice([1, 3, 6]))) for i in range(50)} | {"all": set(goods)}
    frame = spark.createDataFrame([(m, g, 0, 0, 1, "d") for m, own in baskets.items() for g in own], BEHAVIOR)
    bought, _ = affinity.numbered_purchases(affinity.purchases(frame))
    every = {(r["x"], r["y"]): r["shared_members"] for r in affinity.shared_buyers(bought).collect()}
    asked = sorted(every)[::7]
    some = affinity.shared_by_pairs(spark.createDataFrame(asked, "x long, y long"), bought).collect()
    assert {(r["x"], r["y"]): r["shared_members"] for r in some} == {pair: every[pair] for pair in asked} and len(some) == len(asked)

    # One member with all goods must not bring all pairs of goods into the count.
    monkeypatch.setattr(affinity, "shared_buyers", None)
    listed = [(m, g) for m in ("m1", "m2", "m3", "new") for g in (*goods[:6], "unknown")]
    got = {(r["member_id"], r["internal_id"]): (r["reason_id"], r["shared_members"])
           for r in affinity.reasons(spark.createDataFrame(listed, "member_id string, internal_id string"), frame).collect()}
    buyers = {g: {m for m, own in baskets.items() if g in own} for g in (*goods, "unknown")}
    for member, y in listed:
        scored = [(len(buyers[x]) * len(buyers[y]) - len(buyers[x] & buyers[y]) * len(baskets), x)
                  for x in baskets.get(member, ()) if x != y]
        rank, best = min(scored, default=(0, None))
        assert got[member, y] == ((best, len(buyers[best] & buyers[y])) if rank < 0 else (None, None))


def test_a_basket_with_all_goods_is_spread_over_blocks(spark):
    rows = [("m", f"G{i}", 0, 0, 1, "d") for i in range(2000)]
    blocks = affinity.basket_blocks(affinity.purchases(spark.createDataFrame(rows, BEHAVIOR))).collect()
    assert len(blocks) == 20 and max(len(b["goods"]) for b in blocks) < 200
    assert sum(len(b["goods"]) for b in blocks) == 2000


def test_tasks_grow_with_the_pairs_they_count_and_sort_short_rows(spark, monkeypatch):
    rows = [(m, f"G{i}", 0, 0, 1, "d") for m, size in {"1": 9, "2": 5, "3": 1}.items() for i in range(size)]
    frame = spark.createDataFrame(rows + rows[:4] + [(None, "G1", 0, 0, 1, "d"), ("2", None, 0, 0, 1, "d")], BEHAVIOR)
    monkeypatch.setattr(affinity, "PAIRS_PER_TASK", 2)
    got = affinity.bought_together(frame)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(member_id#\d+, a#\d+, b#\d+, 23\), REPARTITION_BY_NUM", plan)
    assert "excess#" not in plan.split("WindowGroupLimit")[-1]
    baskets = {m: {f"G{i}" for i in range(size)} for m, size in {"1": 9, "2": 5, "3": 1}.items()}
    assert {(r["internal_id"], r["rank"]): (r["other_id"], r["shared_members"], r["excess"]) for r in got.collect()} == _together(baskets)
    assert affinity.bought_together(frame.limit(0)).collect() == []


def test_ranking_without_later_purchases(spark):
    frame = spark.createDataFrame([("m", "g", 1, 0, 1, "2026-09-01")], BEHAVIOR)
    rows = review_jobs.ranking_hits(frame, tempfile.mkdtemp(prefix="rank-")).collect()
    assert [(r["rank"], r["members"], r["hits"], r["recall"], r["popular_recall"]) for r in rows] == [
        (20, 0, 0, None, None), (25, 0, 0, None, None)]


def test_action_weights_reach_the_maximum_of_the_likelihood(spark):
    rng = random.Random(5)
    rows = []
    for m in range(3000):
        c, k, b = rng.randint(0, 4), rng.randint(0, 2), rng.randint(0, 2)
        rows.append((f"m{m}", "g", c, k, b, "2026-10-01"))
        if rng.random() < 1 / (1 + math.exp(2 - 0.2 * c - 0.5 * k - 0.9 * b)):
            rows.append((f"m{m}", "g", 0, 0, 1, "2026-11-02"))
    got = review_jobs.action_weights(spark.createDataFrame(rows, BEHAVIOR)).collect()
    u, v, w = (r["weight"] for r in got)
    later = {r[0] for r in rows if r[5] > "2026-11"}
    assert {(r["pairs"], r["bought_later"]) for r in got} == {(3000, len(later))}
    data = [(r[2:5], r[0] in later) for r in rows if r[5] < "2026-11"]

    def slopes(a: float) -> list[float]:
        errors = [(x, y - 1 / (1 + math.exp(-(a + u * x[0] + v * x[1] + w * x[2])))) for x, y in data]
        return [sum(e for _, e in errors), *(sum(x[i] * e for x, e in errors) for i in range(3))]

    low, high = -10.0, 10.0  # the intercept that fits these weights
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slopes(middle)[0] > 0 else (low, middle)
    assert all(abs(s) < 0.05 for s in slopes(low))


def test_lists_that_replace_each_other_within_a_day(spark):
    # Made-up store dump and events.
    day = dt.datetime(2026, 10, 5)
    records = [("member_rec:1", "member_rec", "a, b,,a", 259200, day), ("member_rec:1", "member_rec", "b", 259200, day.replace(hour=10)),
               ("member_rec:1", "member_rec", None, -1, day.replace(day=6)), ("member_rec:2", "member_rec", "a", -1, day),
               ("member_rec:2", "member_rec", "a", -1, day), ("other:1", "other", "a", -1, day)]
    events = [("1", "a", " Click", "2026-10-05 09:59:59"), ("1", "b", "buy", "2026-10-05 10:00:00"), ("1", "a", "buy", "2026-10-05 11:00:00"),
              ("2", "a", "buy", "2026-11-20 00:00:00"), ("2", "a", "click", "2026-10-04 23:59:59"), ("2", "a", "click", "2026-10-05T01:00:00")]
    store = spark.createDataFrame(records, "record_key string, namespace string, record_value string, ttl_seconds int, written_at timestamp_ntz")
    log = spark.createDataFrame(events, "member_id string, internal_id string, action string, event_time string")
    got = sorted(map(tuple, response.list_response(store, log).collect()))
    assert got == [(day.date(), 3, 4, 1, 2), (dt.date(2026, 10, 6), 1, 0, 0, 0)]
    assert response.list_response(store, log.limit(0)).count() == 2


def test_lists_without_end_take_one_row_per_goods(spark):
    # Made-up store dump and events; one event lies thousands of years ahead.
    day = dt.datetime(2026, 10, 5)
    store = spark.createDataFrame([(f"member_rec:{m}", "member_rec", "a,b", -1, day) for m in range(50)],
                                  "record_key string, namespace string, record_value string, ttl_seconds int, written_at timestamp_ntz")
    log = spark.createDataFrame([("1", "a", "click", "9999-12-31 00:00:00"), ("2", "b", "buy", "2026-10-05 00:00:00")],
                                "member_id string, internal_id string, action string, event_time string")
    got = response.list_response(store, log)
    assert "sequence(" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert list(map(tuple, got.collect())) == [(day.date(), 50, 100, 1, 1)]


def test_pairs_are_counted_by_number_and_reasons_list_them_once(spark):
    frame = spark.createDataFrame([(m, g, 0, 0, 1, "d") for m, own in {"1": "ab", "2": "ab", "3": "c"}.items() for g in own], BEHAVIOR)
    bought, numbers = affinity.numbered_purchases(affinity.purchases(frame))
    assert affinity.shared_buyers(bought).dtypes == [("x", "bigint"), ("y", "bigint"), ("shared_members", "bigint")]
    place = {r["internal_id"]: divmod(r["goods"], 2**32) for r in numbers.collect()}
    assert place == {"a": (0, 2), "b": (1, 2), "c": (2, 1)}
    listed = spark.createDataFrame([("1", "a"), ("1", "b"), ("3", "a"), ("4", "x")], "member_id string, internal_id string")
    got = {tuple(r)[:4] for r in affinity.reasons(listed, frame).collect()}
    assert got == {("1", "a", "b", 2), ("1", "b", "a", 2), ("3", "a", None, None), ("4", "x", None, None)}
