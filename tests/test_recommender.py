"""Dictionaries, factorisation, scoring and the nightly job: laws, brute force and resume."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.operators import behavior as beh
from cartwright.operators import ids, recommend
from cartwright.operators.recommend import AlsSettings
from cartwright.plans import nightly
from cartwright.sources import stages
from cartwright.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="cartwright-test-")


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    ratings = beh.training_ratings(read_table(spark, sf001, "member_behavior"))
    training = nightly.prepare_training(ratings, _scratch())
    model = recommend.fit_als(training.encoded, AlsSettings())
    return training, model


def test_dictionary_is_dense_rank_and_repeatable(spark, odd_dir):
    rated = beh.weighted_ratings(read_table(spark, odd_dir, "member_behavior"))
    first = ids.build_dictionary(rated, "member_id", "member_index", _scratch() + "/d", num_partitions=5)
    second = ids.build_dictionary(rated, "member_id", "member_index", _scratch() + "/d", num_partitions=3)
    a = {r["member_id"]: r["member_index"] for r in first.df.collect()}
    b = {r["member_id"]: r["member_index"] for r in second.df.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(a))) == list(range(first.size))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_dictionary_resumes_from_persisted_copy(spark, sf001):
    rated = beh.weighted_ratings(read_table(spark, sf001, "member_behavior"))
    path = _scratch() + "/goods"
    first = ids.build_dictionary(rated, "internal_id", "internal_index", path)
    marker = stages.committed(spark, path)
    again = ids.build_dictionary(rated.limit(5), "internal_id", "internal_index", path)
    assert again.size == first.size
    assert stages.committed(spark, path) == marker
    assert [d for d in os.listdir(path) if d.startswith("attempt-")] == [marker["attempt"].rsplit("/", 1)[1]]
    assert sorted(again.df.collect()) == sorted(first.df.collect())


def test_encode_drops_null_ids_and_keeps_repeats(spark):
    # Hand-made behaviour rows: weights 1, 2, 3, a zero rating, a repeated pair and a null member.
    rows = [("u1", "i1", 1, 2, 3), ("u1", "i2", 5, 0, 0), ("u2", "i1", 0, 1, 0), ("u2", "i3", 0, 0, 0),
            ("u3", "i2", 2, 3, 4), ("u3", "i2", 1, 0, 0), (None, "i3", 1, 0, 0)]
    df = spark.createDataFrame(rows, "member_id string, internal_id string, click_cnt int, cart_cnt int, buy_cnt int")
    rated = beh.weighted_ratings(df)
    assert sorted(r["rating"] for r in rated.collect()) == [0.0, 1.0, 1.0, 2.0, 5.0, 14.0, 20.0]
    assert beh.filter_ratings(rated, 20).count() == 6
    training = nightly.prepare_training(beh.training_ratings(df), _scratch())
    got = sorted(tuple(r) for r in training.encoded.collect())
    assert got == [(0, 0, 14.0), (0, 1, 5.0), (1, 0, 2.0), (1, 2, 0.0), (2, 1, 1.0), (2, 1, 20.0)]


def _factors(model):
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def test_scores_are_factor_dot_products(fitted):
    training, model = fitted
    users, items = _factors(model)
    pairs = training.encoded.select("member_index", "internal_index").distinct()
    for r in recommend.score_pairs(pairs, model).collect():
        expected = float(users[r["member_index"]] @ items[r["internal_index"]])
        assert r["prediction"] == pytest.approx(expected, rel=1e-5, abs=1e-9)


def test_top_n_matches_brute_force(fitted):
    training, model = fitted
    users, items = _factors(model)
    item_ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in item_ids])
    ranked = recommend.ranked_entries(recommend.top_n_arrays(model, 12)).collect()
    by_member: dict[int, list] = {}
    for r in ranked:
        by_member.setdefault(r["member_index"], []).append(r)
    assert set(by_member) == set(users)
    for m, rows in by_member.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(12, len(item_ids)) + 1))
        assert len({r["internal_index"] for r in rows}) == len(rows)
        scores = mat @ users[m]
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        kth = np.sort(scores)[::-1][len(rows) - 1]
        for r in rows:
            assert r["score"] == pytest.approx(float(scores[np.searchsorted(item_ids, r["internal_index"])]), rel=1e-5, abs=1e-6)
            assert r["score"] >= kth - 1e-5 * max(1.0, abs(kth))


def test_implicit_model_recovers_planted_groups(spark):
    # Two made-up member groups, each buying only its own half of the goods.
    rows = []
    for m in range(40):
        group = m % 2
        for g in range(20):
            if g % 2 == group:
                rows.append((f"m{m:02d}", f"g{g:02d}", 3.0))
    df = spark.createDataFrame(rows, "member_id string, internal_id string, rating double")
    training = nightly.prepare_training(df, _scratch())
    model = recommend.fit_als(training.encoded, AlsSettings(rank=4, max_iter=10, alpha=1.0, reg_param=0.01))
    decoded = nightly.recommend_for_members(model, training, top_n=5).collect()
    hits = sum(int(r["member_id"][1:]) % 2 == int(r["internal_id"][1:]) % 2 for r in decoded)
    assert hits == len(decoded) == 40 * 5


def test_explicit_model_beats_mean_on_planted_ratings(spark):
    # Made-up ratings planted from a rank-3 model plus an offset.
    rng = np.random.default_rng(5)
    u, v = rng.normal(size=(60, 3)), rng.normal(size=(30, 3))
    rows = [(f"m{i}", f"g{j}", float(u[i] @ v[j] + 5)) for i in range(60) for j in range(30) if rng.random() < 0.5]
    df = spark.createDataFrame(rows, "member_id string, internal_id string, rating double")
    training = nightly.prepare_training(df, _scratch())
    model = recommend.fit_als(training.encoded, AlsSettings(implicit=False))
    scored = recommend.score_pairs(training.encoded, model)
    mean = training.encoded.agg(F.avg("rating")).first()[0]
    res = scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("m"),
                     F.avg(F.pow(F.col("rating") - F.lit(mean), 2)).alias("b")).first()
    assert res["m"] < res["b"]


def test_nightly_job_from_text_lines(spark, data_root):
    from cartwright.sources.behavior import parse_behavior_lines, split_behavior_lines

    data_dir = f"{data_root}/sf0.001"
    work, root = _scratch(), _scratch() + "/store"
    lines = read_table(spark, data_dir, "behavior_lines")
    out = {r["member_id"]: r["recommend_result"].split(",") for r in
           nightly.nightly_from_lines(lines, read_table(spark, data_dir, "hot_goods"), work, root).collect()}
    valid = parse_behavior_lines(lines)
    goods = valid.select("internal_id").distinct().count()
    assert set(out) == {r["member_id"] for r in valid.select("member_id").distinct().collect()}
    assert all(len(v) == len(set(v)) == min(12, goods) and v == sorted(v) for v in out.values())
    quarantined = [d for d in os.listdir(work + "/quarantine") if d.startswith("attempt-")]
    assert len(quarantined) == 1
    bad = spark.read.parquet(f"{work}/quarantine/{quarantined[0]}")
    expected = split_behavior_lines(lines).where(F.col("reason").isNotNull()).count()
    assert bad.count() == expected > 0


def test_dictionary_join_broadcasts_only_below_the_limit(spark, sf001):
    ratings = beh.training_ratings(read_table(spark, sf001, "member_behavior"))
    base = _scratch()
    members = ids.build_dictionary(ratings, "member_id", "member_index", base + "/m")
    goods = ids.build_dictionary(ratings, "internal_id", "internal_index", base + "/g")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = ids.encode(ratings, members, goods)
        large = ids.encode(ratings, members, goods, max_broadcast=0)
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in small_plan
        assert "BroadcastHashJoin" not in large_plan and "SortMergeJoin" in large_plan
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_factors_are_sent_to_fewer_blocks_than_there_are_cores(spark, monkeypatch):
    built = []

    class Recorded(recommend.ALS):
        def fit(self, dataset):
            built.append((self.getNumUserBlocks(), self.getNumItemBlocks()))
            return super().fit(dataset)

    monkeypatch.setattr(recommend, "ALS", Recorded)
    ratings = spark.createDataFrame([(0, 0, 1.0), (1, 0, 2.0), (1, 1, 3.0)], "member_index int, internal_index int, rating double")
    recommend.fit_als(ratings, recommend.AlsSettings(rank=2, max_iter=1))
    recommend.fit_als(ratings, recommend.AlsSettings(rank=2, max_iter=1, user_blocks=3, item_blocks=5))
    half = max(1, spark.sparkContext.defaultParallelism // 2)
    assert built == [(half, half), (3, 5)]
