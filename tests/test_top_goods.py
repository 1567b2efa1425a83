"""Lists of best-scoring goods against all scores."""

from __future__ import annotations

import numpy as np

from cartwright.operators.top_goods import BestGoods, best_goods, lengths, stretched_axes


def _vectors(spark, values):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], "id int, features array<float>")


def test_lists_equal_those_of_all_scores(spark):
    rng = np.random.default_rng(4)
    members = rng.normal(size=(700, 5)).astype(np.float32)
    members[3] = 0
    goods = (rng.normal(size=(23_000, 5)) * rng.pareto(1.5, size=(23_000, 1))).astype(np.float32)
    goods[50] = goods[60]
    result = best_goods(_vectors(spark, members), _vectors(spark, goods), 12, members_per_task=30)
    got = {r["member"]: r for r in result.collect()}
    scores = members.astype(float) @ goods.T.astype(float)
    assert sorted(got) == list(range(700))
    for m, row in got.items():
        best = np.lexsort((np.arange(len(goods)), -scores[m]))[:12]
        assert np.allclose(row["scores"], scores[m][best], rtol=1e-6)
        assert len(set(row["goods"])) == 12 and (m == 3 or row["goods"] == list(best))


def test_fewer_goods_than_asked_for(spark):
    got = best_goods(_vectors(spark, [[1, 0], [-1, 0]]), _vectors(spark, [[1, 0], [3, 1]]), 12).collect()
    assert sorted((r["member"], r["goods"]) for r in got) == [(0, [1, 0]), (1, [0, 1])]
    assert best_goods(_vectors(spark, [[1, 0]]).limit(0), _vectors(spark, [[1, 0]]), 12).collect() == []


def test_goods_that_are_long_away_from_all_members_are_not_tried(spark):
    rng = np.random.default_rng(5)
    members = (rng.normal(size=(200, 4)) * [0.01, 1, 0.01, 0.01] + [0, 3, 0, 0]).astype(np.float32)
    goods = np.concatenate([rng.normal(size=(100, 4)) * 0.01 + [0, 1, 0, 0],
                            rng.normal(size=(9_900, 4)) * [5, 0.01, 5, 5]]).astype(np.float32)
    count, goods_axes, member_axes = stretched_axes(_vectors(spark, members))
    assert count == 200
    measured = lengths(goods, goods_axes)
    order = np.argsort(-measured)
    best = BestGoods(np.arange(200), members, 12, member_axes)
    assert not best.add(order[:3000], goods[order[:3000]], measured[order[:3000]])
    scores = members.astype(float) @ goods.T.astype(float)
    assert np.allclose(best.scores, -np.sort(-scores, axis=1)[:, :12])


def test_members_on_one_line_or_without_length(spark):
    members = np.array([[1, 1, 0], [2, 2, 0], [0, 0, 0]])
    goods = np.array([[1, 0, 9], [3, 0, 0], [-1, 1, 5], [2, 2, 0]])
    got = {r["member"]: r for r in best_goods(_vectors(spark, members), _vectors(spark, goods), 2).collect()}
    assert got[0]["goods"] == got[1]["goods"] == [3, 1] and got[1]["scores"] == [8, 6] and got[2]["scores"] == [0, 0]
    only_empty = best_goods(_vectors(spark, members[2:]), _vectors(spark, goods), 2).collect()
    assert [r["scores"] for r in only_empty] == [[0, 0]]
