"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cartwright.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, component string"


def all_pairs(rows: list[tuple]) -> dict:
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
              if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w in usable if j != i and len(w) == len(v)
                 and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.9} for i, v in usable}
    out = {}
    for i, _ in rows:
        reached, fresh = {i}, [i]
        while fresh:
            more = links.get(fresh.pop(), set()) - reached
            reached |= more
            fresh += more
        out[i] = (len(links.get(i, ())), min(reached), min(reached) == i)
    return out


def found(spark, rows: list[tuple], **options) -> dict:
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = embedding_dedup.near_duplicates(frame, **options).collect()
    assert len(got) == len(rows)
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}


def planted(rng, n: int, near: int, size: int = 32) -> np.ndarray:
    """Random directions, of which the last ``near`` lie at a cosine of 0.9 to 0.96 to one of the first."""
    rows = rng.normal(size=(n, size))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    base = rows[:near]
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.96, (near, 1))
    rows[n - near:] = cosine * base + np.sqrt(1 - cosine**2) * side
    return rows


@pytest.mark.parametrize("block_vectors", [4000, 7])
def test_all_links_of_a_small_table(spark, block_vectors):
    rng = np.random.default_rng(2)
    vectors = planted(rng, 300, 60)
    loose = rng.normal(size=32) + 0.3 * rng.normal(size=(60, 32))  # a group wider than one link
    dense = rng.normal(size=32) + 0.01 * rng.normal(size=(50, 32))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([vectors, loose, dense, dense[:20]]))]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [1.0, None] * 16), (1004, [float("nan")] + [1.0] * 31),
             (1005, [1.0, 2.0]), (1006, [2.0, 4.0]), (1007, [float("inf")] * 32), (1008, [3e38] * 32)]
    want = all_pairs(rows)
    assert any(n > 0 for n, _, _ in want.values())
    assert found(spark, rows, block_vectors=block_vectors) == want


def test_recall_of_the_forest(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE_VECTORS", 2000)
    monkeypatch.setattr(embedding_dedup, "LEAF_VECTORS", 100)
    near = 1500
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(planted(np.random.default_rng(4), 6000, near))]
    got = found(spark, rows)
    linked = sum(got[i][1] == got[6000 - near + i][1] for i in range(near))
    assert linked >= 0.95 * near
    assert sum(n for n, _, _ in got.values()) <= 2 * near


def test_repeated_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (None, [0.0, 1.0], "")], SCHEMA)
    got = sorted(map(tuple, embedding_dedup.near_duplicates(frame).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]
    assert found(spark, []) == {}
