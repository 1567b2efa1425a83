"""Term hashing, TF-IDF and clustering laws on goods texts and vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cartwright.operators import cluster
from cartwright.operators import text as tx
from cartwright.plans import text_jobs


def test_terms_are_counted_per_bucket(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a", ""]), (2, [])], "text_id long, words array<string>")
    rows = tx.term_frequencies(df).collect()
    assert sorted(r["tf"] for r in rows) == [1.0, 1.0, 2.0] and {r["text_id"] for r in rows} == {1}


def test_tokens_follow_split_rules(spark):
    # Hand-made segments covering empty, separator-only, double and trailing separators.
    rows = [(1, "Red apple red"), (2, ""), (3, " \t "), (4, "blue  apple "), (5, "\tA"), (6, None)]
    df = spark.createDataFrame(rows, "text_id long, segment string")
    got = {r["text_id"]: r["words"] for r in tx.tokenize_corpus(df).collect()}
    assert got == {1: ["red", "apple", "red"], 2: [""], 3: [], 4: ["blue", "", "apple"],
                   5: ["", "a"], 6: None}


def test_tfidf_hand_worked(spark):
    rows = [(1, "Red apple red"), (2, "green apple"), (3, "blue  apple ")]
    df = spark.createDataFrame(rows, "text_id long, segment string").withColumn("internal_id", F.lit("G1"))
    weights = {(r["text_id"], r["word"]): r["weight"] for r in tx.term_weights(tx.documents(df)).collect()}
    assert math.isclose(weights[(1, "red")], 2 * math.log(4 / 2), rel_tol=1e-12)
    assert math.isclose(weights[(1, "apple")], 0.0, abs_tol=1e-12)
    assert math.isclose(weights[(3, "")], math.log(4 / 2), rel_tol=1e-12)


def test_term_frequencies_sum_to_token_count(spark, sf001):
    docs = tx.documents(spark.read.parquet(f"{sf001}/goods_text.parquet"))
    tf = tx.term_frequencies(docs).groupBy("text_id").agg(F.sum("tf").alias("s"))
    sizes = docs.select("text_id", F.size("words").alias("n")).where("n > 0")
    bad = tf.join(sizes, "text_id", "full").where(
        F.col("s").isNull() | F.col("n").isNull() | (F.col("s") != F.col("n")))
    assert bad.count() == 0


def test_tfidf_weights_follow_formula(spark, sf001):
    out = text_jobs.tfidf(spark, sf001)
    docs = tx.documents(spark.read.parquet(f"{sf001}/goods_text.parquet"))
    n = docs.count()
    tf = tx.term_frequencies(docs)
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    expected = tf.join(df, "bucket").select(
        "text_id", "bucket", (F.col("tf") * F.log((F.lit(n) + 1) / (F.col("df") + 1))).alias("w"))
    joined = out.join(expected, ["text_id", "bucket"], "full")
    assert joined.where(F.col("weight").isNull() | F.col("w").isNull()).count() == 0
    assert joined.where(F.abs(F.col("weight") - F.col("w")) > 1e-9).count() == 0


def test_kmeans_points_sit_at_nearest_centre(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 4)) * 20
    rows = [(i, [float(x) for x in centres[i % 3] + rng.normal(size=4)]) for i in range(300)]
    rows.append((900, [1.0, 2.0]))          # a short vector is left out
    rows.append((901, None))                # a missing vector is left out
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = cluster.usable_vectors(df, "embedding", 4)
    out, cent = cluster.kmeans_assign(usable, "vec_id", "embedding", k=3, seed=1)
    res = {r["vec_id"]: (r["cluster"], r["distance"]) for r in out.collect()}
    assert set(res) == set(range(300))
    c = {r["cluster"]: np.array(r["centre"]) for r in cent.collect()}
    for vid, vec in rows[:300]:
        d = {k: np.linalg.norm(np.array(vec) - v) for k, v in c.items()}
        best = min(d, key=lambda k: (d[k], k))
        assert res[vid][0] == best
        assert math.isclose(res[vid][1], d[best], rel_tol=1e-9)
    # planted groups are recovered up to relabelling
    labels = {res[i][0] for i in range(0, 300, 3)}
    assert len(labels) == 1


def test_goods_text_clusters_keep_copies_together(spark, sf001):
    out = text_jobs.goods_text_clusters(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/goods_text.parquet")
    joined = out.join(texts, "text_id").groupBy("segment").agg(F.countDistinct("cluster").alias("k"))
    assert joined.where("k > 1").count() == 0
    assert out.agg(F.min("cluster"), F.max("cluster")).first()[1] < 28


def test_embedding_clusters_follow_nearest_centre(spark, sf001):
    emb = cluster.usable_vectors(spark.read.parquet(f"{sf001}/embeddings.parquet"), "embedding", 64)
    out, cent = cluster.kmeans_assign(emb, "vec_id", "embedding", k=10, max_iter=20, tol=1e-4)
    centres = {r["cluster"]: np.array(r["centre"]) for r in cent.collect()}
    vectors = {r["vec_id"]: np.array(r["embedding"], dtype=np.float64) for r in emb.collect()}
    got = {r["vec_id"]: (r["cluster"], r["distance"]) for r in out.collect()}
    assert set(got) == set(vectors)
    for vid, vec in vectors.items():
        d = {k: np.linalg.norm(vec - c) for k, c in centres.items()}
        best = min(d.values())
        assert d[got[vid][0]] <= best + 1e-9
        assert math.isclose(got[vid][1], d[got[vid][0]], rel_tol=1e-6, abs_tol=1e-9)
