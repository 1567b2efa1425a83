"""Text features of goods texts: tokens, hashed term counts, TF-IDF, copies, cleaning.

Terms are hashed by ``pyspark.ml``; everything else is built-in expressions,
aggregations and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from cartwright.functions.text import (
    NUM_BUCKETS, NUMBER_PATTERN, NUMBER_REPLACEMENT, is_blank, replace_all, tokenize,
    truncate_code_points)


def tokenize_corpus(texts: DataFrame, id_col: str = "text_id", text_col: str = "segment") -> DataFrame:
    """``(text_id, words)``: each text lower-cased and split at every single separator."""
    return texts.select(id_col, tokenize(F.col(text_col)).alias("words"))


def documents(texts: DataFrame, id_col: str = "text_id", text_col: str = "segment") -> DataFrame:
    """The corpus: texts with a non-null segment, each row its own document, with its words."""
    return texts.where(F.col(text_col).isNotNull()).select(
        id_col, tokenize(F.col(text_col)).alias("words"))


def word_counts(docs: DataFrame, id_col: str = "text_id") -> DataFrame:
    """``(text_id, word, tf)``: occurrences of each distinct word per document."""
    return (docs.select(id_col, F.explode("words").alias("word"))
            .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("tf")))


def term_frequencies(docs: DataFrame, id_col: str = "text_id") -> DataFrame:
    """``(text_id, bucket, tf)``: hashed term counts per document; colliding words add up."""
    counted = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS).transform(docs)
    counted = counted.select(id_col, unwrap_udt("tf").alias("tf"))
    return (counted.select(id_col, F.explode(F.arrays_zip("tf.indices", "tf.values")).alias("entry"))
            .select(id_col, F.col("entry.indices").alias("bucket"), F.col("entry.values").alias("tf")))


@dataclass
class DocumentFrequencies:
    """Fitted document frequencies: ``df`` per bucket (or word) and the corpus size."""

    table: DataFrame
    key: str
    num_docs: int

    def save(self, path: str) -> None:
        self.table.write.mode("errorifexists").parquet(f"{path}/df")
        self.table.sparkSession.createDataFrame(
            [(self.num_docs, self.key)], "num_docs long, key string").write.mode("errorifexists").parquet(
            f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> "DocumentFrequencies":
        meta = spark.read.parquet(f"{path}/meta").first()
        return cls(spark.read.parquet(f"{path}/df"), meta["key"], int(meta["num_docs"]))


def fit_document_frequencies(counts: DataFrame, docs: DataFrame, key: str) -> DocumentFrequencies:
    """Number of documents holding each bucket or word, over the whole corpus."""
    table = counts.groupBy(key).agg(F.count(F.lit(1)).alias("df"))
    return DocumentFrequencies(table, key, docs.count())


def idf_weight(tf, df, num_docs: int):
    """``tf * ln((N + 1) / (df + 1))``: natural log, no normalisation."""
    return tf * F.log((F.lit(num_docs) + 1) / (df + 1))


def apply_idf(counts: DataFrame, fitted: DocumentFrequencies) -> DataFrame:
    """Weight term counts by fitted inverse document frequency.

    Hash buckets number at most 262,144, so the bucket table is broadcast;
    a word table grows with the vocabulary and is joined by shuffle instead.
    """
    side = F.broadcast(fitted.table) if fitted.key == "bucket" else fitted.table
    return counts.join(side, fitted.key).withColumn(
        "weight", idf_weight(F.col("tf"), F.col("df"), fitted.num_docs))


def term_weights(docs: DataFrame, id_col: str = "text_id") -> DataFrame:
    """``(text_id, word, tf, df, weight)`` per distinct word of each document."""
    counts = word_counts(docs, id_col)
    fitted = fit_document_frequencies(counts, docs, "word")
    return apply_idf(counts, fitted).select(id_col, "word", "tf", "df", "weight")


def top_terms(weights: DataFrame, n: int = 5, id_col: str = "text_id") -> DataFrame:
    """Each document's ``n`` highest-weighted non-empty words, ties by word."""
    from cartwright.operators.catalog import top_n_per_group

    ranked = top_n_per_group(weights.where(F.col("word") != ""), id_col,
                             [F.col("weight").desc(), F.col("word").asc()], n)
    return ranked.select(id_col, F.col("rank").cast("int"), "word", "weight")


def dedupe_texts(texts: DataFrame, id_col: str = "text_id", text_col: str = "segment") -> DataFrame:
    """One row per distinct text: smallest id holding it, copies and distinct goods."""
    return (texts.where(F.col(text_col).isNotNull())
            .groupBy(text_col).agg(F.min(id_col).alias("keep_id"),
                                   F.count(F.lit(1)).alias("copies"),
                                   F.countDistinct("internal_id").alias("goods"))
            .select("keep_id", "copies", "goods"))


def clean_text(texts: DataFrame, max_length: int = 200, id_col: str = "text_id",
               text_col: str = "segment", pattern: str = NUMBER_PATTERN,
               replacement: str = NUMBER_REPLACEMENT) -> DataFrame:
    """Blank flag and cleaned text: every ``pattern`` match replaced (numbers bracketed by
    default), then cut to ``max_length`` code points.

    Blank values (null, or only characters up to U+0020) pass through unchanged,
    and a blank pattern replaces nothing.
    """
    seg = F.col(text_col)
    blank = is_blank(seg)
    cleaned = F.when(blank, seg).otherwise(
        truncate_code_points(replace_all(seg, pattern, replacement), max_length))
    return texts.select(id_col, blank.alias("is_blank"), cleaned.alias("cleaned"))


def tfidf_vectors(docs: DataFrame, num_features: int = NUM_BUCKETS, only_used: bool = False) -> DataFrame:
    """Hashed TF-IDF vectors of every document, with ``pyspark.ml`` stages.

    Inverse document frequencies are fitted over all documents, including those
    without tokens, so ``N`` is the corpus size.  ``only_used`` cuts out buckets that no document uses.
    """
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(docs)
    model = IDF(inputCol="tf", outputCol="features").fit(tf)
    used = [i for i, n in enumerate(model.docFreq) if n] if only_used else []
    if not used or 2 * len(used) > num_features:
        return model.transform(tf)
    weighted = model.setOutputCol("weighted").transform(tf)
    return VectorSlicer(inputCol="weighted", outputCol="features", indices=used).transform(weighted)


def cluster_texts(docs: DataFrame, k: int = 28, max_iter: int = 20, tol: float = 1e-4,
                  seed: int = 28, id_col: str = "text_id", docs_per_partition: int = 20_000) -> DataFrame:
    """``(text_id, cluster)`` from k-means on TF-IDF vectors; texts with no tokens are left out.

    Every Lloyd round sends ``k`` dense partial sums as wide as the vectors from each partition.
    So hash buckets that no text uses are cut out, which changes no distance, and there are no more
    partitions than the session runs tasks at once, and fewer for a small corpus.
    """
    spoken = F.size("words") > 0
    if docs.where(spoken).isEmpty():
        return docs.where(spoken).select(id_col, F.lit(0).alias("cluster"))
    vectors = tfidf_vectors(docs, only_used=True).where(spoken)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.repartition(min(cores, 1 + vectors.count() // docs_per_partition))
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(id_col, F.col("cluster").cast("int"))
