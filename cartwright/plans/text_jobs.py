"""Goods-text and vector jobs: tokens, term counts, TF-IDF, copies, cleaning, clusters.

Each job takes ``(spark, data_dir)`` and reads ``goods_text`` (or
``embeddings``).  A SQL statement for DuckDB stands beside each job whose result
it states; hashed buckets have no SQL statement, as DuckDB has no MurmurHash3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import cluster
from cartwright.operators import text as tx
from cartwright.session import run_dir
from cartwright.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goods_text")


_SEP = r"[ \t\n\x0B\f\r]"
_WORDS = rf"""CASE WHEN segment IS NULL THEN NULL
       WHEN segment = '' THEN ['']
       WHEN regexp_replace(lower(segment), '{_SEP}+$', '') = '' THEN CAST([] AS VARCHAR[])
       ELSE regexp_split_to_array(regexp_replace(lower(segment), '{_SEP}+$', ''), '{_SEP}') END"""
_WORD_WEIGHTS = f"""
WITH docs AS (SELECT text_id, {_WORDS} AS words FROM goods_text WHERE segment IS NOT NULL),
n AS (SELECT count(*) AS n FROM docs),
tok AS (SELECT text_id, unnest(words) AS word FROM docs),
tf AS (SELECT text_id, word, count(*) AS tf FROM tok GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
w AS (SELECT tf.text_id, tf.word, CAST(tf.tf AS BIGINT) AS tf, CAST(df.df AS BIGINT) AS df,
             tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
      FROM tf JOIN df USING (word), n)
"""


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each goods text as its lower-case word list."""
    return tx.tokenize_corpus(_texts(spark, data_dir))


TOKENIZED_TEXTS_SQL = f"SELECT text_id, {_WORDS} AS words FROM goods_text"


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (262,144 buckets) per goods text."""
    return tx.term_frequencies(tx.documents(_texts(spark, data_dir)))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency; the fitted
    document frequencies are saved to weight new texts the same way."""
    docs = tx.documents(_texts(spark, data_dir))
    counts = tx.term_frequencies(docs)
    fitted = tx.fit_document_frequencies(counts, docs, "bucket")
    path = run_dir(spark, "tfidf") + "/document_frequencies"
    fitted.save(path)
    fitted = tx.DocumentFrequencies.load(spark, path)
    return tx.apply_idf(counts, fitted).select("text_id", "bucket", "weight")


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each distinct word of each goods text."""
    return tx.term_weights(tx.documents(_texts(spark, data_dir)))


WORD_WEIGHTS_SQL = _WORD_WEIGHTS + "SELECT text_id, word, tf, df, weight FROM w"


def top_terms_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-weighted non-empty words of each goods text."""
    return tx.top_terms(tx.term_weights(tx.documents(_texts(spark, data_dir))), 5)


TOP_WORDS_PER_TEXT_SQL = _WORD_WEIGHTS + """
SELECT text_id, CAST(rank AS INTEGER) AS rank, word, weight FROM (
  SELECT text_id, word, weight,
         row_number() OVER (PARTITION BY text_id ORDER BY weight DESC, word) AS rank
  FROM w WHERE word <> '') WHERE rank <= 5
"""


def dedupe_goods_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative per set of identical goods texts, with copies and goods."""
    return tx.dedupe_texts(_texts(spark, data_dir))


DISTINCT_TEXTS_SQL = """
SELECT min(text_id) AS keep_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT internal_id) AS BIGINT) AS goods
FROM goods_text WHERE segment IS NOT NULL GROUP BY segment
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods texts with a blank flag, numbers bracketed and cut to 200 code points."""
    return tx.clean_text(_texts(spark, data_dir), 200)


CLEANED_TEXTS_SQL = r"""
SELECT text_id, is_blank,
       CASE WHEN is_blank THEN segment
            ELSE substring(regexp_replace(segment, '([0-9]+)', '<\1>', 'g'), 1, 200) END AS cleaned
FROM (SELECT text_id, segment,
             segment IS NULL OR regexp_full_match(segment, '[\x00-\x20]*') AS is_blank
      FROM goods_text)
"""


def goods_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods texts grouped into 28 topics by k-means on their TF-IDF vectors."""
    return tx.cluster_texts(tx.documents(_texts(spark, data_dir)), k=28)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors clustered into 10 groups, with each one's distance to its centre."""
    emb = cluster.usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding", 64)
    assigned, _ = cluster.kmeans_assign(emb, "vec_id", "embedding", k=10, max_iter=20, tol=1e-4)
    return assigned.select("vec_id", "cluster", F.col("distance").cast("double"))
