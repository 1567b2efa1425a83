"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lower-cased words and their beginnings, hashed into buckets.  Besides
a weight, each bucket has a short vector, and the product of two vectors weighs the presence
of both, such as an insult beside the mention of a group.  Only buckets whose share differs
most between the labels take part.

Defined results: an empty or null text has no terms and gets the bias alone.  Without any
labelled text, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import held_out, split_words, text_array, written
from cartwright.llm.labels import FOLDS, labelled_texts
from cartwright.sources.tables import read_table

BUCKETS, SELECTED, FACTORS = 1 << 20, 2000, 8
BEGINNINGS = range(4, 9)
MARKS = ".,;:!?\"'()[]{}|#$%&*<>"


def word_terms(word: str) -> list[int]:
    """The buckets of a word and of its beginnings."""
    word = word.strip(MARKS).lower()
    if not word:
        return []
    return [crc32(word.encode()) % BUCKETS, *(crc32(b"^" + word[:n].encode()) % BUCKETS
                                              for n in BEGINNINGS if n <= len(word))]


def text_terms(texts: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms: sorted text numbers, and the terms' entries in ``number``.

    Terms whose entry is negative are left out.
    """
    codes, offsets, words = split_words(texts, lower=True)
    lists = [[t for t in (number[b] for b in word_terms(w)) if t >= 0] for w in words.to_pylist()]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.array([t for own in lists for t in own], np.int64)
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    used = sizes[codes] > 0
    codes, text = codes[used], text[used]
    repeat = sizes[codes]
    within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    pairs = np.unique(np.repeat(text, repeat) * BUCKETS + flat[np.repeat(starts[codes], repeat) + within])
    return pairs // BUCKETS, pairs % BUCKETS


def term_rows(number: np.ndarray):
    """A mapInArrow function from (doc_id, label, text) to (label, terms)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                text, term = text_terms(text_array(batch, "text"), number)
                offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(term.astype(np.int32)))],
                    names=["label", "terms"])
    return run


@dataclass
class FactorizationMachine:
    """Weights of the selected buckets; ``number`` maps a bucket to its row or to -1."""

    number: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        text, term = text_terms(texts, self.number)
        linear = np.bincount(text, self.weights[term], minlength=len(texts))
        pairs = np.zeros(len(texts))
        for factor in self.factors.T:
            value = factor[term]
            pairs += np.bincount(text, value, minlength=len(texts)) ** 2 - np.bincount(text, value**2, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def train(terms: list[np.ndarray], labels: np.ndarray, n_terms: int, epochs: int = 12, rate: float = 0.02,
          decay: float = 1e-4, seed: int = 1) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors by Adam on the logistic loss of small random batches."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    parameters = [np.array([np.log(share / (1 - share))]), np.zeros(n_terms), rng.normal(0, 0.01, (n_terms, FACTORS))]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    t = 0
    for _ in range(epochs):
        order = rng.permutation(len(terms))
        for at in range(0, len(order), 256):
            t += 1
            rows = order[at: at + 256]
            x = np.zeros((len(rows), n_terms))
            x[np.repeat(np.arange(len(rows)), [len(terms[i]) for i in rows]), np.concatenate([terms[i] for i in rows])] = 1
            bias, weights, factors = parameters
            sums = x @ factors
            margin = bias + x @ weights + ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1)) / 2
            error = (labels[rows] - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))) / len(rows)
            pull = error @ x
            slopes = [error.sum(keepdims=True), pull - decay * weights,
                      x.T @ (error[:, None] * sums) - pull[:, None] * factors - decay * factors]
            for p, s, m, v in zip(parameters, slopes, first, second):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                p += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return float(parameters[0][0]), parameters[1], parameters[2]


def fit(labelled: DataFrame) -> FactorizationMachine:
    """A machine for texts labelled 0 or 1 (doc_id, label, text); their number must be bounded."""
    rows = written(labelled.mapInArrow(term_rows(np.arange(BUCKETS)), "label int, terms array<int>"), "toxicity-terms")
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    number = np.full(BUCKETS, -1, np.int32)
    if not ones or not zeros:
        return FactorizationMachine(number, 30.0 if ones else -30.0, np.zeros(0), np.zeros((0, FACTORS)))
    found = (rows.select("label", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("label").alias("one"), F.count("*").alias("n")))
    overall = F.col("n") / (ones + zeros)
    apart = F.abs(F.col("one") / ones - (F.col("n") - F.col("one")) / zeros) / F.sqrt(
        (overall * (1 - overall) + 1 / (ones + zeros)) * (1 / ones + 1 / zeros))
    chosen = [r.term for r in found.where("n > 1").orderBy(apart.desc(), "term").limit(SELECTED).collect()]
    number[chosen] = np.arange(len(chosen))
    kept = rows.select("label", F.array_intersect("terms", F.lit(chosen).cast("array<int>")).alias("terms")).toArrow()
    terms = [number[np.array(t, np.int64)] for t in kept["terms"].to_pylist()]
    return FactorizationMachine(number, *train(terms, kept["label"].to_numpy().astype(float), len(chosen)))


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) of each row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.score(text_array(batch, "text")))],
                                                 names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them by id is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    machine = fit(labelled_texts(docs, read_table(spark, data_dir, "labels"), "toxic"))
    return score(docs, machine).select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
