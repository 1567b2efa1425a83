"""Document log-probabilities from a log-bilinear model trained by noise-contrastive estimation.

The model predicts every word that has at least a hundred-thousandth of all tokens, the end
of the text, or the class of all rarer words, from the words before it.  Each word has a
context vector and an output vector; the context vectors of the last words, weighted by
their distance, add up to a prediction, and its product with an output vector is a score.

Outputs have two levels, so that probabilities are normalised exactly and cheaply: the
commonest words, the end, the rarer words and groups of the remaining words compete first,
then the words within a group.  A rarer word has its smoothed share of its class, from
counts over the whole training corpus; texts are joined with the count table for these.

Spark trains on all texts: each task improves the model on its own part, and the parts'
models are averaged by their numbers of tokens.

Defined results: a null or empty text is an end only.  Repeated rows are scored alike.  With
no training text, every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import held_out, split_words, text_array, written
from cartwright.sources.tables import read_table

#: Words with at least this share of all tokens are at most its inverse in number, so the model's size is bounded.
COMMON_SHARE, LEAST_COUNT = 1 / 100_000, 5
#: Words before the predicted one, length of their vectors, and words that need no group.
CONTEXT, DIMENSIONS, UNGROUPED = 4, 16, 100
#: Tokens per update, noise words per update, and the first rate of learning.
BATCH, NOISE, RATE = 4096, 48, 0.1
#: A training task reads at least so many tokens, and on a large corpus about so many.
LEAST_TASK, LARGE_TASK = 1_000_000, 150_000_000
#: A corpus with fewer tokens is learnt from several times, so that the model sees about so many.
SEEN_TOKENS, MOST_REPEATS = 10_000_000, 40
SMOOTHING = 0.1
ROWS = 2000
BLOCK = 1 << 16


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a batch's texts with their counts."""
    for batch in batches:
        parts = []
        for at in range(0, batch.num_rows, ROWS):
            codes, _, words = split_words(text_array(batch.slice(at, ROWS), "text"), lower=True)
            parts.append(pa.table({"word": words, "n": np.bincount(codes, minlength=len(words))}))
        total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]) if parts else None
        if total is not None and total.num_rows:
            yield from (pa.table({"word": total["word"].cast(pa.string()), "n": total["n_sum"]})
                        .combine_chunks().to_batches(max_chunksize=50_000))


def steps(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
    """All texts' outputs in a row, the offsets of each text's outputs, and the texts' words.

    An output is a word's number in the vocabulary, or one for all other words and one for the end.
    """
    codes, offsets, words = split_words(texts, lower=True)
    n = len(vocabulary)
    output = pc.index_in(words, value_set=vocabulary).fill_null(n).to_numpy(zero_copy_only=False)[codes]
    return np.insert(output, offsets[1:], n + 1), offsets + np.arange(len(offsets)), (codes, offsets, words)


def contexts(output: np.ndarray, bounds: np.ndarray, before_start: int) -> np.ndarray:
    """The outputs before each one in its text, nearest first; ``before_start`` stands before the text."""
    place = np.arange(len(output))[:, None] - np.arange(1, CONTEXT + 1)
    first = np.repeat(bounds[:-1], np.diff(bounds))[:, None]
    return np.where(place >= first, output[np.maximum(place, 0)], before_start)


@dataclass
class LogBilinear:
    """Vectors of ``n_words`` words, commonest first, and how outputs are grouped.

    ``arrays`` are: context vectors, weights by distance, vectors and biases of the first
    level (ungrouped words, other words, end, groups), vectors and biases of grouped words.
    """

    n_words: int
    arrays: list[np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 1) -> LogBilinear:
        """A model that knows the outputs' counts (words, other words, end) and nothing of contexts."""
        n, rng = len(counts) - 2, np.random.default_rng(seed)
        model = cls(n, [])
        first = np.bincount(model.first_level(np.arange(n + 2)), counts + SMOOTHING)
        grouped = counts[model.top:n] + SMOOTHING
        vectors = lambda rows: rng.normal(0, 0.1, (rows, dimensions)).astype(np.float32)
        model.arrays = [vectors(n + 3), np.ones((CONTEXT, dimensions), np.float32),
                        vectors(len(first)), np.log(first / first.sum()).astype(np.float32),
                        vectors(len(grouped)), np.log(grouped / grouped.sum()).astype(np.float32)]
        return model

    @property
    def top(self) -> int:
        return min(self.n_words, UNGROUPED)

    @property
    def group_size(self) -> int:
        return max(1, int(np.ceil(np.sqrt(self.n_words - self.top))))

    def first_level(self, output: np.ndarray) -> np.ndarray:
        """The first-level number of outputs."""
        group = self.top + 2 + (output - self.top) // self.group_size
        return np.where(output >= self.n_words, output - self.n_words + self.top, np.where(output < self.top, output, group))

    def predictions(self, context: np.ndarray) -> np.ndarray:
        vectors, weights = self.arrays[:2]
        return sum(vectors.take(context[:, i], axis=0) * weights[i] for i in range(CONTEXT))

    def log_probabilities(self, context: np.ndarray, output: np.ndarray) -> np.ndarray:
        """The natural log-probability of each output after its context."""
        _, _, first, first_bias, grouped, grouped_bias = self.arrays
        result = np.empty(len(output))
        for at in range(0, len(output), 131_072):
            out, predicted = output[at: at + 131_072], self.predictions(context[at: at + 131_072])
            chance = log_softmax_at(predicted, first, first_bias, self.first_level(out))
            inner = np.flatnonzero((out >= self.top) & (out < self.n_words))
            group, place = np.divmod(out[inner] - self.top, self.group_size)
            order = np.argsort(group.astype(np.int16 if self.group_size < 2**15 else np.int64), kind="stable")
            inner, group, place = inner[order], group[order], place[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for a, b in zip(starts, np.append(starts[1:], len(group))):
                low = group[a] * self.group_size
                members, rows = slice(low, low + self.group_size), inner[a:b]
                chance[rows] += log_softmax_at(predicted[rows], grouped[members], grouped_bias[members], place[a:b])
            result[at: at + 131_072] = chance
        return result

    def learn(self, context: np.ndarray, output: np.ndarray, noise: list[np.ndarray], squares: list[np.ndarray],
              rng: np.random.Generator) -> None:
        """One update by noise-contrastive estimation at both levels.

        ``noise`` has the outputs' shares at both levels, ``squares`` the sums of squared slopes.
        """
        vectors, weights = self.arrays[:2]
        before = [vectors.take(context[:, i], axis=0) for i in range(CONTEXT)]
        predicted = sum(b * w for b, w in zip(before, weights))
        pull = np.zeros_like(predicted)
        inner = np.flatnonzero((output >= self.top) & (output < self.n_words))
        for level, rows, target in ((0, None, self.first_level(output)), (1, inner, output.take(inner) - self.top)):
            if not len(target):
                continue
            vectors, bias = self.arrays[2 + 2 * level: 4 + 2 * level]
            drawn = np.minimum(np.searchsorted(np.cumsum(noise[level]), rng.random(NOISE)), len(bias) - 1)
            own = predicted if rows is None else predicted.take(rows, axis=0)
            offset = bias - np.log(NOISE * noise[level])
            aims, others = vectors.take(target, axis=0), vectors.take(drawn, axis=0)
            right = 1 - sigmoid(np.einsum("ij,ij->i", own, aims) + offset.take(target))
            wrong = own @ others.T
            wrong += offset.take(drawn)
            wrong = -sigmoid(wrong)
            aims *= right[:, None]
            aims += wrong @ others
            if rows is None:
                pull += aims
            else:
                pull[rows] += aims
            slopes = np.empty((len(target) + NOISE, own.shape[1]), np.float32)
            np.multiply(right[:, None], own, out=slopes[:len(target)])
            np.matmul(wrong.T, own, out=slopes[len(target):])
            step(np.concatenate([target, drawn]), (vectors, squares[2 + 2 * level], slopes),
                 (bias, squares[3 + 2 * level], np.concatenate([right, wrong.sum(axis=0)])))
        slopes = np.stack([np.einsum("ij,ij->j", pull, b) for b in before])
        ids, changes = context.T.ravel(), np.concatenate([pull * w for w in weights])
        step(np.arange(CONTEXT), (weights, squares[1], slopes))
        step(ids, (self.arrays[0], squares[0], changes))


def sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def log_softmax_at(predicted: np.ndarray, vectors: np.ndarray, bias: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log of the softmax of each prediction's scores at one column.

    Scores are made for a few rows at a time, so that they stay in the processor's cache.
    """
    result, ones = np.empty(len(predicted)), np.ones(len(bias), np.float32)
    for at in range(0, len(predicted), 1024):
        scores = predicted[at: at + 1024] @ vectors.T
        scores += bias
        own = scores[np.arange(len(scores)), column[at: at + 1024]].astype(np.float64)
        with np.errstate(over="ignore"):
            total = np.exp(scores) @ ones
        if not (total.min() > 1e-30 and total.max() < 1e30):  # too small or large for single precision
            most = scores.max(axis=1)
            total = np.exp(scores - most[:, None]) @ ones
            own -= most
        result[at: at + 1024] = own - np.log(total.astype(np.float64))
    return result


def step(ids: np.ndarray, *parameters: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
    """Move the rows ``ids`` of each (values, squares, slopes) along their summed slopes.

    Each value moves at a rate that falls with its past slopes.
    """
    ids = ids.astype(np.int32)
    order = np.argsort(ids)
    ids = ids.take(order)
    starts = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
    rows = ids.take(starts)
    for values, squares, slopes in parameters:
        total = np.add.reduceat(slopes.take(order, axis=0), starts, axis=0)
        past = squares.take(rows, axis=0)
        past += total * total
        squares[rows] = past
        past += 1e-8
        total *= RATE
        total /= np.sqrt(past, out=past)
        total += values.take(rows, axis=0)
        values[rows] = total


def trained_part(model: LogBilinear, vocabulary: pa.Array, repeats: int):
    """A mapInArrow function that improves the model on a partition's texts and returns it in blocks, times its tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        noise = [np.exp(model.arrays[i]) for i in (3, 5)]
        own = LogBilinear(model.n_words, [a.copy() for a in model.arrays])
        squares, rng, tokens = [np.full_like(a, 1.0) for a in own.arrays], np.random.default_rng(1), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                output, bounds, _ = steps(text_array(batch.slice(at, ROWS), "text"), vocabulary)
                context = contexts(output, bounds, model.n_words + 2)
                order = np.concatenate([rng.permutation(len(output)) for _ in range(repeats)])
                tokens += len(output)
                for start in range(0, len(order), BATCH):
                    rows = order[start: start + BATCH]
                    own.learn(context.take(rows, axis=0), output.take(rows), noise, squares, rng)
        if tokens:
            flat = np.concatenate([a.ravel() for a in own.arrays]).astype(np.float64) * tokens
            for block, at in enumerate(range(0, len(flat), BLOCK)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([tokens]), pa.array([flat[at: at + BLOCK].tobytes()], pa.binary())],
                    names=["block", "tokens", "total"])
    return run


def summed(parts: pa.Table) -> pa.Table:
    """The sum of one block over all parts."""
    total = sum(np.frombuffer(v.as_buffer(), np.float64) for v in parts["total"])
    return pa.table({"block": parts["block"][:1], "tokens": [pc.sum(parts["tokens"]).as_py()],
                     "total": pa.array([total.tobytes()], pa.binary())})


def train(texts: DataFrame, vocabulary: pa.Array, counts: np.ndarray) -> LogBilinear:
    """A model fitted to all ``texts``; ``counts`` are those of the vocabulary, of other words and of ends."""
    model, tokens = LogBilinear.start(counts), int(counts.sum())
    if tokens == 0:
        return model
    tasks = min(tokens // LEAST_TASK, max(2 * texts.sparkSession.sparkContext.defaultParallelism, tokens // LARGE_TASK))
    repeats = min(MOST_REPEATS, max(1, SEEN_TOKENS // tokens))
    schema = "block long, tokens long, total binary"
    blocks = (texts.coalesce(max(1, tasks)).mapInArrow(trained_part(model, vocabulary, repeats), schema)
              .groupBy("block").applyInArrow(summed, schema).collect())
    flat = np.concatenate([np.frombuffer(r.total, np.float64) / r.tokens for r in sorted(blocks, key=lambda r: r.block)])
    parts = np.split(flat, np.cumsum([a.size for a in model.arrays])[:-1])
    return LogBilinear(model.n_words, [p.reshape(a.shape).astype(np.float32) for p, a in zip(parts, model.arrays)])


@dataclass
class LanguageModel:
    """The trained model with its vocabulary, and what the corpus's counts add to it."""

    vocabulary: pa.Array
    counts: np.ndarray
    network: LogBilinear
    ends: int
    tokens: int
    types: int
    others: float

    def score_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row what is known without the count table, and the words to look up there."""
        n = len(self.vocabulary)
        smoothed = np.append(np.log10(self.counts + SMOOTHING), [0.0, 0.0])
        of_class = np.where(np.arange(n + 2) == n, np.log10(self.others), 0)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                output, bounds, (codes, offsets, words) = steps(text_array(batch, "text"), self.vocabulary)
                sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
                chance = self.network.log_probabilities(contexts(output, bounds, n + 2), output) / np.log(10)
                rare = np.delete(output, bounds[1:] - 1) == n
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(rare)])[offsets].astype(np.int32)),
                    words.take(pa.array(codes[rare])).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(np.diff(bounds)), pa.array(sums(output < n)), pa.array(sums(smoothed[output])),
                     pa.array(sums(chance - of_class[output])), lists],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])


def fit(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[LanguageModel, DataFrame]:
    """A model of the texts of ``docs``, and the count of each of their words."""
    texts = docs.select("text")
    counts = written(texts.mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                     "lm-counts")
    ends = docs.count()
    words, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(least_count, words * COMMON_SHARE)).orderBy(F.desc("n"), "word").toArrow()
    vocabulary, known = common["word"].cast(pa.large_string()).combine_chunks(), common["n"].to_numpy().astype(np.float64)
    rest = words - known.sum()
    network = train(texts, vocabulary, np.append(known, [rest, ends]))
    return LanguageModel(vocabulary, known, network, ends, words + ends, types + (ends > 0),
                         rest + SMOOTHING * (types - len(known) + 1)), counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, held_out, text): token counts and log10 probabilities of its text.

    ``base_score`` is that of the smoothed shares of single words, ``score`` that of the model.
    """
    schema = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, "
              "rare array<string>")
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
                   .mapInArrow(model.score_batches, schema), "lm-rows")
    looked_up = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
                 .agg(F.count("n").alias("rare_known"),
                      F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score")))
    all_shares = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    end = float(np.log10(model.ends + SMOOTHING))
    rare = F.coalesce("rare_score", F.lit(0.0))
    # The model's part already has the class's size taken off each word, so only the counts are missing.
    return rows.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(model.ends > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare + end - F.col("n_tokens") * all_shares).alias("base_score"),
        (F.col("model") + rare).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents, from a model that nine tenths of them train."""
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id"), 10).alias("held_out"), "text")
    return score(docs, *fit(docs.where("not held_out")))
