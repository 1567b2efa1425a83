"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  A line's measures and those of its neighbours weigh for a label,
and so does the step from the previous line's label.  The forward-backward algorithm gives
each line's probability of being good.  Their mean, weighted by length, is turned into the
document's chance to be good by a logistic curve fitted to the labelled documents.

Lines are trained with the label of their document.  Defined results: an empty or null text
is one empty line.  Without any labelled text, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import held_out, text_array, written
from cartwright.llm.labels import FOLDS, labelled_texts
from cartwright.sources.tables import read_table

N_MEASURES = 9
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"


def line_measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The measures and lengths of a text's lines."""
    out, lengths, seen = [], [], set()
    for line in text.split("\n"):
        raw = line.encode()
        words = raw.split()
        n, size = max(1, len(words)), max(1, len(raw))
        share = lambda marks: (len(raw) - len(raw.translate(None, marks))) / size
        out.append((min(len(words), 100) / 100, min(size / n, 20) / 20, share(SYMBOLS) * 5, share(b"!") * 5,
                    share(UPPER), share(DIGITS), 1 - len(set(words)) / n if words else 0.0,
                    float(bool(words) and line in seen), float(not words)))
        lengths.append(len(raw) + 1)
        seen.add(line)
    return np.array(out, np.float32), np.array(lengths, np.float64)


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """A one, a line's measures, and those of the lines before and after it."""
    edge = np.zeros((1, measures.shape[1]), measures.dtype)
    return np.hstack([np.ones((len(measures), 1)), measures, np.vstack([edge, measures[:-1]]),
                      np.vstack([measures[1:], edge])])


def padded(rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Groups of row numbers of about equal lengths, so that padding stays below the data's size."""
    order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
    group: list[int] = []
    for i in order:
        if group and (len(rows[i]) > 1.5 * len(rows[group[0]]) + 2 or len(group) * len(rows[i]) > 200_000):
            yield np.array(group)
            group = []
        group.append(i)
    if group:
        yield np.array(group)


def marginals(good: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain, line): each line's chance to be good, and expected steps.

    ``good`` is the weight for a good line, ``steps`` holds the weights of label pairs.
    """
    n, most = good.shape
    node = np.stack([np.ones_like(good), np.exp(np.clip(good, -30, 30))], axis=2)
    node /= node.sum(axis=2, keepdims=True)
    inside = np.arange(most)[None, :] < lengths[:, None]
    pair = np.exp(steps)
    forward, backward = np.empty((n, most, 2)), np.ones((n, most, 2))
    forward[:, 0] = node[:, 0]
    for t in range(1, most):
        value = (forward[:, t - 1] @ pair) * node[:, t]
        forward[:, t] = value / value.sum(axis=1, keepdims=True)
    for t in range(most - 2, -1, -1):
        value = (backward[:, t + 1] * node[:, t + 1]) @ pair.T
        backward[:, t] = np.where(inside[:, t + 1, None], value / value.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    expected = np.zeros((2, 2))
    if most > 1:
        edge = forward[:, :-1, :, None] * pair * (backward * node)[:, 1:, None, :]
        edge /= edge.sum(axis=(2, 3), keepdims=True)
        expected = (edge * inside[:, 1:, None, None]).sum(axis=(0, 1))
    return both[:, :, 1] / both.sum(axis=2), expected


class LineField:
    """Weights for a line's measures with its neighbours', and for pairs of labels."""

    def __init__(self) -> None:
        self.weights, self.steps = np.zeros(1 + 3 * N_MEASURES), np.zeros((2, 2))
        self.curve = np.zeros(2)

    def fit(self, measures: list[np.ndarray], labels: np.ndarray, rounds: int = 80, rate: float = 0.2,
            decay: float = 1e-3) -> None:
        """Adam on the log-likelihood of all lines; each document weighs the same."""
        groups = []
        for rows in padded(measures):
            most = max(len(measures[i]) for i in rows)
            x = np.zeros((len(rows), most, 1 + 3 * N_MEASURES), np.float32)
            for k, i in enumerate(rows):
                x[k, : len(measures[i])] = with_neighbours(measures[i])
            groups.append((x, np.array([len(measures[i]) for i in rows]), labels[rows]))
        parameters = [self.weights, self.steps]
        first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        total = sum(len(m) for m in measures)
        for t in range(1, rounds + 1):
            slopes = [-decay * self.weights, -decay * self.steps * 10]
            for x, lengths, y in groups:
                chance, expected = marginals(x @ self.weights, lengths, self.steps)
                inside = np.arange(x.shape[1])[None, :] < lengths[:, None]
                slopes[0] = slopes[0] + np.tensordot((y[:, None] - chance) * inside, x, 2) / total
                seen = np.diag([((1 - y) * (lengths - 1)).sum(), (y * (lengths - 1)).sum()])
                slopes[1] = slopes[1] + (seen - expected) / total
            for p, s, m, v in zip(parameters, slopes, first, second):
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                p += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)

    def calibrate(self, means: np.ndarray, labels: np.ndarray, rounds: int = 50) -> None:
        """Fit the logistic curve from lines' means to labels by Newton's method with a small penalty."""
        x = np.stack([np.ones(len(means)), means], axis=1)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (labels - chance) - 0.01 * self.curve
            bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2)
            self.curve = self.curve + np.clip(np.linalg.solve(bend, slope), -5, 5)

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance of each text to be good."""
        measures, sizes = zip(*map(line_measures, texts)) if texts else ((), ())
        x = self.line_means(list(measures), list(sizes))
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * x, -30, 30)))

    def line_means(self, measures: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
        """The mean chance of each text's lines to be good, weighted by length."""
        out = np.zeros(len(measures))
        for rows in padded(measures):
            lengths = np.array([len(measures[i]) for i in rows])
            good = np.zeros((len(rows), lengths.max()))
            for k, i in enumerate(rows):
                good[k, : lengths[k]] = with_neighbours(measures[i]) @ self.weights
            chance, _ = marginals(good, lengths, self.steps)
            for k, i in enumerate(rows):
                out[i] = np.average(chance[k, : lengths[k]], weights=sizes[i])
        return out


def fit(labelled: DataFrame) -> LineField:
    """A field for texts labelled 0 or 1 (doc_id, label, text); their number must be bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures, sizes = zip(*map(line_measures, text_array(batch, "text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([m.ravel() for m in measures], pa.list_(pa.float32())),
                 pa.array(sizes, pa.list_(pa.float64()))], names=["label", "measures", "sizes"])

    schema = "label int, measures array<float>, sizes array<double>"
    rows = written(labelled.mapInArrow(run, schema), "line-measures").toArrow()
    field = LineField()
    if rows.num_rows:
        measures = [np.asarray(m.values).reshape(-1, N_MEASURES) for m in rows["measures"]]
        labels = rows["label"].to_numpy().astype(float)
        field.fit(measures, labels)
        field.calibrate(field.line_means(measures, [np.asarray(s.values) for s in rows["sizes"]]), labels)
    return field


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of each row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                scores = field.score(text_array(batch, "text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a fifth of them by id is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    field = fit(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality"))
    return score(docs, field).select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
