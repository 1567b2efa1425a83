"""Each member's best-scoring goods under factor vectors, without scoring every pair.

Members are dealt over tasks, and every task reads the goods in order of falling vector length.
No score exceeds the product of both lengths, so a member is done as soon as the goods still to
come are too short to enter its list.  A task keeps its members' vectors and lists, and only one
batch of goods at a time.  Nothing is left out: the lists are those of scoring all pairs.

Lengths are measured on axes stretched by how far the members' vectors spread along them, and
members' own lengths on axes shrunk likewise, which changes no score.  Goods that are long only
where hardly any member points then come late, and most members are done after few goods.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS_PER_TASK = 250_000
#: Scores of so many members with so many goods are computed at once.
MEMBER_ROWS, GOODS_ROWS = 512, 1000
#: Single-precision scores are compared with this much room and computed again in double precision.
ROOM = 4e-6


def vectors(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("features").flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float32, copy=False).reshape(batch.num_rows, -1)


def lengths(factors: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Vector lengths in double precision, on other axes if given."""
    factors = factors.astype(np.float64)
    return np.linalg.norm(factors if axes is None else factors @ axes, axis=1)


def outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A mapInArrow function: the number of a partition's vectors and the sum of their outer products."""
    count, total = 0, 0.0
    for batch in batches:
        if batch.num_rows:
            some = vectors(batch).astype(np.float64)
            count, total = count + len(some), total + some.T @ some
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total.ravel()])], names=["count", "total"])


def stretched_axes(members: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of members, and the axes on which to measure goods and members."""
    # One small row per partition comes to the driver.
    parts = members.select("features").mapInArrow(outer_products, "count long, total array<double>").collect()
    if not parts:
        return 0, np.eye(1), np.eye(1)
    total = np.sum([row["total"] for row in parts], axis=0)
    rank = math.isqrt(len(total))
    spread, axes = np.linalg.eigh(total.reshape(rank, rank))
    # An axis without any spread keeps a little, so that it can be shrunk again.
    spread = np.sqrt(np.maximum(spread / spread[-1], 1e-9)) if spread[-1] > 0 else np.ones(rank)
    return sum(row["count"] for row in parts), axes * spread, axes / spread


def measured(axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that puts the negative length on ``axes`` before ``id`` and ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(-lengths(vectors(batch), axes)), *batch.columns],
                                                 names=["length", "id", "features"])
    return run


class BestGoods:
    """The best goods so far of one task's members."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, n: int, axes: np.ndarray):
        self.ids, self.factors, self.n = ids, factors, n
        self.lengths, self.reach = lengths(factors), lengths(factors, axes)
        self.goods = np.full((len(ids), n), -1, np.int64)
        self.scores = np.full((len(ids), n), -np.inf)
        self.open = np.arange(len(ids))

    def add(self, goods: np.ndarray, factors: np.ndarray, measured: np.ndarray) -> bool:
        """Offer goods, none of them ``measured`` longer than earlier ones; False once nobody needs more."""
        for start in range(0, len(goods), GOODS_ROWS):
            self.open = self.open[self.reach[self.open] * measured[start] * (1 + ROOM) > self.scores[self.open, -1]]
            if not len(self.open):
                return False
            self.add_some(goods[start: start + GOODS_ROWS], factors[start: start + GOODS_ROWS])
        return True

    def add_some(self, goods: np.ndarray, factors: np.ndarray) -> None:
        longest = lengths(factors).max()
        for start in range(0, len(self.open), MEMBER_ROWS):
            who = self.open[start: start + MEMBER_ROWS]
            scores = self.factors[who] @ factors.T
            least = self.scores[who, -1] - ROOM * self.lengths[who] * longest
            if np.isinf(least).any() and len(goods) > self.n:
                column = np.argpartition(scores, -self.n, axis=1)[:, -self.n:].ravel()
                row = np.repeat(np.arange(len(who)), self.n)
            else:
                row, column = np.divmod(np.flatnonzero(scores > least[:, None].astype(np.float32)), len(goods))
            if len(row):
                self.merge(who, row, goods[column], factors[column])

    def merge(self, who: np.ndarray, row: np.ndarray, goods: np.ndarray, factors: np.ndarray) -> None:
        """Let candidates for each ``row`` of ``who`` enter the lists; ties go to the smaller goods."""
        touched, row = np.unique(row, return_inverse=True)
        exact = np.einsum("ij,ij->i", self.factors[who[touched[row]]].astype(np.float64), factors.astype(np.float64))
        kept = np.repeat(np.arange(len(touched)), self.n)
        owner = np.concatenate([kept, row])
        score = np.concatenate([self.scores[who[touched]].ravel(), exact])
        item = np.concatenate([self.goods[who[touched]].ravel(), goods])
        order = np.lexsort((item, -score, owner))
        first = np.searchsorted(owner[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(self.n)]
        self.scores[who[touched]], self.goods[who[touched]] = score[best], item[best]

    def lists(self, batch_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
        """Rows (member, goods, score) of all lists."""
        for start in range(0, len(self.ids), batch_rows):
            goods, scores = self.goods[start: start + batch_rows], self.scores[start: start + batch_rows]
            row, place = np.nonzero(goods >= 0)
            ends = np.concatenate([[0], np.cumsum((goods >= 0).sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[start: start + batch_rows]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(goods[row, place].astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(scores[row, place].astype(np.float32)))],
                names=["member", "goods", "scores"])


def search(n: int, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function over one task's members, followed by all goods, longest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[tuple[np.ndarray, np.ndarray]] = []
        best = None
        for batch in batches:
            known = int(np.searchsorted(batch.column("length").to_numpy(), -np.inf, side="right"))
            if known:
                some = batch.slice(0, known)
                members.append((some.column("id").to_numpy(), vectors(some)))
            if known < batch.num_rows and members:
                if best is None:
                    best = BestGoods(*(np.concatenate(x) for x in zip(*members)), n, axes)
                some = batch.slice(known)
                if not best.add(some.column("id").to_numpy(), vectors(some), -some.column("length").to_numpy()):
                    break
        if best is not None:
            yield from best.lists()
    return run


def best_goods(members: DataFrame, goods: DataFrame, n: int, members_per_task: int = MEMBERS_PER_TASK) -> DataFrame:
    """``(member, goods, scores)``: for each of ``members`` its ``n`` best-scoring ``goods``, best first.

    Both have the columns ``id`` and ``features``; ids are distinct integers from 0.
    """
    count, goods_axes, member_axes = stretched_axes(members)
    cores = members.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, math.ceil(count / (cores * members_per_task)))
    rows = members.select(F.pmod(F.hash("id"), F.lit(tasks)).alias("task"), F.lit(float("-inf")).alias("length"), "id", "features")
    if count:
        offered = goods.select("id", "features").mapInArrow(measured(goods_axes), "length double, id int, features array<float>")
        rows = rows.unionByName(offered.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))))
    return (rows.repartitionById(tasks, "task").sortWithinPartitions("length").select("length", "id", "features")
            .mapInArrow(search(n, member_axes), "member int, goods array<int>, scores array<float>"))
