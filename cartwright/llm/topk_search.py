"""Exact top-k search by inner product with bounds from segment statistics.

Vectors are cut into segments, coarse and fine.  With m values per segment, means u, v and
deviations s, t, the inner product of two vectors is at most the sum of m * (u * v + s * t)
over the segments; the same sums bound their distance from below.  Pairs that the coarse
bound leaves above a query's k-th best score so far are bounded finely, and only the rest is
multiplied out.  Where the coarse bound leaves many pairs of two blocks, one matrix product
of the rows that are left costs less than looking at the pairs one by one.

Queries and candidates travel as blocks of rows.  Every query block meets every candidate
block once, in the task that reads the candidates, so candidates are never copied or shuffled
and memory is bounded by two blocks.  A task carries each query's k-th best score from block
to block.

Defined results: components become floor(256 * x), and scores are exact integers.  A vector
that is null, empty, or has a null or non-finite component takes no part.  Vectors of
different lengths are never compared.  Ties go to the smaller vec_id.  Rows that repeat a
vec_id are candidates of their own, but never of a query with their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import written
from cartwright.sources.tables import read_table

SCALE = 256
COARSE, FINE = 4, 16
BLOCK_ROWS = 2048
#: With a larger share of pairs left by the coarse bound, blocks are multiplied as matrices.
MANY_LEFT = 1 / 50

BLOCK_SCHEMA = "size int, ids binary, rows binary"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``BLOCK_ROWS`` vectors of one length, as bytes of int64 ids and float64 integers."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(size: int) -> pa.RecordBatch:
        ids, rows = zip(*waiting.pop(size))
        return pa.RecordBatch.from_arrays(
            [pa.array([size], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
             pa.array([np.stack(rows).tobytes()])], names=["size", "ids", "rows"])

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            waiting.setdefault(len(values), []).append((vec_id, values))
            if len(waiting[len(values)]) == BLOCK_ROWS:
                yield block(len(values))
    for size in list(waiting):
        yield block(size)


def statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of about equal segments, scaled so that a product of two rows is the bound."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * np.sqrt(p.shape[1])
                           for p in parts], axis=1)


def largest_sum(queries: np.ndarray, rows: np.ndarray) -> float:
    """No sum of products of a query and a row can be further from 0, on the way included."""
    return np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]


def exact(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products of each query with its row."""
    if largest_sum(queries, rows) < 2**53:
        return np.einsum("ij,ij->i", queries, rows).astype(np.int64)
    return np.array([sum(int(a) * int(b) for a, b in zip(q, r)) for q, r in zip(queries, rows)], np.int64)


def search(k: int):
    """A mapInArrow function from pairs of blocks to each query's best k of the candidate block.

    Candidates below a query's k-th best score in the blocks before are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                block, query_size, query_ids, queries, size, ids, rows = (c[i] for c in batch.columns)
                if query_size != size:
                    continue
                block, size = block.as_py(), size.as_py()
                query_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (query_ids, ids))
                queries, rows = (np.frombuffer(x.as_buffer()).reshape(-1, size) for x in (queries, rows))
                before = reached.get(block, np.full((len(queries), k), -np.inf))
                q, c, score = best(query_ids, queries, ids, rows, k, before.min(axis=1))
                added = np.full_like(before, -np.inf)
                added[q, np.arange(len(q)) - np.searchsorted(q, q)] = score
                reached[block] = np.sort(np.hstack([before, added]), axis=1)[:, k:]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[q], ids[c], score)],
                                                 names=["query_id", "vec_id", "score"])
    return run


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
         least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of one block that score ``least`` or more.

    Returns the numbers of the queries, in order, and of their candidates, best first, and the scores.
    """
    bound = statistics(queries, COARSE) @ statistics(rows, COARSE).T
    bound[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-9 * (1 + largest_sum(queries, rows))
    first = min(len(ids), 4 * k)
    fresh = np.flatnonzero(np.isneginf(least))
    if first >= k and len(fresh):
        q = np.repeat(fresh, first)
        c = np.argpartition(-bound[fresh], first - 1, axis=1)[:, :first].ravel()
        seen = np.where(np.isneginf(bound[q, c]), -np.inf, exact(queries[q], rows[c]).astype(float)).reshape(-1, first)
        least = least.copy()
        least[fresh] = np.sort(seen, axis=1)[:, -k]
    left = (bound >= least[:, None] - slack) & (bound > -np.inf)
    if np.count_nonzero(left) > MANY_LEFT * left.size and largest_sum(queries, rows) < 2**53:
        # Whole numbers up to 2**24 are exact in single precision, and those up to 2**53 in double.
        exact_type = np.float32 if largest_sum(queries, rows) < 2**24 else np.float64
        some = np.flatnonzero(left.any(axis=0))
        scores = queries.astype(exact_type) @ rows[some].astype(exact_type).T
        q, c = np.nonzero(left[:, some] & (scores >= least[:, None]))
        score, c = scores[q, c].astype(np.int64), some[c]
    else:
        q, c, score = one_by_one(queries, rows, *np.nonzero(left), least - slack)
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    top = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[top], c[top], score[top]


def one_by_one(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, c: np.ndarray, least: np.ndarray) -> tuple:
    """The pairs (q, c) whose fine bound reaches the query's ``least``, with their scores."""
    fine_queries, fine_rows = statistics(queries, FINE), statistics(rows, FINE)
    parts = [(q[:0], c[:0], np.zeros(0, np.int64))]
    for at in range(0, len(q), 200_000):
        a, b = q[at: at + 200_000], c[at: at + 200_000]
        left = np.einsum("ij,ij->i", fine_queries[a], fine_rows[b]) >= least[a]
        a, b = a[left], b[left]
        parts.append((a, b, exact(queries[a], rows[b])))
    return tuple(np.concatenate(x) for x in zip(*parts))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best other rows for every row that ``is_query`` marks: query_id, rank, vec_id, score.

    ``vectors`` needs vec_id and embedding.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    queries = written(usable.where("is_query").select("vec_id", "embedding").mapInArrow(pack, BLOCK_SCHEMA).select(
        F.monotonically_increasing_id().alias("block"), F.col("size").alias("query_size"), F.col("ids").alias("query_ids"),
        F.col("rows").alias("queries")), "search-queries")
    candidates = written(usable.select("vec_id", "embedding").mapInArrow(pack, BLOCK_SCHEMA), "search-candidates")
    found = queries.crossJoin(candidates).mapInArrow(search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products for every embedding whose vec_id is divisible by 50."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
