"""Groups embeddings that are nearly alike, found in the leaves of a forest of random-projection trees.

Each tree splits the vectors again and again at the middle of a random direction.  Vectors near
the middle go to both sides, and every tree draws its own directions, so a pair that one tree
separates meets in another.  The splits are fitted on a sample of at most ``SAMPLE_VECTORS``
different vectors; all vectors then run through them.  Leaves that are still large are split
further by the task that holds them.

Equal vectors are compared once.  A leaf tells only which of its vectors hang together, not every
pair, so a dense group costs as many rows as it has members.  The links are then verified and
counted inside each connected group.  Where every member is within half the allowed angle of one
of them, all are linked with each other and nothing needs comparing.  Other groups are compared in
blocks, in which links that no leaf has shown are found too.

Defined results: a vector that is null, empty, zero, or has a null or non-finite component is linked
with nothing, and neither are vectors of different lengths.  Rows that repeat a vec_id are vectors of
their own.  A null vec_id is never the smallest of a group that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import small_or_shuffled, written
from cartwright.llm.grouping import runs
from cartwright.llm.near_dedup import connected
from cartwright.sources.tables import read_table

MIN_COSINE = 0.9
TREES = 8
#: The share of a node's vectors on each side of its middle that go to both sides.
SPILL = 0.04
#: Of so many random directions, a node takes the one along which its vectors lie furthest apart.
DIRECTIONS = 4
LEAF_VECTORS = 1000
SAMPLE_VECTORS = 20_000
#: The forest isn't grown below leaves of so many sampled vectors.
LEAF_SAMPLE = 30
BLOCK_VECTORS = 4000


def grow(rows: np.ndarray, leaf: int, rng: np.random.Generator) -> tuple | None:
    """A tree of (direction, low, high, lower, upper) nodes; None is a leaf of at most ``leaf`` rows."""
    if len(rows) <= leaf:
        return None
    directions = rng.normal(size=(rows.shape[1], DIRECTIONS)).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=0)
    places = rows @ directions
    widest = int(places.std(axis=0).argmax())
    place = places[:, widest]
    low, high = np.quantile(place, [0.5 - SPILL, 0.5 + SPILL])
    below, above = place <= high, place >= low
    if below.all() or above.all():
        return None
    return directions[:, widest], low, high, grow(rows[below], leaf, rng), grow(rows[above], leaf, rng)


def leaves(tree: tuple | None, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each leaf that ``rows`` reach, with the positions of those that do."""
    stack = [(tree, 1, np.arange(len(rows)))]
    while stack:
        node, number, who = stack.pop()
        if len(who) == 0:
            continue
        if node is None:
            yield number, who
            continue
        direction, low, high, lower, upper = node
        place = rows[who] @ direction
        stack.append((lower, 2 * number, who[place <= high]))
        stack.append((upper, 2 * number + 1, who[place >= low]))


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fitted(rows: np.ndarray, size: int) -> np.ndarray:
    """``rows`` cut or filled up with zeros to the length that the trees were grown for."""
    out = np.zeros((len(rows), size), np.float32)
    out[:, :rows.shape[1]] = rows[:, :size]
    return out


def spread(forest: list, width: int):
    """A mapInArrow function from (class, embedding) to one row for each leaf that a vector reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(1).value_lengths())
            for size in np.unique(sizes):
                of_size = batch.filter(pa.array(sizes == size))
                rows = fitted(unit_rows(of_size.column(1), size), width)
                for t, tree in enumerate(forest):
                    for number, who in leaves(tree, rows):
                        part = of_size.take(pa.array(who))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f"{t}.{size}.{number}"] * len(who)), *part.columns],
                            names=["leaf", "class", "embedding"])
    return run


def link_leaf(ids: np.ndarray, rows: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vector, root) for the vectors of a leaf that hang together by links."""
    linked = rows @ rows.T >= min_cosine
    np.fill_diagonal(linked, False)
    left = linked.any(axis=1)
    while left.any():
        reached = np.zeros(len(ids), bool)
        fresh = reached.copy()
        fresh[left.argmax()] = True
        while fresh.any():
            reached |= fresh
            fresh = linked[fresh].any(axis=0) & ~reached
        members = ids[reached]
        left &= ~reached
        yield members[1:], np.full(len(members) - 1, members[0])


def search_leaves(min_cosine: float):
    """A mapInArrow function from the sorted rows of ``spread`` to links (a, b)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "leaf"):
            ids = group.column("class").to_numpy()
            vectors = group.column("embedding").combine_chunks()
            rows = unit_rows(vectors, len(vectors[0]))
            tree = grow(rows.astype(np.float32), LEAF_VECTORS, np.random.default_rng(len(ids)))
            found = [link for _, who in leaves(tree, rows.astype(np.float32))
                     for link in link_leaf(ids[who], rows[who], min_cosine)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])
    return run


def count_links(min_cosine: float):
    """A mapInArrow function that counts for the own rows of a block how many others they are linked with.

    Rows are (block, own, class, n, embedding), sorted by block; n says how many vectors are equal.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "block"):
            own = group.column("own").to_numpy()
            vectors = group.column("embedding").combine_chunks()
            rows, n = unit_rows(vectors, len(vectors[0])), group.column("n").to_numpy()
            ids = group.column("class").to_numpy()
            counts = (rows[own] @ rows[~own].T >= min_cosine) @ n[~own]
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(counts)], names=["class", "linked"])
    return run


def cosine(a: str, b: str) -> str:
    """SQL for the cosine of two array columns."""
    def dot(x: str, y: str) -> str:
        return (f"aggregate(zip_with({x}, {y}, (x, y) -> double(x) * double(y)), 0d, (sum, x) -> sum + x)")
    return f"{dot(a, b)} / sqrt({dot(a, a)} * {dot(b, b)})"


def linked_counts(members: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """(class, linked): how many vectors of its group each class is linked with, itself included.

    ``members`` has class, component, n and embedding; ``component`` is a class of the group.
    """
    centres = small_or_shuffled(members.where("class = component").select(
        "component", F.col("embedding").alias("centre")))
    apart = members.join(centres, "component").select("component", "n", F.expr(cosine("embedding", "centre")).alias("near"))
    groups = written(apart.groupBy("component").agg(F.min("near").alias("near"), F.sum("n").alias("total"),
                                                   F.count("*").alias("classes")), "embedding-groups")
    half_angle = np.sqrt((1 + min_cosine) / 2) + 1e-9
    groups = small_or_shuffled(groups)
    members = members.join(groups, "component")
    dense = members.where(F.col("near") >= half_angle).select("class", F.col("total").alias("linked"))
    parts = F.ceil(F.col("classes") / block_vectors).cast("int")
    loose = members.where(F.col("near") < half_angle).select(
        "component", "class", "n", "embedding", parts.alias("parts"), F.pmod(F.xxhash64("class"), parts).alias("part"))
    # Every part of a group meets every part: once with rows to count for, once with rows to count.
    visits = F.expr("explode(flatten(transform(sequence(0, parts - 1), other -> array("
                    "struct(true as own, part as x, other as y), struct(false as own, other as x, part as y)))))")
    blocks = loose.withColumn("visit", visits).select(
        F.concat_ws(".", "component", "visit.x", "visit.y").alias("block"), "visit.own", "class", "n", "embedding")
    counted = (blocks.repartition("block").sortWithinPartitions("block")
               .mapInArrow(count_links(min_cosine), "class long, linked long")
               .groupBy("class").agg(F.sum("linked").alias("linked")))
    return dense.unionByName(counted)


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES,
                    block_vectors: int = BLOCK_VECTORS, seed: int = 5) -> DataFrame:
    """One row per vector (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors at a cosine of at least ``min_cosine``, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks its row.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keys = [F.when(usable, F.xxhash64("embedding")).alias("key"), F.when(usable, F.hash("embedding")).alias("key_too")]
    rows = vectors.select(F.col("vec_id").cast("long"), *keys, "embedding")
    classes = written(rows.where("key is not null").groupBy("key", "key_too").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("embedding").alias("embedding"))
        .withColumn("class", F.monotonically_increasing_id()), "embedding-classes")

    n_classes = classes.count()
    share = min(1.0, SAMPLE_VECTORS / max(1, n_classes))
    chosen = F.pmod(F.xxhash64("class"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = [np.array(r[0], np.float64) for r in classes.where(chosen).select("embedding").collect()]
    width = max(map(len, sample), default=1)
    sample = np.stack([fitted((x / np.linalg.norm(x))[None], width)[0] for x in sample]) if sample else np.zeros((0, width))
    rng = np.random.default_rng(seed)
    forest = [grow(sample, max(LEAF_SAMPLE, int(LEAF_VECTORS * share)), rng) for _ in range(trees)]

    spread_out = classes.select("class", "embedding").mapInArrow(
        spread(forest, width), f"leaf string, class long, embedding {classes.schema['embedding'].dataType.simpleString()}")
    links = written(spread_out.repartition("leaf").sortWithinPartitions("leaf")
                    .mapInArrow(search_leaves(min_cosine), "a long, b long"), "embedding-links")
    roots = connected(links).withColumnsRenamed({"node": "class", "root": "component"})
    members = written(classes.join(small_or_shuffled(written(roots, "embedding-roots")), "class")
                      .select("class", "component", "n", "first_id", "embedding"), "embedding-members")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = (members.select("class", "component").join(lowest, "component")
               .join(linked_counts(members.drop("first_id"), min_cosine, block_vectors), "class"))
    found = (classes.select("class", "key", "key_too", "n", "first_id").join(grouped, "class", "left")
             .where("n > 1 or component is not null")
             .select("key", "key_too", (F.coalesce("linked", "n") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    found = small_or_shuffled(written(found, "embedding-found"))
    return rows.drop("embedding").join(found, ["key", "key_too"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings, at a cosine of 0.9."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
