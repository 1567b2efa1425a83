"""Dense, repeatable integer ids for string keys, and encoding/decoding with them.

Matrix factorisation needs ``int`` ids numbered from 0.  A global ``row_number``
would put every id through one task, and collecting the labels on the driver
does not scale, so the dictionary is built in parallel:

1. the distinct non-null ids are range-partitioned and sorted within each
   partition, and each row gets its position inside its partition;
2. that result is written out, because range bounds are sampled and a second
   evaluation could partition differently (``monotonically_increasing_id`` is
   documented to hold the partition index in its upper bits and the position
   in its lower 33 bits);
3. per-partition counts (one small row per partition) give each partition's
   offset, and ``index = offset + position``.

Range partitions are ordered, so the index equals the id's 0-based rank in
code-point order: the numbering is the same on every run over the same input,
and a persisted dictionary is reused as is when a job resumes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.rating import INT_MAX
from cartwright.sources import stages

# Largest dictionary that is shipped whole to every task in a join.
MAX_BROADCAST_IDS = 2_000_000

_POSITION_BITS = 33  # documented layout of monotonically_increasing_id


@dataclass
class IdDictionary:
    """A persisted id dictionary: ``df`` has the id column and its ``int`` index."""

    df: DataFrame
    size: int
    id_col: str
    index_col: str
    path: str

    def join_side(self, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
        """The dictionary as a join side, broadcast only when its row count is known small."""
        return F.broadcast(self.df) if self.size <= max_broadcast else self.df


def build_dictionary(values: DataFrame, id_col: str, index_col: str, path: str,
                     num_partitions: int | None = None) -> IdDictionary:
    """Number the distinct non-null values of ``id_col`` densely from 0.

    The dictionary is persisted under ``path``; if a committed one is already
    there (a resumed run) it is reused unchanged, so decoding always uses the
    same numbering as encoding.  Fails when there are more ids than ``int`` holds.
    """
    spark = values.sparkSession

    def build(attempt: str) -> dict:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        distinct = values.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        numbered = (distinct.repartitionByRange(n, id_col)
                    .sortWithinPartitions(id_col)
                    .select(id_col, F.monotonically_increasing_id().alias("_mid")))
        numbered.write.mode("errorifexists").parquet(f"{attempt}/numbered")
        stored = spark.read.parquet(f"{attempt}/numbered")

        part = F.shiftright(F.col("_mid"), _POSITION_BITS)
        # One row per range partition: a bounded list, fine to bring to the driver.
        counts = sorted(stored.groupBy(part.alias("_part")).count().collect())
        offsets, total = [], 0
        for row in counts:
            offsets.append((int(row["_part"]), total))
            total += int(row["count"])
        if total - 1 > INT_MAX:
            raise OverflowError(f"{total} distinct values of {id_col} exceed the int range")

        offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
        position = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
        dictionary = (stored.withColumn("_part", part)
                      .join(F.broadcast(offset_df), "_part")
                      .select(id_col, (F.col("_offset") + position).cast("int").alias(index_col)))
        dictionary.write.mode("errorifexists").parquet(f"{attempt}/dictionary")
        return {"size": total}

    marker = stages.reuse_or_build(spark, path, build)
    df = spark.read.parquet(f"{marker['attempt']}/dictionary")
    return IdDictionary(df, int(marker["size"]), id_col, index_col, path)


def encode(ratings: DataFrame, members: IdDictionary, goods: IdDictionary,
           value_col: str = "rating", max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Replace both ids by their indexes; rows with a null or unknown id drop out.

    A dictionary above ``max_broadcast`` ids is joined by shuffle; adaptive
    execution then splits the partition of a hot id.
    """
    return (ratings.join(members.join_side(max_broadcast), members.id_col)
            .join(goods.join_side(max_broadcast), goods.id_col)
            .select(members.index_col, goods.index_col, value_col))


def decode(scored: DataFrame, members: IdDictionary, goods: IdDictionary,
           max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Replace both indexes by the original ids, exactly as stored."""
    out_cols = [c for c in scored.columns if c not in (members.index_col, goods.index_col)]
    return (scored.join(members.join_side(max_broadcast), members.index_col)
            .join(goods.join_side(max_broadcast), goods.index_col)
            .select(members.id_col, goods.id_col, *out_cols))
