"""Shards of near-equal bytes by a histogram sort.

Rows are ordered by a key that spreads evenly: a hash of the text, then a hash of the id, so
equal texts lie side by side and a large group of copies can still be cut.  Splitters are
found without sorting.  Each round counts the exact bytes below evenly spaced candidate keys
within the ranges that still hold a splitter, and keeps the range around each target, until
the splitter is within the tolerance or the range is a single key.  Then the whole rows are
exchanged once and written, each shard to a folder of its own in files of bounded size.

Defined results: a null text has no bytes and the fixed overhead only.  Rows that agree in
text and id stay together.  Fewer rows than shards leave some shards empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import small_or_shuffled, written
from cartwright.session import run_dir
from cartwright.sources.tables import read_table

ROW_OVERHEAD = 16
KEY_BITS, PROBE_BITS = 63, 9
#: Bytes of text in a part, the unit in which a shard is dealt out, numbered and written.
PART_BYTES = 128_000_000


def positive_hash(column: Column) -> Column:
    """A hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(column), 1)


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def size_of_row() -> Column:
    return (F.octet_length(text_bytes()) + ROW_OVERHEAD).cast("long")


def key_of_row() -> list[Column]:
    """The two parts of a row's key."""
    return [positive_hash(text_bytes()).alias("high"), positive_hash(F.col("doc_id").cast("long")).alias("low")]


def splitters(rows: DataFrame, n_parts: int, tolerance: float) -> list[tuple[int, int]]:
    """The lowest key (high, low) of each part but the first, for ``n_parts`` of near-equal bytes.

    A range is (bytes below it, fixed high part or None, start, width in bits).  The driver
    holds one range and the counts of its candidates per splitter, whatever the number of rows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = {i: round(total * i / n_parts) for i in range(1, n_parts)}
    ranges = dict.fromkeys(wanted, (0, None, 0, KEY_BITS))
    allowed = tolerance * total / n_parts
    cuts: dict[int, tuple[int, int]] = {}
    if not total:
        return [(0, 0)] * (n_parts - 1)
    while ranges:
        distinct = sorted(set(ranges.values()), key=str)
        number = {r: i for i, r in enumerate(distinct)}
        found: dict[int, dict[int, int]] = {i: {} for i in number.values()}
        for r in histogram(rows, distinct):
            found[r["at"]][r["probe"]] = r["bytes"]
        left = {}
        for i, (below, high, start, width) in ranges.items():
            step = max(0, width - PROBE_BITS)
            for probe, size in sorted(found[number[below, high, start, width]].items()):
                if below + size > wanted[i]:
                    break
                below += size
            low_key = start + (probe << step)
            before, after = wanted[i] - below, below + size - wanted[i]
            if min(before, after) <= allowed or (step == 0 and high is not None):
                key = low_key if before <= after else low_key + (1 << step)
                cuts[i] = (key, 0) if high is None else (high, key)
            elif step:
                left[i] = (below, high, low_key, step)
            else:
                left[i] = (below, low_key, 0, KEY_BITS)
        ranges = left
    return [cuts[i] for i in sorted(cuts)]


def histogram(rows: DataFrame, ranges: list[tuple]) -> list:
    """The bytes between candidate keys of each range: rows of (at, probe, bytes)."""
    entries = []
    for at, (_, high, start, width) in enumerate(ranges):
        key = F.col("high") if high is None else F.col("low")
        step = max(0, width - PROBE_BITS)
        inside = F.shiftright(key - start, width) == 0
        if high is not None:
            inside &= F.col("high") == high
        entries.append(F.when(inside & (key >= start), F.struct(
            F.lit(at).alias("at"), F.shiftright(key - start, step).cast("int").alias("probe"))))
    hit = F.coalesce(*entries)
    return (rows.select(hit.alias("hit"), "size").where("hit is not null")
            .groupBy("hit.at", "hit.probe").agg(F.sum("size").alias("bytes")).collect())


def part_of(cuts: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below a row's key."""
    if not cuts:
        return F.lit(0)
    keys = F.array(*(F.struct(F.lit(h).cast("long").alias("high"), F.lit(l).cast("long").alias("low")) for h, l in cuts))
    return F.size(F.filter(keys, lambda k: k <= F.struct(F.col("high"), F.col("low"))))


def write_shards(docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001,
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """Write all columns of ``docs`` to ``path``/shard=<number>/part=<number>, and read them back.

    ``path`` must not exist yet.  The column ``slot`` numbers the rows of a shard without gaps.
    Slots are numbered within each part and continue from part to part, so no task sorts a
    whole shard.  A part has about ``part_bytes`` at most.
    """
    keys = written(docs.select(*key_of_row(), size_of_row().alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    shard = part_of(splitters(keys, n_shards, tolerance)).alias("shard")
    part = F.pmod(F.xxhash64("high", "low"), F.lit(1 + total // (n_shards * part_bytes))).cast("int").alias("part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = small_or_shuffled(written(keys.select(shard, part).groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "shard-starts"))
    order = Window.partitionBy("shard", "part").orderBy("high", "low")
    rows = (docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *key_of_row())
            .select("row", "high", "low", shard, part).repartition("shard", "part")
            .withColumn("nth", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
            .select("row.*", (F.col("start") + F.col("nth")).alias("slot"), "shard", "part"))
    rows.write.partitionBy("shard", "part").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def byte_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.001) -> DataFrame:
    """One row per document as written to its shard: doc_id, size, text_crc32, shard, slot."""
    rows = write_shards(docs, f"{run_dir(docs.sparkSession, 'shards')}/table", n_shards, tolerance)
    return rows.select(F.col("doc_id").cast("long"), size_of_row().alias("size"), F.crc32(text_bytes()).alias("text_crc32"),
                       "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to 40 shards of near-equal bytes: where each went, with a digest of its text."""
    found = byte_shards(read_table(spark, data_dir, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
