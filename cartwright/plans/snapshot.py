"""Incremental upsert of daily behaviour loads into a kept snapshot table.

The kept table is partitioned by snapshot day ``dt``.  Each run takes the loads
at or after the last commit's high-water mark, finds the days they touch, merges
them with those days' kept rows (keeping the greatest ``load_ts`` per member,
goods and day) and replaces only those day partitions.  A commit row with the
new high-water mark is written last:

* a later load replaces an earlier one for the same key, even when it arrives
  days late, because the merge keeps the greatest ``load_ts``;
* a file that arrives later with the same ``load_ts`` as the last one is merged too;
* re-applying a load already merged changes nothing, as the latest row per key stays;
* a run stopped before its commit is simply redone by the next run, which
  recomputes the same days from the same inputs.

Work per run grows with the days a load touches, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwright.functions.timefmt import wall_clock_literal
from cartwright.operators.behavior import latest_per_key
from cartwright.sources import stages

SNAPSHOT_KEY = ["member_id", "internal_id", "dt"]


def _last_commit(spark: SparkSession, kept_dir: str):
    try:
        commits = spark.read.parquet(f"{kept_dir}/_commits")
    except AnalysisException:
        return None
    return commits.orderBy(F.col("version").desc()).first()


def _kept_days(spark: SparkSession, kept_dir: str, days: list[str], schema) -> DataFrame | None:
    try:
        table = spark.read.schema(schema).parquet(f"{kept_dir}/table")
    except AnalysisException:
        return None
    return table.where(F.col("dt").isin(days))


def incremental_latest_snapshot(loads: DataFrame, kept_dir: str, key: list[str] = SNAPSHOT_KEY,
                                order_col: str = "load_ts") -> DataFrame:
    """Merge pending loads into the kept table and return the table."""
    spark = loads.sparkSession
    columns = loads.columns
    last = _last_commit(spark, kept_dir)
    version = 0 if last is None else int(last["version"])
    pending = loads
    if last is not None:
        mark = wall_clock_literal(last["high_water"])
        # Another file may share the last load's time: what is kept of it already drops out.
        table = spark.read.schema(loads.schema).parquet(f"{kept_dir}/table").select(*columns)
        level = latest_per_key(loads.where(F.col(order_col) == mark), key, order_col).select(*columns)
        pending = loads.where(F.col(order_col) > mark).union(
            level.subtract(table.where(F.col(order_col) == mark)))

    # The days a load touches are calendar days: a bounded list, fine to bring to the driver.
    summary = pending.agg(F.max(order_col).alias("hw"), F.collect_set("dt").alias("days")).first()
    high_water, days = summary["hw"], sorted(summary["days"] or [])
    if high_water is not None:
        kept = _kept_days(spark, kept_dir, days, loads.schema)
        merged_input = pending if kept is None else kept.select(*columns).unionByName(pending)
        merged = latest_per_key(merged_input, key, order_col).select(*columns)
        nxt = version + 1
        staging = stages.new_attempt(f"{kept_dir}/_staging/v={nxt}")
        merged.write.mode("errorifexists").parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{kept_dir}/table"))
        order_type = loads.schema[order_col].dataType.simpleString()
        spark.createDataFrame([(nxt, high_water)], f"version int, high_water {order_type}") \
            .write.mode("append").parquet(f"{kept_dir}/_commits")
    try:
        # The declared schema keeps ``dt`` as text instead of an inferred date.
        return spark.read.schema(loads.schema).parquet(f"{kept_dir}/table").select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], loads.schema)
