"""Operators on the behaviour table: ratings, copies, snapshots, checks and summaries.

Every aggregation here is a plain ``groupBy``, so Spark combines rows on the map
side before shuffling: a goods id that holds a large share of all rows costs one
partial row per input partition, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.rating import (
    COUNT_COLUMNS, INT_MAX, INT_MIN, counts_present, weighted_rating, weighted_sum)
from cartwright.functions.timefmt import parse_day

BEHAVIOR_COLUMNS = ["member_id", "internal_id", "click_cnt", "cart_cnt", "buy_cnt", "dt", "load_ts"]


def weighted_ratings(behavior: DataFrame, weights: dict[str, int] | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One rating row per behaviour row whose three counts are all present.

    Ids are copied as stored, nulls included; zero and negative ratings stay,
    and repeated pairs are not merged.  ``keep`` names extra columns to carry.
    """
    return behavior.where(counts_present()).select(
        "member_id", "internal_id", weighted_rating(weights).alias("rating"), *keep)


def training_ratings(behavior: DataFrame, weights: dict[str, int] | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Rating rows usable for training: both ids and all counts present."""
    return weighted_ratings(behavior, weights, keep).where(
        F.col("member_id").isNotNull() & F.col("internal_id").isNotNull())


def untrainable_rows(behavior: DataFrame) -> DataFrame:
    """Behaviour rows that training must set aside: a null id or a null count."""
    return behavior.where(
        F.col("member_id").isNull() | F.col("internal_id").isNull() | ~counts_present())


def filter_ratings(ratings: DataFrame, limit: float = 20) -> DataFrame:
    """Drop outlier rows with ``rating >= limit``; nothing is clipped."""
    return ratings.where(F.col("rating") < F.lit(limit))


def rating_cutoff_counts(ratings: DataFrame, cutoffs: tuple[int, ...] = (20, 30, 50)) -> DataFrame:
    """Rows kept and dropped under each candidate limit, from one pass over the ratings."""
    aggs = []
    for c in cutoffs:
        aggs.append(F.count_if(F.col("rating") < c).alias(f"kept_{c}"))
        aggs.append(F.count_if(F.col("rating") >= c).alias(f"dropped_{c}"))
    one_row = ratings.agg(*aggs)
    stacked = ", ".join(f"{c}, kept_{c}, dropped_{c}" for c in cutoffs)
    return one_row.selectExpr(
        f"stack({len(cutoffs)}, {stacked}) as (cutoff, kept_rows, dropped_rows)"
    ).select(F.col("cutoff").cast("int"), F.col("kept_rows").cast("long"),
             F.col("dropped_rows").cast("long"))


def dedupe_behavior(behavior: DataFrame) -> DataFrame:
    """One row per distinct behaviour row; nulls in the same column count as equal."""
    return behavior.select(*BEHAVIOR_COLUMNS).distinct()


def latest_per_key(rows: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Per key, the row with the greatest ``order_col``; a null key is a value of its own.

    Rows tied on ``order_col`` are decided by the rest of the row (greatest
    values first, nulls last), so re-runs pick the same row.  The maximum is an
    ordinary aggregate, so it combines on the map side: exact copies and
    earlier loads of a key collapse before the shuffle.
    """
    others = [c for c in rows.columns if c not in key]
    rest = [c for c in others if c != order_col]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(order_col, *rest)).alias("_latest"))
    return latest.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def merge_behavior_pairs(behavior: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """One total per (member, goods) over distinct rows, so repeated pairs count once.

    Null counts add nothing; the rating is taken from the totals and ``days`` is
    the number of distinct snapshot days of the pair.
    """
    distinct_rows = dedupe_behavior(behavior).where(
        F.col("member_id").isNotNull() & F.col("internal_id").isNotNull())
    per_day = distinct_rows.groupBy("member_id", "internal_id", "dt").agg(
        *[F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(c) for c in COUNT_COLUMNS])
    totals = per_day.groupBy("member_id", "internal_id").agg(
        F.sum("click_cnt").alias("click_cnt"), F.sum("cart_cnt").alias("cart_cnt"),
        F.sum("buy_cnt").alias("buy_cnt"), F.count(F.lit(1)).alias("days"))
    return totals.select(
        "member_id", "internal_id",
        F.col("click_cnt").alias("click_total"), F.col("cart_cnt").alias("cart_total"),
        F.col("buy_cnt").alias("buy_total"),
        weighted_rating(weights).alias("rating"), "days")


# Data rules checked on the behaviour table, in report order.
BEHAVIOR_CHECKS = [
    "null_member_id", "null_internal_id", "null_count", "negative_count", "padded_id",
    "exact_copy", "late_load", "rating_over_int", "bad_dt",
]

# Leading or trailing character at or below U+0020.
_PADDED = r"\A[\x00-\x20]|[\x00-\x20]\z"


def behavior_rule_flags(grouped: DataFrame) -> dict[str, object]:
    """Boolean column per rule, over rows grouped by all columns with a ``copies`` count."""
    counts_null = ~counts_present()
    negative = (F.col("click_cnt") < 0) | (F.col("cart_cnt") < 0) | (F.col("buy_cnt") < 0)
    wsum = weighted_sum()
    day = parse_day(F.col("dt"))
    return {
        "null_member_id": F.col("member_id").isNull(),
        "null_internal_id": F.col("internal_id").isNull(),
        "null_count": counts_null,
        "negative_count": F.coalesce(negative, F.lit(False)),
        "padded_id": F.coalesce(F.col("member_id").rlike(_PADDED), F.lit(False))
        | F.coalesce(F.col("internal_id").rlike(_PADDED), F.lit(False)),
        "exact_copy": F.col("copies") > 1,
        "late_load": F.coalesce(
            F.col("load_ts") >= F.to_timestamp_ntz(day) + F.expr("INTERVAL 2 DAYS"), F.lit(False)),
        "rating_over_int": F.coalesce(~wsum.between(INT_MIN, INT_MAX), F.lit(False)),
        "bad_dt": day.isNull(),
    }


def validate_behavior(behavior: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Rows breaking each data rule, one row per rule (zero included).

    Rows are first grouped by all columns, which both finds exact copies and
    shrinks the data before any rule is evaluated.  With ``quarantine_path``
    the failing groups (their columns, ``copies`` and the rules they break)
    are written there once and the counts are read back from that table, so
    the behaviour table is scanned and shuffled a single time.
    """
    grouped = behavior.select(*BEHAVIOR_COLUMNS).groupBy(*BEHAVIOR_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    flags = behavior_rule_flags(grouped)
    if quarantine_path is not None:
        failed = F.filter(F.array(*[F.when(flags[n], F.lit(n)) for n in BEHAVIOR_CHECKS]),
                          lambda x: x.isNotNull())
        (grouped.withColumn("failed_checks", failed)
         .where(F.size("failed_checks") > 0)
         .write.mode("errorifexists").parquet(quarantine_path))
        grouped = behavior.sparkSession.read.parquet(quarantine_path)
        flags = {n: F.array_contains("failed_checks", n) for n in BEHAVIOR_CHECKS}
    weights = {name: (F.col("copies") - 1 if name == "exact_copy" else F.col("copies"))
               for name in BEHAVIOR_CHECKS}
    totals = grouped.agg(*[
        F.coalesce(F.sum(F.when(flags[name], weights[name])), F.lit(0)).cast("long").alias(name)
        for name in BEHAVIOR_CHECKS])
    stacked = ", ".join(f"'{n}', {n}" for n in BEHAVIOR_CHECKS)
    return totals.selectExpr(f"stack({len(BEHAVIOR_CHECKS)}, {stacked}) as (check_name, bad_rows)")


def rating_matrix_summary(ratings: DataFrame) -> DataFrame:
    """Size, density and rating range of the member-by-goods matrix.

    Rows are first reduced to one per (member, goods) pair, so the distinct
    member and goods counts run over pairs, not over raw rows.
    """
    pairs = ratings.groupBy("member_id", "internal_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
        F.count_if(F.col("rating") == 0).alias("z"))
    summary = pairs.agg(
        F.sum("n").cast("long").alias("rating_rows"),
        F.countDistinct("member_id").alias("members"),
        F.countDistinct("internal_id").alias("goods"),
        F.count(F.lit(1)).alias("pairs"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.min("lo").alias("min_rating"), F.max("hi").alias("max_rating"),
        F.sum("z").cast("long").alias("zero_ratings"))
    return summary.select(
        F.coalesce("rating_rows", F.lit(0)).cast("long").alias("rating_rows"),
        "members", "goods", "pairs",
        (F.col("pairs") / (F.col("members").cast("double") * F.col("goods"))).alias("density"),
        "mean_rating", "min_rating", "max_rating",
        F.coalesce("zero_ratings", F.lit(0)).cast("long").alias("zero_ratings"))


def member_activity_summary(rated: DataFrame) -> DataFrame:
    """Per member: goods touched, total rating, first and last day, active days."""
    return rated.groupBy("member_id").agg(
        F.countDistinct("internal_id").alias("goods"),
        F.sum("rating").alias("total_rating"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.countDistinct("dt").alias("active_days"))


def approx_quantiles(ratings: DataFrame, column: str, probabilities: tuple[float, ...],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from mergeable sketches, one row per probability.

    The rank error is at most ``1/accuracy`` of the row count, and every value
    returned is one of the input values.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = ratings.agg(F.percentile_approx(column, probs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(probs, F.col("i") + 1).alias("q"), F.col("value").cast("double"))
