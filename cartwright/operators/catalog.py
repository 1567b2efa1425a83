"""Operators joining behaviour to the goods catalog: best sellers, engagement, orphans.

Behaviour is always aggregated per goods (and member where needed) **before**
it meets the catalog, so the join handles one row per goods rather than the raw
fact rows; Spark broadcasts the catalog side when its size allows and shuffles
otherwise, with adaptive skew handling for a hot goods id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.text import trimmed_lower
from cartwright.operators.behavior import dedupe_behavior


def goods_types(goods: DataFrame) -> DataFrame:
    """Catalog goods with a usable category: trimmed, lower-cased and non-empty."""
    typed = goods.select("internal_id", trimmed_lower(F.col("goods_type")).alias("goods_type"))
    return typed.where(F.col("goods_type").isNotNull() & (F.col("goods_type") != ""))


def top_n_per_group(df: DataFrame, group: str, order: list, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group.

    A ``row_number`` filter lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group however large
    the group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def hot_goods_by_type(behavior: DataFrame, goods: DataFrame, top_n: int = 12) -> DataFrame:
    """Each category's best sellers by units bought, ranks 1..top_n."""
    buys = dedupe_behavior(behavior).groupBy("internal_id").agg(
        F.sum(F.col("buy_cnt").cast("long")).alias("buys"))
    typed = buys.join(goods_types(goods), "internal_id").where(F.col("buys") > 0)
    ranked = top_n_per_group(typed, "goods_type",
                             [F.col("buys").desc(), F.col("internal_id").asc()], top_n)
    return ranked.select("goods_type", F.col("rank").cast("int"), "internal_id", "buys")


def goods_type_engagement(behavior: DataFrame, goods: DataFrame) -> DataFrame:
    """Per category: distinct members, click/cart/buy totals and conversion rates."""
    per_member = dedupe_behavior(behavior).groupBy("internal_id", "member_id").agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ("click_cnt", "cart_cnt", "buy_cnt")])
    typed = per_member.join(goods_types(goods), "internal_id")
    agg = typed.groupBy("goods_type").agg(
        F.countDistinct("member_id").alias("members"),
        F.coalesce(F.sum("click_cnt"), F.lit(0)).cast("long").alias("clicks"),
        F.coalesce(F.sum("cart_cnt"), F.lit(0)).cast("long").alias("carts"),
        F.coalesce(F.sum("buy_cnt"), F.lit(0)).cast("long").alias("buys"))
    return agg.select(
        "goods_type", "members", "clicks", "carts", "buys",
        F.when(F.col("clicks") != 0, F.col("carts") / F.col("clicks")).alias("cart_rate"),
        F.when(F.col("carts") != 0, F.col("buys") / F.col("carts")).alias("buy_rate"))


def orphan_goods(behavior: DataFrame, goods: DataFrame) -> DataFrame:
    """Goods ids used in behaviour but missing from the catalog, with rows and members."""
    per_member = (behavior.where(F.col("internal_id").isNotNull())
                  .groupBy("internal_id", "member_id").agg(F.count(F.lit(1)).alias("n")))
    missing = per_member.join(goods.select("internal_id"), "internal_id", "left_anti")
    return missing.groupBy("internal_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count("member_id").alias("members"))


def listed_ids(goods_list: Column) -> Column:
    """The ids of a comma-joined list in order: trimmed, not empty, each at its first place.  Null stays null."""
    pieces = F.transform(F.split(goods_list, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def hot_goods_entries(hot_goods: DataFrame) -> DataFrame:
    """One row per category and listed goods, in list order.

    The list is split on commas, pieces trimmed, empty pieces skipped and a
    repeated id kept at its first position, all with array functions inside
    the row: no shuffle.
    """
    return hot_goods.select(
        "goods_type", F.col("list_size").alias("listed_size"),
        F.posexplode(listed_ids(F.col("goods_list"))).alias("pos", "internal_id"),
    ).select("goods_type", (F.col("pos") + 1).cast("int").alias("position"),
             "internal_id", "listed_size")


def list_agreement(listed: DataFrame, computed: DataFrame) -> DataFrame:
    """Per category, how far two goods lists agree.

    Both inputs hold ``(goods_type, internal_id)`` rows, each id once per
    category.  A full outer join on the pair keeps categories present on one
    side only.  Columns: listed and computed sizes, shared ids and their
    Jaccard index (null when both lists are empty).
    """
    left = listed.select("goods_type", "internal_id", F.lit(True).alias("_l"))
    right = computed.select("goods_type", "internal_id", F.lit(True).alias("_c"))
    both = left.join(right, ["goods_type", "internal_id"], "full")
    counts = both.groupBy("goods_type").agg(
        F.count_if(F.col("_l").isNotNull()).alias("listed_goods"),
        F.count_if(F.col("_c").isNotNull()).alias("computed_goods"),
        F.count_if(F.col("_l").isNotNull() & F.col("_c").isNotNull()).alias("shared_goods"))
    union = F.col("listed_goods") + F.col("computed_goods") - F.col("shared_goods")
    return counts.withColumn("jaccard", F.when(union > 0, F.col("shared_goods") / union))
