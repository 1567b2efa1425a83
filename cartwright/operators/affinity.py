"""Goods that the same members buy more often than chance.

Purchases are distinct (member, goods) pairs.  Members' baskets are counted in blocks of goods:
a basket of any size becomes blocks of about ``BLOCK_GOODS`` goods, and every pair of its blocks
is a row of its own, so one member with the whole catalog is spread over many tasks.  Pair counts
combine on the map side before they are shuffled.

Pairs are counted by goods numbers that keep the order of the ids and also hold how many members
bought the goods, so a pair's excess is known as soon as it is counted.  It is compared as a whole
number, ``shared * members - buyers * buyers``, so ties are exact.

Where only some pairs are asked for, they are counted through the buyers of each pair's rarer
goods, so large baskets cost no more than their goods.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.events import GUEST_MEMBER
from cartwright.operators.ids import build_dictionary
from cartwright.session import run_dir
from cartwright.sources import stages

BLOCK_GOODS = 100
PAIRS_PER_TASK = 500_000  # a task counts so many in about 80 MB
_BUYERS = 0xFFFFFFFF  # the part of a goods number that holds its buyers


def purchases(behavior: DataFrame) -> DataFrame:
    """Distinct ``(member_id, internal_id)`` bought by members; the guest account isn't one member."""
    return (behavior.where((F.col("buy_cnt") > 0) & F.col("internal_id").isNotNull()
                           & (F.col("member_id") != GUEST_MEMBER))
            .select("member_id", "internal_id").distinct())


def numbered_purchases(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases as ``(member_id, goods)`` with goods numbers, and the numbers: ``(internal_id, goods)``."""
    work = run_dir(bought.sparkSession, "purchases")
    bought = stages.reuse_or_write(bought, f"{work}/bought")
    places = build_dictionary(bought, "internal_id", "place", f"{work}/places").df
    buyers = bought.groupBy("internal_id").agg(F.count(F.lit(1)).alias("buyers"))
    numbers = stages.reuse_or_write(places.join(buyers, "internal_id").select(
        "internal_id", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("buyers")).alias("goods")), f"{work}/numbers")
    return stages.reuse_or_write(bought.join(numbers, "internal_id").select("member_id", "goods"), f"{work}/numbered"), numbers


def basket_blocks(bought: DataFrame, block_goods: int = BLOCK_GOODS, item: str = "internal_id") -> DataFrame:
    """Baskets cut into blocks: ``(member_id, block, blocks, goods)``, ``goods`` of bounded length."""
    sizes = bought.groupBy("member_id").agg(F.ceil(F.count(F.lit(1)) / block_goods).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    return (bought.join(sizes, "member_id").groupBy("member_id", block.alias("block"), "blocks")
            .agg(F.collect_list(item).alias("goods")))


def pairs_in_baskets(bought: DataFrame) -> float:
    """How many pairs of goods all baskets hold, a pair once for each basket."""
    n = F.col("n")
    return bought.groupBy("member_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * (n - 1) / 2)).first()[0] or 0


def shared_buyers(bought: DataFrame, block_goods: int = BLOCK_GOODS) -> DataFrame:
    """``(x, y, shared_members)`` for every two goods numbers ``x < y`` with a common buyer."""
    blocks = basket_blocks(bought, block_goods, "goods")
    # Blocks are small beside the pairs they make, so it is the pairs that decide how many tasks there are.
    tasks, key = math.ceil(pairs_in_baskets(bought) / PAIRS_PER_TASK) or 1, ["member_id", "a", "b"]
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocks.select("member_id", F.col("block").alias("a"), meets.alias("b"), F.col("goods").alias("some"))
    right = blocks.select("member_id", meets.alias("a"), F.col("block").alias("b"), F.col("goods").alias("others"))
    pairs = (left.where("a <= b").repartition(tasks, *key).join(right.where("a <= b").repartition(tasks, *key), key)
             .select("a", "b", "others", F.explode("some").alias("x"))
             .select("a", "b", "x", F.explode("others").alias("y"))
             .where((F.col("a") < F.col("b")) | (F.col("x") < F.col("y"))))
    return pairs.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(
        F.count(F.lit(1)).alias("shared_members"))


def shared_by_pairs(pairs: DataFrame, bought: DataFrame) -> DataFrame:
    """``shared_buyers`` of the given distinct pairs ``x < y`` only."""
    x_rarer = F.col("x").bitwiseAND(_BUYERS) <= F.col("y").bitwiseAND(_BUYERS)
    rarer = pairs.select(F.when(x_rarer, F.col("x")).otherwise(F.col("y")).alias("rarer"),
                         F.when(x_rarer, F.col("y")).otherwise(F.col("x")).alias("goods"))
    buyers = rarer.join(bought.withColumnRenamed("goods", "rarer"), "rarer")
    return (buyers.join(bought, ["member_id", "goods"]).groupBy("rarer", "goods").agg(F.count(F.lit(1)).alias("shared_members"))
            .select(F.least("rarer", "goods").alias("x"), F.greatest("rarer", "goods").alias("y"), "shared_members"))


def buying_members(bought: DataFrame) -> Column:
    return bought.select("member_id").distinct().agg(F.count(F.lit(1))).scalar()


def excess(members: Column) -> Column:
    """The shared buyers beyond chance, from ``excess_rank``."""
    return F.col("excess_rank").cast("double") / members.cast("double")


def beyond_chance(shared: DataFrame, bought: DataFrame) -> DataFrame:
    """Pairs shared more often than by chance: adds ``excess`` and the whole number ``excess_rank`` that orders it."""
    members = buying_members(bought)
    by_chance = F.col("x").bitwiseAND(_BUYERS) * F.col("y").bitwiseAND(_BUYERS)
    return (shared.withColumn("excess_rank", F.col("shared_members") * members - by_chance)
            .where("excess_rank > 0")
            .withColumn("excess", excess(members)))


def bought_together(behavior: DataFrame, top_n: int = 12, block_goods: int = BLOCK_GOODS) -> DataFrame:
    """Per goods, the ``top_n`` others with the greatest excess: ``(internal_id, rank, other_id, shared_members, excess)``."""
    bought, numbers = numbered_purchases(purchases(behavior))
    both = F.explode(F.array(F.struct(F.col("x").alias("goods"), F.col("y").alias("other")),
                             F.struct(F.col("y").alias("goods"), F.col("x").alias("other"))))
    pairs = beyond_chance(shared_buyers(bought, block_goods), bought).select(both.alias("pair"), "shared_members", "excess_rank").select(
        "pair.*", "shared_members", "excess_rank")
    order = Window.partitionBy("goods").orderBy(F.desc("excess_rank"), "other")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    others = numbers.select(F.col("goods").alias("other"), F.col("internal_id").alias("other_id"))
    return best.join(numbers, "goods").join(others, "other").select(
        "internal_id", "rank", "other_id", "shared_members", excess(buying_members(bought)).alias("excess"))


def reasons(listed: DataFrame, behavior: DataFrame) -> DataFrame:
    """The bought goods that best explains each listed one.

    ``listed`` has distinct ``(member_id, internal_id)``.  Every row stays; without a reason
    ``reason_id``, ``shared_members`` and ``excess`` are null.
    """
    bought, numbers = numbered_purchases(purchases(behavior))
    known = listed.join(numbers, "internal_id").join(bought.withColumnRenamed("goods", "reason"), "member_id").where("goods <> reason").select(
        "member_id", "internal_id", "reason", F.least("goods", "reason").alias("x"), F.greatest("goods", "reason").alias("y"))
    shared = shared_by_pairs(known.select("x", "y").distinct(), bought)
    best = known.join(beyond_chance(shared, bought), ["x", "y"]).groupBy("member_id", "internal_id").agg(F.min(F.struct(
        (-F.col("excess_rank")).alias("order"), "reason", "shared_members", "excess")).alias("best"))
    named = best.select("member_id", "internal_id", "best.*").join(
        numbers.select(F.col("goods").alias("reason"), F.col("internal_id").alias("reason_id")), "reason")
    return listed.join(named, ["member_id", "internal_id"], "left").select(
        "member_id", "internal_id", "reason_id", "shared_members", "excess")
