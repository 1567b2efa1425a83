"""Jobs that review the recommender: before release, after publishing, and the data it learns from."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.rating import COUNT_COLUMNS
from cartwright.operators import behavior as beh
from cartwright.operators import events as ev
from cartwright.operators import recommend
from cartwright.operators.recommend import AlsSettings
from cartwright.operators.response import list_response
from cartwright.plans import nightly
from cartwright.session import run_dir
from cartwright.sources import stages
from cartwright.sources.tables import read_table

# Behaviour before this day trains; later behaviour is what a list should have foreseen.
SPLIT_DAY = "2026-11-01"
RANKS = (20, 25)


def complete_rows(behavior: DataFrame) -> DataFrame:
    """Behaviour rows with both ids and all counts."""
    return behavior.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in ("member_id", "internal_id", *COUNT_COLUMNS))))


def ranking_hits(behavior: DataFrame, work_dir: str, split_day: str = SPLIT_DAY, ranks: tuple[int, ...] = RANKS,
                 top_n: int = nightly.TOP_N) -> DataFrame:
    """Later purchases that members' lists foresee, for models of several ranks and for one best-seller list.

    Only members with later purchases are given lists.  One row per rank.
    """
    spark = behavior.sparkSession
    rows = complete_rows(behavior)
    earlier, later = rows.where(F.col("dt") < split_day), rows.where(F.col("dt") >= split_day)
    training = nightly.prepare_training(beh.training_ratings(earlier), work_dir)
    truth = (later.where("buy_cnt > 0").select("member_id", "internal_id").distinct()
             .join(training.members.join_side(), "member_id")
             .join(training.goods.df, "internal_id", "left").select("member_index", "internal_id", "internal_index"))
    truth.write.parquet(f"{work_dir}/truth")
    truth = spark.read.parquet(f"{work_dir}/truth")
    best = (earlier.groupBy("internal_id").agg(F.sum(F.col("buy_cnt").cast("long")).alias("bought"))
            .orderBy(F.desc("bought"), "internal_id").limit(top_n).select("internal_id", F.lit(1).alias("popular")))
    counts = truth.join(best, "internal_id", "left").agg(
        F.countDistinct("member_index").alias("members"), F.count(F.lit(1)).alias("purchases"),
        F.count("popular").alias("popular_hits")).first()

    def hits(rank: int) -> int:
        if not counts["purchases"]:
            return 0
        model = recommend.load_or_fit(training.encoded, f"{work_dir}/model-{rank}", AlsSettings(rank=rank))
        members = truth.select("member_index").distinct()
        lists = recommend.flatten_recommendations(recommend.top_n_arrays(model, top_n, members))
        return lists.join(truth, ["member_index", "internal_index"], "left_semi").count()

    def recall(found: int) -> float | None:
        return found / counts["purchases"] if counts["purchases"] else None

    found = {rank: hits(rank) for rank in ranks}
    return spark.createDataFrame(
        [(rank, counts["members"], counts["purchases"], n, recall(n), counts["popular_hits"], recall(counts["popular_hits"]))
         for rank, n in found.items()],
        "rank int, members long, purchases long, hits long, recall double, popular_hits long, popular_recall double")


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the recommender's lists foresee later purchases, and beat one best-seller list for everyone."""
    return ranking_hits(read_table(spark, data_dir, "member_behavior"), run_dir(spark, "evaluate_ranking"))


def recommendation_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publishing day, how many recommended goods members clicked or bought while their list was live."""
    return list_response(read_table(spark, data_dir, "published_records"), read_table(spark, data_dir, "member_events"))


def action_weights(behavior: DataFrame, split_day: str = SPLIT_DAY, limit: float = 20) -> DataFrame:
    """What a click, a cart and a buy say about a later purchase: weights of an unpenalised logistic model.

    Pairs with equal counts and outcome are merged before fitting, so its rounds run over few rows.
    Without pairs, or with one outcome only, no finite weights exist and they are null.
    """
    rows = complete_rows(behavior)
    earlier = beh.filter_ratings(beh.weighted_ratings(rows.where(F.col("dt") < split_day), keep=COUNT_COLUMNS), limit)
    later = rows.where((F.col("dt") >= split_day) & (F.col("buy_cnt") > 0)).select("member_id", "internal_id").distinct()
    pairs = earlier.groupBy("member_id", "internal_id").agg(*(F.sum(F.col(c).cast("double")).alias(c) for c in COUNT_COLUMNS))
    merged = (pairs.join(later.withColumn("bought", F.lit(1.0)), ["member_id", "internal_id"], "left")
              .groupBy(*COUNT_COLUMNS, F.coalesce("bought", F.lit(0.0)).alias("label")).agg(F.count(F.lit(1)).cast("double").alias("n")))
    total, bought = merged.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("label")), F.lit(0))).first()
    weights: list[float | None] = [None] * len(COUNT_COLUMNS)
    if 0 < bought < total:
        vectors = VectorAssembler(inputCols=list(COUNT_COLUMNS), outputCol="features").transform(merged)
        model = LogisticRegression(regParam=0.0, tol=1e-12, maxIter=500, weightCol="n").fit(vectors)
        weights = [float(x) for x in model.coefficients]
    return behavior.sparkSession.createDataFrame(
        [(c.removesuffix("_cnt"), w, int(total), int(bought)) for c, w in zip(COUNT_COLUMNS, weights)],
        "action string, weight double, pairs long, bought_later long")


def learn_action_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the three actions as later purchases suggest them, to check those set by hand."""
    return action_weights(read_table(spark, data_dir, "member_behavior"))


def reconciled_days(behavior: DataFrame, events: DataFrame, differences_path: str) -> DataFrame:
    """Compare the warehouse's counts with those of the event log, per day.

    Both sides are stacked and summed with a sign in one aggregation, without a join.  Every key that
    isn't equal is written to ``differences_path`` with both sides' counts.
    """
    log = ev.events_to_behavior(events)
    latest = beh.latest_per_key(behavior.select("member_id", "internal_id", "dt", "load_ts", *COUNT_COLUMNS).where(
        F.col("member_id").isNotNull() & F.col("internal_id").isNotNull()), ["member_id", "internal_id", "dt"], "load_ts")
    warehouse = latest.select("member_id", "internal_id", "dt", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNT_COLUMNS))
    warehouse = warehouse.where(" or ".join(f"{c} != 0" for c in COUNT_COLUMNS))

    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        return rows.select("member_id", "internal_id", "dt", F.lit(1).alias(name), F.lit(0).alias(other),
                           *(F.col(c).cast("long").alias(f"{name}_{c}") for c in COUNT_COLUMNS),
                           *(F.lit(0).cast("long").alias(f"{other}_{c}") for c in COUNT_COLUMNS))

    names = [f"{s}{c}" for s in ("log", "warehouse") for c in ("", *(f"_{x}" for x in COUNT_COLUMNS))]
    keys = side(log, "log", "warehouse").unionByName(side(warehouse, "warehouse", "log")).groupBy(
        "member_id", "internal_id", "dt").agg(*(F.sum(c).alias(c) for c in names))
    same = " and ".join(["log = warehouse", *(f"log_{c} = warehouse_{c}" for c in COUNT_COLUMNS)])
    # Written once, so that neither the log nor the warehouse is summed up again for the equal keys.
    keys = stages.reuse_or_write(keys.withColumn("same", F.expr(same)), f"{differences_path}-and-equal-keys")
    equal = keys.where("same").groupBy("dt").agg(F.count(F.lit(1)).alias("equal_keys"))
    keys.where("not same").drop("same").write.parquet(differences_path)
    gaps = [F.sum(F.col(f"warehouse_{c}") - F.col(f"log_{c}")).alias(c.replace("_cnt", "_gap")) for c in COUNT_COLUMNS]
    apart = behavior.sparkSession.read.parquet(differences_path).groupBy("dt").agg(
        F.count_if(F.expr("log = 1 and warehouse = 1")).alias("different_keys"),
        F.count_if(F.expr("warehouse = 0")).alias("log_only"), F.count_if(F.expr("log = 0")).alias("warehouse_only"), *gaps)
    return equal.join(apart, "dt", "full").select("dt", *(F.coalesce(c, F.lit(0)).alias(c) for c in (
        "equal_keys", "different_keys", "log_only", "warehouse_only", "click_gap", "cart_gap", "buy_gap")))


def reconcile_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, where the warehouse's behaviour counts and the event log disagree."""
    return reconciled_days(read_table(spark, data_dir, "member_behavior"), read_table(spark, data_dir, "member_events"),
                           run_dir(spark, "reconcile_behavior") + "/differences")


# --- SQL statements for DuckDB over the same tables ----------------------------------

_EVENT_TS = (r"CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
             r"THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END")
_ACTION = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))"

RECOMMENDATION_RESPONSE_SQL = rf"""
WITH l AS (SELECT DISTINCT *, min(written_at) OVER (PARTITION BY record_key ORDER BY written_at
                  RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced
           FROM published_records WHERE starts_with(record_key, 'member_rec:')),
n AS (SELECT row_number() OVER () AS list, substring(record_key, instr(record_key, ':') + 1) AS member_id, record_value, written_at,
             least(coalesce(replaced, TIMESTAMP '9999-01-01'), CASE WHEN ttl_seconds = -1 THEN TIMESTAMP '9999-01-01'
                   ELSE written_at + ttl_seconds * INTERVAL 1 SECOND END) AS until FROM l),
g AS (SELECT DISTINCT list, member_id, written_at, until, id FROM (
        SELECT *, regexp_replace(unnest(string_split(record_value, ',')), '^\s+|\s+$', '', 'g') AS id FROM n) WHERE id <> ''),
e AS (SELECT member_id, internal_id, {_ACTION} AS action, {_EVENT_TS} AS event_ts FROM member_events),
u AS (SELECT g.list, g.id, any_value(g.written_at) AS written_at, bool_or(action = 'click') AS c, bool_or(action = 'buy') AS b
      FROM g LEFT JOIN e ON e.member_id = g.member_id AND e.internal_id = g.id AND event_ts >= g.written_at AND event_ts < g.until
      GROUP BY g.list, g.id),
d AS (SELECT CAST(written_at AS DATE) AS day, count(*) AS listed, count(*) FILTER (WHERE c) AS clicked,
             count(*) FILTER (WHERE b) AS bought FROM u GROUP BY 1),
a AS (SELECT CAST(written_at AS DATE) AS day, count(*) AS lists FROM n GROUP BY 1)
SELECT day, CAST(lists AS BIGINT) AS lists, CAST(coalesce(listed, 0) AS BIGINT) AS listed,
       CAST(coalesce(clicked, 0) AS BIGINT) AS clicked, CAST(coalesce(bought, 0) AS BIGINT) AS bought
FROM a LEFT JOIN d USING (day)
"""

RECONCILED_DAYS_SQL = f"""
WITH f AS (SELECT * FROM member_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts,
           member_id NULLS LAST, internal_id NULLS LAST, action NULLS LAST, event_time NULLS LAST) = 1),
l AS (SELECT member_id, internal_id, strftime({_EVENT_TS}, '%Y-%m-%d') AS dt, count(*) FILTER (WHERE {_ACTION} = 'click') AS a,
             count(*) FILTER (WHERE {_ACTION} = 'cart') AS b, count(*) FILTER (WHERE {_ACTION} = 'buy') AS c
      FROM f WHERE member_id IS NOT NULL AND internal_id IS NOT NULL AND {_ACTION} IN ('click', 'cart', 'buy')
        AND {_EVENT_TS} IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT member_id, internal_id, dt, coalesce(click_cnt, 0) AS a, coalesce(cart_cnt, 0) AS b, coalesce(buy_cnt, 0) AS c
      FROM (SELECT * FROM member_behavior WHERE member_id IS NOT NULL AND internal_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY member_id, internal_id, dt ORDER BY load_ts DESC, click_cnt DESC NULLS LAST,
                                       cart_cnt DESC NULLS LAST, buy_cnt DESC NULLS LAST) = 1)
      WHERE coalesce(click_cnt, 0) <> 0 OR coalesce(cart_cnt, 0) <> 0 OR coalesce(buy_cnt, 0) <> 0),
j AS (SELECT coalesce(l.dt, w.dt) AS dt, l.dt IS NOT NULL AS il, w.dt IS NOT NULL AS iw, l.a = w.a AND l.b = w.b AND l.c = w.c AS eq,
             coalesce(w.a, 0) - coalesce(l.a, 0) AS ga, coalesce(w.b, 0) - coalesce(l.b, 0) AS gb, coalesce(w.c, 0) - coalesce(l.c, 0) AS gc
      FROM l FULL JOIN w ON l.member_id = w.member_id AND l.internal_id = w.internal_id AND l.dt = w.dt)
SELECT dt, CAST(count(*) FILTER (WHERE il AND iw AND eq) AS BIGINT) AS equal_keys,
       CAST(count(*) FILTER (WHERE il AND iw AND NOT eq) AS BIGINT) AS different_keys,
       CAST(count(*) FILTER (WHERE NOT iw) AS BIGINT) AS log_only, CAST(count(*) FILTER (WHERE NOT il) AS BIGINT) AS warehouse_only,
       CAST(sum(ga) AS BIGINT) AS click_gap, CAST(sum(gb) AS BIGINT) AS cart_gap, CAST(sum(gc) AS BIGINT) AS buy_gap
FROM j GROUP BY dt
"""
