"""Behaviour-table jobs: ratings, copies, snapshots, checks, summaries and the catalog.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Where a job's
result can be stated in SQL, the statement stands beside it as a constant named
for what it computes; it is written for DuckDB over the same tables and serves
as an independent statement of the job in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import behavior as beh
from cartwright.operators import catalog
from cartwright.plans.snapshot import incremental_latest_snapshot
from cartwright.session import run_dir
from cartwright.sources import behavior as lines_src
from cartwright.sources.behavior import load_behavior as conform_behavior
from cartwright.sources.tables import read_table


def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_behavior")


def _weighted(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return beh.weighted_ratings(_behavior(spark, data_dir), keep=keep)


def _trained(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return beh.training_ratings(_behavior(spark, data_dir), keep=keep)


_RATING = ("CAST(CAST(click_cnt AS BIGINT) + 2 * CAST(cart_cnt AS BIGINT) "
           "+ 3 * CAST(buy_cnt AS BIGINT) AS DOUBLE)")
_COUNTS_SET = "click_cnt IS NOT NULL AND cart_cnt IS NOT NULL AND buy_cnt IS NOT NULL"
_IDS_SET = "member_id IS NOT NULL AND internal_id IS NOT NULL"


def load_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour table's first five columns under their declared names and types."""
    return conform_behavior(_behavior(spark, data_dir))


BEHAVIOR_BY_POSITION_SQL = """
SELECT CAST(member_id AS VARCHAR) AS member_id, CAST(internal_id AS VARCHAR) AS internal_id,
       CAST(click_cnt AS INTEGER) AS click_cnt, CAST(cart_cnt AS INTEGER) AS cart_cnt,
       CAST(buy_cnt AS INTEGER) AS buy_cnt
FROM member_behavior
"""


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted rating (click + 2*cart + 3*buy) per behaviour row with all counts.

    Rows with a null count go to a quarantine table under the session's shared folder.
    """
    counts = [F.col(c).isNull() for c in ("click_cnt", "cart_cnt", "buy_cnt")]
    (conform_behavior(_behavior(spark, data_dir)).where(counts[0] | counts[1] | counts[2])
     .write.parquet(f"{run_dir(spark, 'weighted_rating')}/quarantine"))
    return _weighted(spark, data_dir)


WEIGHTED_RATINGS_SQL = f"""
SELECT member_id, internal_id, {_RATING} AS rating
FROM member_behavior WHERE {_COUNTS_SET}
"""


def filter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted ratings below the outlier limit of 20; nothing clipped."""
    return beh.filter_ratings(_weighted(spark, data_dir), 20)


RATINGS_BELOW_LIMIT_SQL = f"""
SELECT member_id, internal_id, {_RATING} AS rating
FROM member_behavior WHERE {_COUNTS_SET} AND {_RATING} < 20
"""


def rating_cutoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped under the candidate limits 20, 30 and 50."""
    return beh.rating_cutoff_counts(_weighted(spark, data_dir), (20, 30, 50))


RATING_CUTOFF_COUNTS_SQL = f"""
WITH r AS (SELECT {_RATING} AS rating FROM member_behavior WHERE {_COUNTS_SET}),
     c AS (SELECT * FROM (VALUES (20), (30), (50)) t(cutoff))
SELECT CAST(c.cutoff AS INTEGER) AS cutoff,
       CAST(count(r.rating) FILTER (WHERE r.rating < c.cutoff) AS BIGINT) AS kept_rows,
       CAST(count(r.rating) FILTER (WHERE r.rating >= c.cutoff) AS BIGINT) AS dropped_rows
FROM c LEFT JOIN r ON TRUE
GROUP BY c.cutoff
"""


def dedupe_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows with exact copies removed."""
    return beh.dedupe_behavior(_behavior(spark, data_dir))


DISTINCT_BEHAVIOR_SQL = """
SELECT DISTINCT member_id, internal_id, click_cnt, cart_cnt, buy_cnt, dt, load_ts
FROM member_behavior
"""


def latest_behavior_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (member, goods, day), the most recently loaded counts, applied incrementally."""
    kept = run_dir(spark, "latest_behavior_snapshot")
    return incremental_latest_snapshot(_behavior(spark, data_dir), kept).select(
        "member_id", "internal_id", "dt", "click_cnt", "cart_cnt", "buy_cnt", "load_ts")


LATEST_BEHAVIOR_PER_DAY_SQL = """
SELECT member_id, internal_id, dt, click_cnt, cart_cnt, buy_cnt, load_ts
FROM member_behavior
QUALIFY row_number() OVER (PARTITION BY member_id, internal_id, dt
                           ORDER BY load_ts DESC, click_cnt DESC NULLS LAST,
                                    cart_cnt DESC NULLS LAST, buy_cnt DESC NULLS LAST) = 1
"""


def merge_behavior_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per (member, goods) over distinct rows, with its rating and active days."""
    return beh.merge_behavior_pairs(_behavior(spark, data_dir))


PAIR_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_behavior
           WHERE member_id IS NOT NULL AND internal_id IS NOT NULL),
     t AS (SELECT member_id, internal_id,
                  CAST(coalesce(sum(click_cnt), 0) AS BIGINT) AS click_total,
                  CAST(coalesce(sum(cart_cnt), 0) AS BIGINT) AS cart_total,
                  CAST(coalesce(sum(buy_cnt), 0) AS BIGINT) AS buy_total,
                  count(DISTINCT dt) AS days
           FROM d GROUP BY member_id, internal_id)
SELECT member_id, internal_id, click_total, cart_total, buy_total,
       CAST(click_total + 2 * cart_total + 3 * buy_total AS DOUBLE) AS rating,
       CAST(days AS BIGINT) AS days
FROM t
"""


def validate_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each behaviour data rule; failing rows go to a quarantine table."""
    quarantine = run_dir(spark, "validate_behavior") + "/quarantine"
    return beh.validate_behavior(_behavior(spark, data_dir), quarantine_path=quarantine)


BEHAVIOR_RULE_VIOLATIONS_SQL = r"""
WITH g AS (
  SELECT member_id, internal_id, click_cnt, cart_cnt, buy_cnt, dt, load_ts, count(*) AS copies
  FROM member_behavior GROUP BY ALL),
f AS (
  SELECT copies,
    member_id IS NULL AS null_member_id,
    internal_id IS NULL AS null_internal_id,
    (click_cnt IS NULL OR cart_cnt IS NULL OR buy_cnt IS NULL) AS null_count,
    coalesce(click_cnt < 0 OR cart_cnt < 0 OR buy_cnt < 0, false) AS negative_count,
    coalesce(regexp_matches(member_id, '^[\x00-\x20]|[\x00-\x20]$'), false)
      OR coalesce(regexp_matches(internal_id, '^[\x00-\x20]|[\x00-\x20]$'), false) AS padded_id,
    copies > 1 AS exact_copy,
    coalesce(load_ts >= CAST(try_strptime(dt, '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 2 DAY
             AND regexp_full_match(dt, '\d{4}-\d{2}-\d{2}'), false) AS late_load,
    coalesce(CAST(click_cnt AS BIGINT) + 2 * CAST(cart_cnt AS BIGINT) + 3 * CAST(buy_cnt AS BIGINT)
             NOT BETWEEN -2147483648 AND 2147483647, false) AS rating_over_int,
    (try_strptime(dt, '%Y-%m-%d') IS NULL OR NOT regexp_full_match(dt, '\d{4}-\d{2}-\d{2}')) AS bad_dt
  FROM g)
SELECT * FROM (
  SELECT 'null_member_id' AS check_name, CAST(coalesce(sum(copies) FILTER (WHERE null_member_id), 0) AS BIGINT) AS bad_rows FROM f
  UNION ALL SELECT 'null_internal_id', CAST(coalesce(sum(copies) FILTER (WHERE null_internal_id), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'null_count', CAST(coalesce(sum(copies) FILTER (WHERE null_count), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'negative_count', CAST(coalesce(sum(copies) FILTER (WHERE negative_count), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'padded_id', CAST(coalesce(sum(copies) FILTER (WHERE padded_id), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'exact_copy', CAST(coalesce(sum(copies - 1) FILTER (WHERE exact_copy), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'late_load', CAST(coalesce(sum(copies) FILTER (WHERE late_load), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'rating_over_int', CAST(coalesce(sum(copies) FILTER (WHERE rating_over_int), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'bad_dt', CAST(coalesce(sum(copies) FILTER (WHERE bad_dt), 0) AS BIGINT) FROM f)
"""


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, density and rating range of the member-by-goods matrix before training."""
    return beh.rating_matrix_summary(_trained(spark, data_dir))


RATING_MATRIX_SUMMARY_SQL = f"""
WITH r AS (SELECT member_id, internal_id, {_RATING} AS rating
           FROM member_behavior WHERE {_COUNTS_SET} AND {_IDS_SET}),
     s AS (SELECT count(*) AS rating_rows, count(DISTINCT member_id) AS members,
                  count(DISTINCT internal_id) AS goods,
                  count(DISTINCT (member_id, internal_id)) AS pairs,
                  avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
                  count(*) FILTER (WHERE rating = 0) AS zero_ratings
           FROM r)
SELECT CAST(rating_rows AS BIGINT) AS rating_rows, CAST(members AS BIGINT) AS members,
       CAST(goods AS BIGINT) AS goods, CAST(pairs AS BIGINT) AS pairs,
       pairs / (CAST(members AS DOUBLE) * goods) AS density,
       mean_rating, min_rating, max_rating, CAST(zero_ratings AS BIGINT) AS zero_ratings
FROM s
"""


def member_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: goods touched, total rating, first/last day and active days."""
    return beh.member_activity_summary(_trained(spark, data_dir, keep=("dt",)))


MEMBER_ACTIVITY_SQL = f"""
SELECT member_id, CAST(count(DISTINCT internal_id) AS BIGINT) AS goods,
       sum({_RATING}) AS total_rating, min(dt) AS first_dt, max(dt) AS last_dt,
       CAST(count(DISTINCT dt) AS BIGINT) AS active_days
FROM member_behavior WHERE {_COUNTS_SET} AND {_IDS_SET}
GROUP BY member_id
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating percentiles 0.5, 0.9, 0.99 and 0.999 from mergeable sketches (rank error 1e-4)."""
    return beh.approx_quantiles(_trained(spark, data_dir), "rating", (0.5, 0.9, 0.99, 0.999))


def orphan_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods ids in behaviour that the catalog lacks, with rows and distinct members."""
    return catalog.orphan_goods(_behavior(spark, data_dir), read_table(spark, data_dir, "goods"))


ORPHAN_GOODS_SQL = """
SELECT b.internal_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT b.member_id) AS BIGINT) AS members
FROM member_behavior b
WHERE b.internal_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM goods g WHERE g.internal_id = b.internal_id)
GROUP BY b.internal_id
"""

_GOODS_TYPE = r"lower(regexp_replace(goods_type, '^\s+|\s+$', '', 'g'))"


def goods_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: members, click/cart/buy totals and conversion rates."""
    return catalog.goods_type_engagement(_behavior(spark, data_dir), read_table(spark, data_dir, "goods"))


GOODS_TYPE_ENGAGEMENT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM member_behavior),
     g AS (SELECT internal_id, {_GOODS_TYPE} AS goods_type FROM goods),
     j AS (SELECT g.goods_type, d.* EXCLUDE (internal_id) FROM d JOIN g USING (internal_id)
           WHERE g.goods_type IS NOT NULL AND g.goods_type <> ''),
     a AS (SELECT goods_type, count(DISTINCT member_id) AS members,
                  CAST(coalesce(sum(click_cnt), 0) AS BIGINT) AS clicks,
                  CAST(coalesce(sum(cart_cnt), 0) AS BIGINT) AS carts,
                  CAST(coalesce(sum(buy_cnt), 0) AS BIGINT) AS buys
           FROM j GROUP BY goods_type)
SELECT goods_type, CAST(members AS BIGINT) AS members, clicks, carts, buys,
       CASE WHEN clicks <> 0 THEN carts / clicks END AS cart_rate,
       CASE WHEN carts <> 0 THEN buys / carts END AS buy_rate
FROM a
"""


def hot_goods_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's 12 best sellers by units bought."""
    return catalog.hot_goods_by_type(_behavior(spark, data_dir), read_table(spark, data_dir, "goods"))


HOT_GOODS_BY_TYPE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM member_behavior),
     b AS (SELECT internal_id, CAST(sum(buy_cnt) AS BIGINT) AS buys FROM d GROUP BY internal_id),
     g AS (SELECT internal_id, {_GOODS_TYPE} AS goods_type FROM goods),
     j AS (SELECT g.goods_type, b.internal_id, b.buys FROM b JOIN g USING (internal_id)
           WHERE g.goods_type IS NOT NULL AND g.goods_type <> '' AND b.buys > 0)
SELECT goods_type, CAST(rank AS INTEGER) AS rank, internal_id, buys FROM (
  SELECT *, row_number() OVER (PARTITION BY goods_type ORDER BY buys DESC, internal_id) AS rank
  FROM j) WHERE rank <= 12
"""


def hot_goods_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream best-seller lists unpacked to one row per category and goods."""
    return catalog.hot_goods_entries(read_table(spark, data_dir, "hot_goods"))


HOT_GOODS_ENTRIES_SQL = r"""
WITH p AS (
  SELECT goods_type, list_size, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS internal_id, pos
  FROM (SELECT goods_type, list_size, unnest(string_split(goods_list, ',')) AS piece,
               generate_subscripts(string_split(goods_list, ','), 1) AS pos
        FROM hot_goods WHERE goods_list IS NOT NULL)),
k AS (SELECT goods_type, list_size, internal_id, min(pos) AS pos FROM p
      WHERE internal_id <> '' GROUP BY ALL)
SELECT goods_type,
       CAST(row_number() OVER (PARTITION BY goods_type ORDER BY pos) AS INTEGER) AS position,
       internal_id, list_size AS listed_size
FROM k
"""


def hot_goods_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, overlap of the upstream best-seller list with the 12 best sellers
    computed from behaviour: a check on the table published beside the lists."""
    listed = catalog.hot_goods_entries(read_table(spark, data_dir, "hot_goods"))
    computed = catalog.hot_goods_by_type(_behavior(spark, data_dir), read_table(spark, data_dir, "goods"))
    return catalog.list_agreement(listed, computed)


HOT_GOODS_AGREEMENT_SQL = rf"""
WITH p AS (
  SELECT goods_type, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS internal_id
  FROM (SELECT goods_type, unnest(string_split(goods_list, ',')) AS piece
        FROM hot_goods WHERE goods_list IS NOT NULL)),
l AS (SELECT DISTINCT goods_type, internal_id FROM p WHERE internal_id <> ''),
d AS (SELECT DISTINCT * FROM member_behavior),
b AS (SELECT internal_id, CAST(sum(buy_cnt) AS BIGINT) AS buys FROM d GROUP BY internal_id),
g AS (SELECT internal_id, {_GOODS_TYPE} AS goods_type FROM goods),
j AS (SELECT g.goods_type, b.internal_id, b.buys FROM b JOIN g USING (internal_id)
      WHERE g.goods_type IS NOT NULL AND g.goods_type <> '' AND b.buys > 0),
c AS (SELECT goods_type, internal_id FROM j
      QUALIFY row_number() OVER (PARTITION BY goods_type ORDER BY buys DESC, internal_id) <= 12),
f AS (SELECT coalesce(l.goods_type, c.goods_type) AS goods_type,
             l.internal_id IS NOT NULL AS in_l, c.internal_id IS NOT NULL AS in_c
      FROM l FULL OUTER JOIN c ON l.goods_type = c.goods_type AND l.internal_id = c.internal_id),
a AS (SELECT goods_type, count(*) FILTER (WHERE in_l) AS listed_goods,
             count(*) FILTER (WHERE in_c) AS computed_goods,
             count(*) FILTER (WHERE in_l AND in_c) AS shared_goods
      FROM f GROUP BY goods_type)
SELECT goods_type, CAST(listed_goods AS BIGINT) AS listed_goods, CAST(computed_goods AS BIGINT) AS computed_goods,
       CAST(shared_goods AS BIGINT) AS shared_goods,
       CASE WHEN listed_goods + computed_goods - shared_goods > 0
            THEN shared_goods / (listed_goods + computed_goods - shared_goods) END AS jaccard
FROM a
"""


def parse_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour text lines as weighted rating rows; invalid lines quarantined."""
    quarantine = run_dir(spark, "parse_behavior_lines") + "/quarantine"
    return lines_src.parse_behavior_lines(read_table(spark, data_dir, "behavior_lines"),
                                          quarantine_path=quarantine)


def validate_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct unparsable behaviour line with its reason and copy count."""
    return lines_src.invalid_line_report(read_table(spark, data_dir, "behavior_lines"))


_LINE_FIELDS = r"""
WITH l AS (SELECT line, regexp_replace(line, '\r$', '') AS body FROM behavior_lines),
s AS (SELECT line, body, string_split(body, ',') AS f FROM l),
c AS (SELECT line, body, f, len(f) AS n,
        CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
             AND TRY_CAST(trim(f[3]) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(trim(f[3]) AS BIGINT) END AS c1,
        CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+')
             AND TRY_CAST(trim(f[4]) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(trim(f[4]) AS BIGINT) END AS c2,
        CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]+')
             AND TRY_CAST(trim(f[5]) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(trim(f[5]) AS BIGINT) END AS c3
      FROM s),
r AS (SELECT *, CASE WHEN regexp_full_match(body, '[ \t]*') THEN 'blank'
                     WHEN n < 5 THEN 'too_few_fields'
                     WHEN c1 IS NULL OR c2 IS NULL OR c3 IS NULL THEN 'bad_count' END AS reason
      FROM c)
"""

PARSED_BEHAVIOR_LINES_SQL = _LINE_FIELDS + """
SELECT f[1] AS member_id, f[2] AS internal_id, CAST(c1 + 2 * c2 + 3 * c3 AS DOUBLE) AS rating
FROM r WHERE reason IS NULL
"""

INVALID_BEHAVIOR_LINES_SQL = _LINE_FIELDS + """
SELECT line, any_value(reason) AS reason, CAST(count(*) AS BIGINT) AS copies
FROM r WHERE reason IS NOT NULL GROUP BY line
"""
