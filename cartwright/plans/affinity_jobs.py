"""Jobs on goods that are bought together: 'also bought' lists and reasons for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import affinity
from cartwright.operators.catalog import listed_ids
from cartwright.plans.store_jobs import READ_AT
from cartwright.sources import store
from cartwright.sources.tables import read_table


def goods_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each goods, the 12 others that the same members buy most often beyond chance."""
    return affinity.bought_together(read_table(spark, data_dir, "member_behavior"))


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each goods on a live recommendation list, the member's purchase that best explains it."""
    lists = store.read_published_lists(read_table(spark, data_dir, "published_records"), READ_AT)
    listed = lists.select("member_id", F.explode(listed_ids(F.col("recommend_result"))).alias("internal_id"))
    return affinity.reasons(listed, read_table(spark, data_dir, "member_behavior"))


# --- SQL statements for DuckDB over the same tables ----------------------------------

_EXCESS = """
WITH p AS (SELECT DISTINCT member_id, internal_id FROM member_behavior
           WHERE buy_cnt > 0 AND internal_id IS NOT NULL AND member_id <> '0'),
n AS (SELECT count(DISTINCT member_id) AS members FROM p),
b AS (SELECT internal_id, count(*) AS buyers FROM p GROUP BY internal_id),
s AS (SELECT x.internal_id, y.internal_id AS other_id, count(*) AS shared_members
      FROM p x JOIN p y ON x.member_id = y.member_id AND x.internal_id <> y.internal_id GROUP BY ALL),
e AS (SELECT s.*, shared_members * members - bx.buyers * b_y.buyers AS excess_rank, members
      FROM s JOIN b bx ON bx.internal_id = s.internal_id JOIN b b_y ON b_y.internal_id = s.other_id, n)
"""

GOODS_BOUGHT_TOGETHER_SQL = _EXCESS + """
SELECT internal_id, CAST(row_number() OVER (PARTITION BY internal_id ORDER BY excess_rank DESC, other_id) AS INTEGER) AS rank,
       other_id, CAST(shared_members AS BIGINT) AS shared_members, CAST(excess_rank AS DOUBLE) / members AS excess
FROM e WHERE excess_rank > 0 QUALIFY rank <= 12
"""

RECOMMENDATION_REASONS_SQL = _EXCESS + r""",
r AS (SELECT * FROM published_records WHERE starts_with(record_key, 'member_rec:')
      QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY written_at DESC, record_value DESC NULLS LAST,
                                 ttl_seconds DESC) = 1),
l AS (SELECT DISTINCT substring(record_key, instr(record_key, ':') + 1) AS member_id,
             regexp_replace(piece, '^\s+|\s+$', '', 'g') AS internal_id
      FROM (SELECT record_key, unnest(string_split(record_value, ',')) AS piece FROM r
            WHERE ttl_seconds = -1 OR written_at + ttl_seconds * INTERVAL 1 SECOND > TIMESTAMP '2026-12-01 00:00:00')
      WHERE regexp_replace(piece, '^\s+|\s+$', '', 'g') <> ''),
k AS (SELECT l.member_id, l.internal_id, e.other_id AS reason_id, e.shared_members, e.excess_rank, e.members
      FROM l JOIN p ON p.member_id = l.member_id JOIN e ON e.internal_id = l.internal_id AND e.other_id = p.internal_id
      WHERE e.excess_rank > 0
      QUALIFY row_number() OVER (PARTITION BY l.member_id, l.internal_id ORDER BY excess_rank DESC, e.other_id) = 1)
SELECT l.member_id, l.internal_id, k.reason_id, CAST(k.shared_members AS BIGINT) AS shared_members,
       CAST(k.excess_rank AS DOUBLE) / k.members AS excess
FROM l LEFT JOIN k ON k.member_id = l.member_id AND k.internal_id = l.internal_id
"""
