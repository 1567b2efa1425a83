"""Order-insensitive comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["member_events", "member_behavior", "behavior_lines", "goods", "goods_text",
          "hot_goods", "work_calendar", "published_records", "embeddings"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    rows = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    return names, rows


SPARK_TO_DUCK = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE",
                 "float": "FLOAT", "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
                 "timestamp": "TIMESTAMP"}


def assert_same(df, data_dir: str, sql: str):
    names, expected = rows_of_sql(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    con = duck(data_dir)
    duck_types = [str(t) for t in con.sql(sql).types]
    for field, duck_type in zip(df.schema.fields, duck_types):
        spark_type = SPARK_TO_DUCK.get(field.dataType.simpleString())
        if spark_type is not None:
            assert spark_type == duck_type, (field.name, field.dataType.simpleString(), duck_type)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    key = repr
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        assert g == e, (g, e)
