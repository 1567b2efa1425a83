"""Streaming jobs over the event log split into arrival-ordered files.

Several micro-batches see redeliveries of earlier events; a stop between
batches and a restart from the checkpoint must neither lose nor double-count.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from cartwright.streaming import jobs


def _split_log(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """Copies of member_events cut into ``parts`` files by arrival time, kept aside."""
    aside = tempfile.mkdtemp(prefix="events-split-")
    con = duckdb.connect()
    src = os.path.join(data_dir, "member_events.parquet")
    names = []
    for k in range(parts):
        name = os.path.join(aside, f"member_events-{k:02d}.parquet")
        con.execute(f"""COPY (SELECT * FROM (SELECT *, ntile({parts}) OVER (ORDER BY ingest_ts) AS part
                                            FROM read_parquet('{src}')) WHERE part = {k + 1}
                              ORDER BY ingest_ts) TO '{name}' (FORMAT PARQUET)""")
        names.append(name)
    return aside, names


def _log(spark, files: list[str], schema) -> str:
    folder = tempfile.mkdtemp(prefix="events-live-")
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))
    return folder


def test_an_empty_log(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/member_events.parquet").schema
    folder = tempfile.mkdtemp(prefix="events-")
    spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/member_events.parquet")
    assert jobs.stream_behavior_counts(spark, folder).collect() == []
    assert jobs.stream_daily_buys(spark, folder).collect() == []
