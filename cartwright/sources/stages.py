"""Persisted stages that a resumed job reuses instead of recomputing.

A stage is written into a new, uniquely named attempt folder under its path;
only then is a one-row commit marker written, naming that folder.  A later
run (or a resumed one) finds the marker and reads the committed attempt.  A run
that stops before its marker leaves an unused attempt folder behind and the
next run writes a fresh one: nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

MARKER = "_committed"


def committed(spark: SparkSession, path: str) -> dict | None:
    """The commit marker of a stage as a dict, or None when the stage is not committed."""
    try:
        row = spark.read.parquet(f"{path}/{MARKER}").first()
    except AnalysisException:
        return None
    return None if row is None else row.asDict()


def new_attempt(path: str) -> str:
    """A fresh folder name for one attempt at writing a stage."""
    return f"{path}/attempt-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, path: str, attempt: str, **extra: int) -> None:
    """Record ``attempt`` as the stage's content, with optional integer metadata."""
    fields = {"attempt": attempt, **extra}
    schema = ", ".join(f"{k} {'string' if k == 'attempt' else 'long'}" for k in fields)
    spark.createDataFrame([tuple(fields.values())], schema).write.mode("errorifexists").parquet(
        f"{path}/{MARKER}")


def reuse_or_write(df: DataFrame, path: str) -> DataFrame:
    """The committed content of the stage at ``path``, writing ``df`` there first if none is."""
    spark = df.sparkSession
    marker = committed(spark, path)
    if marker is None:
        attempt = new_attempt(path)
        df.write.mode("errorifexists").parquet(attempt)
        commit(spark, path, attempt)
        marker = {"attempt": attempt}
    return spark.read.parquet(marker["attempt"])


def reuse_or_build(spark: SparkSession, path: str, build: Callable[[str], dict]) -> dict:
    """Run ``build(attempt_folder)`` unless the stage is committed; returns the marker."""
    marker = committed(spark, path)
    if marker is None:
        attempt = new_attempt(path)
        extra = build(attempt)
        commit(spark, path, attempt, **extra)
        marker = {"attempt": attempt, **extra}
    return marker
