"""Labelled texts for training a classifier, and measures of how well it does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import held_out

#: A classifier is fitted on at most about so many labelled texts, chosen by a hash of their ids.
MAX_LABELLED = 20_000
FOLDS = 5


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, label, text) of the labelled documents outside the held-out fold, about ``limit`` at most.

    A document that is labelled more than once has the label of most of its rows, and 1 in a tie.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), FOLDS))
             .groupBy(F.col("doc_id").cast("long")).agg((F.avg(label) >= 0.5).cast("int").alias("label")))
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
