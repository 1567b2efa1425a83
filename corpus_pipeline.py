"""Prepares a text corpus for training: filter, deduplicate, protect, mix, tokenise.

Each stage takes the rows that the one before it kept and passes on all their columns; the
last one returns token ids.  Stages are written and read back, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.llm import byte_bpe, mixing, near_dedup, quality_rules, surrogates
from cartwright.llm.common import written
from cartwright.sources.tables import read_table

SURROGATE_KEY = "cartwright-demo-key"


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no rule of the current policy."""
    return quality_rules.passing_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, at a similarity of 0.8 over 5-word shingles."""
    return near_dedup.without_near_duplicates(docs, percent=80, width=5, min_matches=13)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data."""
    return surrogates.with_surrogates(docs, SURROGATE_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose tokens meet the target shares of sources, languages and topics."""
    return mixing.sampled_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests that show that they decode to its text."""
    return byte_bpe.round_trip(docs, byte_bpe.read_ranks(), with_ids=True)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
