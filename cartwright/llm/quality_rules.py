"""Document quality rules kept as a ledger of failure bits.

``measure`` reads every text once.  ``ledger`` evaluates every rule once and stores one
bit per failed rule beside the measurements.  A policy is a set of rule names, so applying
another policy version, or asking what a policy would keep without one of its rules, only
reads the ledger: both are bit operations, and no text is read again.

Defined results: a null text has no words, so it fails ``few_words``.  Repeated rows are
judged alike.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import split_words, text_array, written
from cartwright.sources.tables import read_table

log = logging.getLogger(__name__)

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_upper_words", "n_marked_words")
SYMBOLS = b"#*$%&|<>"
BLANK = " \t\n\v\f\r"

#: Each rule's failure as SQL over the measurements.  A rule's place is its bit: only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "exclamations": "4 * n_marked_words > n_words",
    "word_length": "word_chars > 0 and word_chars < 2 * n_words",
}

#: Rules that each policy version applies.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "shouting", "exclamations", "word_length"),
}
BASE_POLICY, CURRENT_POLICY = 1, 2


def in_repeated_windows(codes: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    n = len(codes) - width + 1
    if n < 2:
        return 0
    ids = codes[:n].astype(np.int64)
    for i in range(1, width):  # renumbered at each step, so equal ids mean equal windows
        ids = np.unique(ids, return_inverse=True)[1] * (int(codes.max()) + 1) + codes[i: n + i]
    _, which, times = np.unique(ids, return_inverse=True, return_counts=True)
    often = np.flatnonzero(times[which] > 1)
    if len(often) == 0:
        return 0
    marked = np.zeros(len(codes), bool)
    for i in range(width):
        marked[often + i] = True
    return int(marked.sum())


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [x for x in text.split("\n") if x.strip(BLANK)]
    return len(lines), len(lines) - len(set(lines))


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (carried, text) to rows of carried and ``MEASUREMENTS``."""
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            texts = text_array(batch, "text")
            codes, offsets, words = split_words(texts, lower=False)
            sums = [np.diff(offsets)]
            capitals = pc.and_(pc.utf8_is_upper(words), pc.greater(pc.utf8_length(words), 1))
            for value in (pc.utf8_length(words), capitals, pc.ends_with(words, "!!")):
                running = np.cumsum(value.to_numpy(zero_copy_only=False).astype(np.int64)[codes])
                sums.append(np.diff(np.concatenate([[0], running])[offsets]))
            strings = texts.to_pylist()
            raw = [t.encode() for t in strings]
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in raw]
            lines = np.array([repeated_lines(t) for t in strings], np.int64).reshape(-1, 2)
            windows = [in_repeated_windows(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = (sums[0], sums[1], symbols, lines[:, 0], lines[:, 1], windows, sums[2], sums[3])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["carried", *MEASUREMENTS])


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """One row per document: the named columns in the struct ``carried``, and the measurements."""
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in carried)).alias("carried"), "text")
    schema = f"carried {rows.schema['carried'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASUREMENTS)
    return rows.mapInArrow(measure_batches, schema)


def ledger(docs: DataFrame, *carried: str) -> DataFrame:
    """The named columns in the struct ``carried``, measurements and ``failed_rules``, with bit i set if the i-th rule fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, *carried).withColumn("failed_rules", total.cast("long"))


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = {name: i for i, name in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def passes(policy: int) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(kept_ledger: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only it rejects.

    Documents are first counted per combination of bits, so the rest reads at most
    two to the number of rules rows.
    """
    bits = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])))
    combined = kept_ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit"))
                                for name in POLICIES[policy])))
    return (combined.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule")))


def passing_documents(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs``, with all their columns, that fail none of the policy's rules.

    The ledger is written once.  What each rule rejects is counted on it and logged.
    """
    rows = written(ledger(docs, *docs.columns), "quality-ledger")
    for r in ablations(rows, policy).orderBy("rule").collect():
        log.info("rule %s: %d documents fail it, %d fail only it", r.rule, r.n_failed, r.n_only_this_rule)
    return rows.where(passes(policy)).select("carried.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base policy and the current one."""
    rows = ledger(read_table(spark, data_dir, "documents"), "doc_id").select("carried.doc_id", "*").drop("carried")
    return (rows.withColumn("base_failed", ~passes(BASE_POLICY))
            .withColumn("kept", passes(BASE_POLICY) & passes(CURRENT_POLICY)))
