"""Sampling documents so that their tokens meet target shares of source, language and topic.

Documents fall into cells by the values of several columns.  Iterative proportional fitting
scales the cells' token weights to one column's targets after another until all are met.  A
weight never exceeds the cell's own tokens, so a document's probability, the cell's weight
over its tokens, is at most 1.  Each document is then drawn by a hash of its id.

Only cells are iterated over, never documents, and everything stays in Spark SQL.

Defined results: a null value is a cell value of its own.  A null or empty text has no tokens
and shares its cell's probability; cells without tokens keep all.  Rows that repeat an id are
drawn together.  Targets that no weights can meet are approached as far as the tokens allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.common import BROADCAST_ROWS, small_or_shuffled, written
from cartwright.sources.tables import read_table

COLUMNS = ("source", "lang", "topic")
#: The share of all tokens to keep, and the power that evens out the corpus's own shares as targets.
KEEP, TEMPER = 0.5, 0.7
SWEEPS_PER_STEP, STEPS, TOLERANCE = 3, 6, 0.002


def token_count(text: Column) -> Column:
    """Words between white space, as a stand-in for tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse kind of text: table, notice, question, dialogue or prose."""
    return (F.when(text.contains(" | "), "table").when(text.contains("Licen"), "notice")
            .when(text.contains("?"), "question").when(text.rlike("(?m)^[\"-]"), "dialogue").otherwise("prose"))


def tempered_targets(cells: DataFrame, column: str, power: float) -> Column:
    """A value's share of the tokens, raised to ``power`` and scaled to sum to 1 over all values."""
    own = F.sum("tokens").over(Window.partitionBy(column))
    return F.when(own > 0, F.pow(own / F.col("all_tokens"), F.lit(power))).otherwise(0.0)


def calibrated_cells(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                     columns: tuple[str, ...] = COLUMNS, keep: float = KEEP, power: float = TEMPER) -> DataFrame:
    """Cells (columns, tokens) with the probability that makes their tokens meet the targets.

    ``targets`` gives the share of each value of a column.  A column without targets has its
    own shares, raised to ``power``, so that large values give way to small ones.
    """
    total, n_cells = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count("*")).first()

    def gathered(df: DataFrame) -> DataFrame:
        """Up to ``BROADCAST_ROWS`` cells in one partition, so that the sweeps need no shuffle."""
        return df.coalesce(1) if n_cells <= BROADCAST_ROWS else df

    cells = gathered(cells)
    cells = cells.withColumn("all_tokens", F.lit(total).cast("double")).withColumn("weight", F.col("tokens") * keep)
    for column in columns:
        if targets and column in targets:
            shares = F.create_map(*(F.lit(x) for pair in targets[column].items() for x in pair))
            wanted = F.coalesce(shares[F.coalesce(F.col(column), F.lit(""))], F.lit(0.0))
        else:
            wanted = tempered_targets(cells, column, power)
        cells = cells.withColumn(f"target_{column}", wanted)
        own = F.sum("tokens").over(Window.partitionBy(column))
        cells = cells.withColumn(f"part_{column}", F.when(own > 0, F.col("tokens") / own).otherwise(0.0))
    cells = gathered(written(cells, "mix-cells"))
    sums = cells.agg(*(F.sum(F.col(f"target_{c}") * F.col(f"part_{c}")).alias(c) for c in columns)).first()
    goal = {c: F.col(f"target_{c}") * (keep * total / (sums[c] or 1.0)) for c in columns}
    for _ in range(STEPS):
        for column in columns * SWEEPS_PER_STEP:
            now = F.sum("weight").over(Window.partitionBy(column))
            scaled = F.when(now > 0, F.col("weight") * goal[column] / now).otherwise(0.0)
            cells = cells.withColumn("weight", F.least(F.col("tokens").cast("double"), scaled))
        cells = gathered(written(cells, "mix-sweep"))
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(c)) - goal[c]) / (keep * total or 1) for c in columns]
        if (cells.select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0] or 0) <= TOLERANCE:
            break
    chance = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    return cells.select(*columns, "tokens", chance.alias("probability"))


def drawn(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP,
          seed: int = 11) -> DataFrame:
    """``docs`` in the struct ``carried``, with topic, n_tokens, probability and whether it is sampled."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("carried"),
                       F.col("source"), F.col("lang"), topic_of(F.coalesce("text", F.lit(""))).alias("topic"),
                       token_count(F.col("text")).alias("n_tokens"))
    cells = written(rows.groupBy(*COLUMNS).agg(F.sum("n_tokens").alias("tokens")), "mix-counts")
    chances = small_or_shuffled(written(calibrated_cells(cells, targets, keep=keep), "mix-chances"))
    same = [rows[c].eqNullSafe(chances[c]) for c in COLUMNS]
    place = F.pmod(F.xxhash64(F.col("carried.doc_id"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(chances, same[0] & same[1] & same[2])
            .select("carried", rows["source"], rows["lang"], rows["topic"], "n_tokens", "probability",
                    (place < F.col("probability")).alias("sampled")))


def sampled_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the calibrated sample holds."""
    return drawn(docs).where("sampled").select("carried.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling probability of each document, and whether it is in the sample."""
    docs = read_table(spark, data_dir, "documents")
    return drawn(docs.select("doc_id", "text", "source", "lang")).select(
        "carried.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
