"""Behaviour inputs of the recommender: the warehouse table and headerless text lines.

The warehouse table is read **by column position**: whatever the stored names,
its first five columns are the member, the goods and the click, cart and buy
counts.  Text lines carry the same five fields as ``member,goods,click,cart,buy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions.rating import BEHAVIOR_LAYOUT, weighted_rating


def conform_schema(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Give the first ``len(layout)`` columns of ``df`` the declared names and types.

    Columns are taken by position and later ones are dropped.  A value that
    does not fit its declared type fails the job instead of turning into null,
    whatever the session's ANSI setting.
    """
    if len(df.columns) < len(layout):
        raise ValueError(
            f"table has {len(df.columns)} columns, the layout needs {len(layout)}")
    cols, types = [], dict(df.dtypes)
    for i, (name, dtype) in enumerate(layout):
        source = F.col(f"`{df.columns[i]}`")
        if types[df.columns[i]] == dtype:  # no guard, so filters reach the scan
            cols.append(source.alias(name))
            continue
        cast = source.try_cast(dtype)
        message = F.lit(f"value of column {i + 1} ({name}) does not fit {dtype}")
        cols.append(F.when(source.isNotNull() & cast.isNull(), F.raise_error(message))
                    .otherwise(cast).alias(name))
    return df.select(*cols)


def load_behavior(df: DataFrame) -> DataFrame:
    """The behaviour table in its declared layout, values unchanged and copies kept."""
    return conform_schema(df, BEHAVIOR_LAYOUT)


# --- text lines ---------------------------------------------------------------

# A count field: optional surrounding spaces, an optional sign, then ASCII digits.
COUNT_FIELD_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A blank line holds nothing but spaces and tabs.
BLANK_LINE_PATTERN = r"^[ \t]*\z"

REASON_BLANK = "blank"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_COUNT = "bad_count"


def _count_value(field: Column) -> Column:
    """The integer value of a count field, or null when it is not a valid 32-bit count."""
    return F.when(field.rlike(COUNT_FIELD_PATTERN), field.try_cast("int"))


def split_behavior_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each raw line into its fields, counts and, when invalid, a reason.

    One trailing carriage return is dropped, then the line is split on every
    comma with no quoting rules.  Fields after the fifth are ignored.  The
    reason is the first rule that fails: ``blank``, ``too_few_fields`` or
    ``bad_count``; valid lines have a null reason.
    """
    line = F.col(line_col)
    body = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    # Spark works out a filter on the reason anew wherever it names a field, so it names few.
    parsed = (lines.select(line.alias("line"), F.split(body, ",", -1).alias("_fields"))
              .withColumn("_counts", F.transform(F.slice("_fields", 3, 3), _count_value)))
    reason = (
        F.when((F.size("_fields") == 1) & F.get("_fields", F.lit(0)).rlike(BLANK_LINE_PATTERN), F.lit(REASON_BLANK))
        .when(F.size("_fields") < 5, F.lit(REASON_TOO_FEW))
        .when(F.coalesce(F.exists("_counts", F.isnull), F.lit(True)), F.lit(REASON_BAD_COUNT))
    )
    return parsed.select(
        "line",
        F.get("_fields", F.lit(0)).alias("member_id"),
        F.get("_fields", F.lit(1)).alias("internal_id"),
        F.get("_counts", F.lit(0)).alias("click_cnt"),
        F.get("_counts", F.lit(1)).alias("cart_cnt"),
        F.get("_counts", F.lit(2)).alias("buy_cnt"),
        reason.alias("reason"),
    )


def parse_behavior_lines(lines: DataFrame, weights: dict[str, int] | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Valid behaviour lines as rating rows ``(member_id, internal_id, rating)``.

    Ids are kept exactly as written: quotes, spaces and empty values stay.
    Invalid lines give no row; when ``quarantine_path`` is given they are
    written there with their reason instead of failing the job.
    """
    split = split_behavior_lines(lines)
    if quarantine_path is not None:
        (split.where(F.col("reason").isNotNull()).select("line", "reason")
         .write.mode("errorifexists").parquet(quarantine_path))
    return split.where(F.col("reason").isNull()).select(
        "member_id", "internal_id", weighted_rating(weights).alias("rating"))


def invalid_line_report(lines: DataFrame) -> DataFrame:
    """Every distinct invalid line with its reason and how many rows hold it.

    Grouping by the exact line aggregates partially on each input partition
    first, so a line repeated millions of times costs one row per partition in
    the shuffle.
    """
    split = split_behavior_lines(lines)
    return (split.where(F.col("reason").isNotNull())
            .groupBy("line")
            .agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("copies")))
