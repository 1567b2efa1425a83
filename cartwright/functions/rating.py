"""The weighted behaviour rating and the behaviour-table layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the click, cart and buy counts in a member's rating of a goods.
DEFAULT_WEIGHTS = {"click_cnt": 1, "cart_cnt": 2, "buy_cnt": 3}

# Declared layout of the behaviour table, read by column position.
BEHAVIOR_LAYOUT = [
    ("member_id", "string"),
    ("internal_id", "string"),
    ("click_cnt", "int"),
    ("cart_cnt", "int"),
    ("buy_cnt", "int"),
]

COUNT_COLUMNS = ["click_cnt", "cart_cnt", "buy_cnt"]

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def weighted_sum(weights: dict[str, int] | None = None) -> Column:
    """Exact weighted sum of the count columns as ``bigint``.

    Counts are widened to 64 bits before multiplying, so a corrupt counter of
    two billion cannot overflow the way a 32-bit sum would.
    """
    weights = weights or DEFAULT_WEIGHTS
    total = None
    for name, weight in weights.items():
        term = F.col(name).cast("long") * F.lit(int(weight))
        total = term if total is None else total + term
    return total


def weighted_rating(weights: dict[str, int] | None = None) -> Column:
    """The rating ``w1*click + w2*cart + w3*buy`` as ``double``."""
    return weighted_sum(weights).cast("double")


def counts_present(columns: list[str] | None = None) -> Column:
    """True when every count column is non-null."""
    cond = None
    for name in columns or COUNT_COLUMNS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond
