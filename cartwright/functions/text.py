"""Text expressions: word splitting, blank detection, and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: exactly one of space, tab, newline, vertical tab, form feed or
# carriage return (Java's ``\s``).  Each single separator ends a token.
SEPARATOR = r"[ \t\n\x0B\f\r]"

# A value is blank when it is empty or holds only characters U+0000 to U+0020.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

# Number of hash buckets of the term-frequency vectors.
NUM_BUCKETS = 262_144


def tokenize(segment: Column) -> Column:
    """Lower-case a pre-segmented text and split it at every single separator.

    Consecutive and leading separators give empty tokens; trailing empty tokens
    are dropped.  An empty text gives one empty token and a text of separators
    only gives none.  Null stays null.
    """
    lowered = F.lower(segment)
    stripped = F.regexp_replace(lowered, SEPARATOR + r"+\z", "")
    return (
        F.when(segment.isNull(), F.lit(None).cast("array<string>"))
        .when(segment == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )


def is_blank(value: Column) -> Column:
    """True for null and for text made only of characters U+0000..U+0020."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def replace_all(value: Column, pattern: str, replacement: str) -> Column:
    """Replace every match of ``pattern``; a blank pattern (even a single space) replaces nothing."""
    if pattern.strip() == "":
        return value
    return F.regexp_replace(value, pattern, replacement)


# Every maximal run of ASCII digits, and its bracketed replacement.
NUMBER_PATTERN = "([0-9]+)"
NUMBER_REPLACEMENT = "<$1>"


def bracket_numbers(value: Column) -> Column:
    """Wrap every maximal run of ASCII digits in angle brackets: 'x500mg' -> 'x<500>mg'."""
    return replace_all(value, NUMBER_PATTERN, NUMBER_REPLACEMENT)


def truncate_code_points(value: Column, length: int) -> Column:
    """The first ``length`` code points of a text (``substring`` counts code points)."""
    if length < 0:
        raise ValueError("length must not be negative")
    return F.substring(value, 1, length)


def trimmed_lower(value: Column) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))

