"""Text column functions with the semantics of JVM string handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (space, tab, line breaks and other controls),
# the set the JVM's String.trim removes from both ends.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_DECIMAL_INT = r"^[+-]?[0-9]+\z"

BRACKET_OPEN = "【"
BRACKET_CLOSE = "】"


def jvm_trim(col: Column) -> Column:
    """Strip characters at or below U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col, _EDGE_CONTROLS, "")


def split_keep_inner(col: Column, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty fields, as the JVM's String.split does.

    Inner empty fields stay; an empty string or one made only of separators
    gives an empty array.
    """
    quoted = "\\" + sep if sep in ".|+*?()[]{}^$\\" else sep
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, quoted))


def is_decimal_int(col: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits that fits a bigint."""
    return col.rlike(_DECIMAL_INT) & col.try_cast("bigint").isNotNull()


def to_decimal_int(col: Column) -> Column:
    """The text as a bigint when :func:`is_decimal_int`, else null."""
    return F.when(col.rlike(_DECIMAL_INT), col.try_cast("bigint"))


def bracketed(col: Column) -> Column:
    """Wrap text in corner brackets; null stays null."""
    return F.concat(F.lit(BRACKET_OPEN), col, F.lit(BRACKET_CLOSE))


def null_as_text(col: Column) -> Column:
    """Render a value as text where null prints as the four letters ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def shortest_double_text(col: Column) -> Column:
    """Decimal text of a double as Spark renders it (``12.0``, ``0.1``, ``-3.75``).

    It reads back to the same double, and for amounts with a few decimals it
    is the shortest such text.
    """
    return col.cast("string")
