"""Strict text-to-integer conversion that never raises."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters dropped from both ends before parsing: space, tab, LF, CR, FF and VT.
EDGE_WHITESPACE_CHARS = " \t\n\r\f\x0b"
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def to_int32(c: Column | str) -> Column:
    """Parse text as a 32-bit integer, or NULL.

    Leading and trailing whitespace is dropped; what is left must be an optional sign and
    ASCII digits within the INT range. ``'12.0'``, ``'n/a'``, ``''`` and ``'3000000000'``
    give NULL; ``'01'`` gives 1. Works the same with or without ANSI mode.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c, F.lit(EDGE_WHITESPACE_CHARS))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def cast_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each listed text column by its ``to_int32`` value, in one projection."""
    return df.withColumns({c: to_int32(c) for c in cols})
