"""Column expressions. Every function returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation."""

from tessera.functions.casts import cast_columns, to_int32
from tessera.functions.filters import (
    change_flag,
    filter_contains_any,
    filter_in,
    filter_not_in,
    filter_spec,
)
from tessera.functions.text import normalize_text, redact_text, strip_whitespace

__all__ = [
    "cast_columns",
    "change_flag",
    "filter_contains_any",
    "filter_in",
    "filter_not_in",
    "filter_spec",
    "normalize_text",
    "redact_text",
    "strip_whitespace",
    "to_int32",
]
