"""Filter predicates with explicit empty-list and NULL semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_in(c: Column | str, values: Sequence[Any]) -> Column:
    """Membership. An empty list keeps every row, NULLs included; otherwise NULL drops."""
    if not values:
        return F.lit(True)
    return _col(c).isin(list(values))


def filter_not_in(c: Column | str, values: Sequence[Any]) -> Column:
    """Exclusion. An empty list keeps every row. Otherwise NULL values drop, and a NULL in the
    list drops every row (SQL ``NOT IN`` semantics)."""
    if not values:
        return F.lit(True)
    if any(v is None for v in values):
        return F.lit(False)
    return ~_col(c).isin(list(values))


def filter_contains_any(c: Column | str, needles: Sequence[str]) -> Column:
    """Case-sensitive substring match of any needle. An empty list keeps every row."""
    if not needles:
        return F.lit(True)
    col = _col(c)
    return reduce(lambda a, b: a | b, [col.contains(n) for n in needles])


def change_flag(a: Column | str, b: Column | str, fallback: bool = False) -> Column:
    """TRUE when ``a`` is present and ``b`` is missing or different; otherwise ``fallback``.

    Asymmetric by design: it flags a value that a cleaning step changed or removed.
    """
    first, second = _col(a), _col(b)
    return F.when(first.isNotNull() & ~first.eqNullSafe(second), F.lit(True)).otherwise(
        F.lit(fallback)
    )


_COMPARISONS = {
    "eq": lambda c, v: c == v,
    "noteq": lambda c, v: c != v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
}
FILTER_OPERATORS = ("isin", "notin", *_COMPARISONS, "isnull", "isnotnull")


def filter_spec(spec: Mapping[str, Any]) -> Column:
    """One predicate from a declared filter specification; all terms must hold.

    ``spec`` maps an operator to ``{column: value}``. Operators: ``isin`` and ``notin`` (as
    ``filter_in`` / ``filter_not_in``), ``eq``, ``noteq``, ``lt``, ``lte``, ``gt``, ``gte``
    (a comparison with NULL is NULL, which a filter drops), and ``isnull`` / ``isnotnull`` (value ignored, or a list
    of columns). A ``{"filters": {...}}`` wrapper is accepted. Unknown operators raise.
    """
    if set(spec) == {"filters"}:
        spec = spec["filters"]
    terms: list[Column] = []
    for op, body in spec.items():
        if op not in FILTER_OPERATORS:
            raise ValueError(f"unknown filter operator {op!r}; expected one of {FILTER_OPERATORS}")
        if op in ("isnull", "isnotnull") and isinstance(body, (list, tuple)):
            body = {c: None for c in body}
        if not isinstance(body, Mapping):
            raise ValueError(f"filter {op!r} needs a mapping of column to value")
        for column, value in body.items():
            col = F.col(column)
            if op == "isin":
                terms.append(filter_in(col, value))
            elif op == "notin":
                terms.append(filter_not_in(col, value))
            elif op == "isnull":
                terms.append(col.isNull())
            elif op == "isnotnull":
                terms.append(col.isNotNull())
            else:
                terms.append(_COMPARISONS[op](col, F.lit(value)))
    if not terms:
        return F.lit(True)
    return reduce(lambda a, b: a & b, terms)
