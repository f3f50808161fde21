"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The six ASCII whitespace characters: space, tab, LF, CR, FF and VT. A no-break space is
# deliberately not in the set.
WHITESPACE = r"[ \t\n\r\f\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Collapse each whitespace run to one space, trim, and upper-case.

    Blank text becomes ``''`` and NULL stays NULL. Idempotent, and insensitive to the case of
    the input.
    """
    return F.upper(F.trim(F.regexp_replace(_col(c), WHITESPACE + "+", " ")))


def strip_whitespace(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Remove every whitespace character, inner ones too, from text columns.

    ``cols`` of ``None`` or empty means every string column; non-string columns are never
    touched. A value left empty becomes NULL.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    wanted = list(cols) if cols else [f.name for f in df.schema.fields]
    targets = [c for c in wanted if c in string_cols]
    return df.withColumns(
        {c: F.nullif(F.regexp_replace(F.col(c), WHITESPACE, ""), F.lit("")) for c in targets}
    )


REDACTED = "[REDACTED]"
MAX_MESSAGE_CHARS = 10_000
TRUNCATION_SUFFIX = "... (truncated)"

# Patterns replaced by [REDACTED], applied in this order: key=value secrets (case-sensitive;
# the value runs to the next ASCII whitespace), e-mail addresses, and 16-digit card numbers
# in four groups of four with an optional '-' or space between groups. Word boundaries are
# ASCII ones (letters, digits, underscore), spelled out so accented letters never count as
# word characters.
_NOT_SPACE = r"[^ \t\n\x0B\f\r]*"
_WORD = "[A-Za-z0-9_]"
_BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
SECRET_PATTERNS = (
    "password=" + _NOT_SPACE,
    "secret=" + _NOT_SPACE,
    "token=" + _NOT_SPACE,
    "api[_-]?key=" + _NOT_SPACE,
)
EMAIL_PATTERN = rf"{_BOUNDARY}[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{{2,}}{_BOUNDARY}"
CARD_PATTERN = rf"{_BOUNDARY}[0-9]{{4}}[- ]?[0-9]{{4}}[- ]?[0-9]{{4}}[- ]?[0-9]{{4}}{_BOUNDARY}"


def redact_text(c: Column | str, max_chars: int = MAX_MESSAGE_CHARS) -> Column:
    """Redact secrets, e-mail addresses and card numbers; flatten CR, LF and tab; then cut.

    Redaction runs before truncation, so a secret cut in half cannot escape its pattern.
    Texts longer than ``max_chars`` keep their head plus the truncation suffix, ``max_chars``
    characters in all.
    """
    out = _col(c)
    for pattern in (*SECRET_PATTERNS, EMAIL_PATTERN, CARD_PATTERN):
        out = F.regexp_replace(out, pattern, REDACTED)
    out = F.translate(out, "\r\n\t", "   ")
    keep = max_chars - len(TRUNCATION_SUFFIX)
    return F.when(
        F.char_length(out) > max_chars,
        F.concat(F.substring(out, 1, keep), F.lit(TRUNCATION_SUFFIX)),
    ).otherwise(out)
