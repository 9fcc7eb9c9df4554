"""Text cleaning expressions: missing-value tokens, Unicode trimming, recoding.

Every function returns a ``Column`` built from native Spark expressions, so the
cleaning of a feed runs inside whole-stage code generation with no Python in
the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a spreadsheet-style CSV reader treats as a missing value (the
# pandas 2.x defaults). A field whose whole, untrimmed text is one of these
# becomes null.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# White space in the sense of Python's ``str.strip``: the Unicode White_Space
# characters plus the ASCII file, group, record and unit separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> Column:
    """Null when the whole text is a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column | str, tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> Column:
    """True when the value is null or its whole untrimmed text is a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``F.trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Missing-value tokens to null, then trim: the order a CSV load applies them."""
    return trim_unicode(null_if_missing(c))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by exact, case-sensitive match; other values pass through."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def case_label(condition: Column, if_true: str, otherwise: str) -> Column:
    """``CASE WHEN condition THEN a ELSE b END``: a null condition takes the ELSE branch."""
    return F.when(condition, F.lit(if_true)).otherwise(F.lit(otherwise))
