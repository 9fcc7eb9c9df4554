"""Numeric expressions: strict parsing, right-closed bands and exact rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Money: optional minus, at most 16 integer digits, optionally a point and one
# or two decimals; it always fits decimal(18,2).
_MONEY_PATTERN = r"^-?\d{1,16}(\.\d{1,2})?$"
_INTEGER_PATTERN = r"^-?\d+$"
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_money_text(c: Column | str) -> Column:
    return _col(c).rlike(_MONEY_PATTERN)


def parse_money(c: Column | str) -> Column:
    """Text to ``decimal(18,2)``; null when the text is not an accepted amount."""
    c = _col(c)
    return F.when(is_money_text(c), c.try_cast(MONEY))


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(_INTEGER_PATTERN)


def is_int32_text(c: Column | str) -> Column:
    """Optional minus and digits (leading zeros allowed) within the 32-bit signed range."""
    c = _col(c)
    # Strip leading zeros so a long zero-padded number still parses; more than
    # ten significant digits is out of range without parsing.
    digits = F.regexp_replace(F.regexp_replace(c, r"^-", ""), r"^0+(?=\d)", "")
    value = F.when(F.length(digits) <= 10, digits.try_cast("bigint"))
    value = F.when(c.startswith("-"), -value).otherwise(value)
    return is_integer_text(c) & value.between(INT32_MIN, INT32_MAX)


def parse_int32(c: Column | str) -> Column:
    """Text to ``int``; null when the text is not an integer within the 32-bit range."""
    c = _col(c)
    digits = F.regexp_replace(F.regexp_replace(c, r"^-", ""), r"^0+(?=\d)", "")
    value = F.when(F.length(digits) <= 10, digits.try_cast("bigint"))
    value = F.when(c.startswith("-"), -value).otherwise(value)
    return F.when(is_integer_text(c) & value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def bin_values(c: Column | str, edges: Sequence[float | int], labels: Sequence[str]) -> Column:
    """Label a number by right-closed bands ``(edges[i], edges[i+1]]``; null outside them."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def exact_mean_rounded(total: Column | str, n: Column | str, scale: int = 2) -> Column:
    """Mean ``total / n`` rounded half away from zero to an ``int``, computed exactly.

    ``total`` is an exact decimal sum with ``scale`` decimals and ``n`` a row
    count. Working on the unscaled integers, ``round(|t| / n)`` equals
    ``floor((2|t| + n) / 2n)``, which avoids the double rounding of a
    fixed-scale decimal average (0.4999999 -> 0.500000 -> 1).
    """
    total, n = _col(total), _col(n)
    unit = 10**scale
    units = (total * F.lit(unit)).cast("decimal(38,0)")
    numerator = (F.abs(units) * F.lit(2) + n * F.lit(unit)).cast("decimal(38,0)")
    denominator = (n * F.lit(2 * unit)).cast("decimal(38,0)")
    magnitude = floor_divide(numerator, denominator)
    return F.when(n > 0, F.when(units < 0, -magnitude).otherwise(magnitude).cast("int"))


def floor_divide(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of non-negative whole decimals as ``bigint``.

    Decimal division keeps a limited number of fractional digits and may round
    a quotient just below an integer up to it; one comparison corrects that.
    """
    q = F.floor(a / b)
    return F.when(q * b > a, q - F.lit(1)).otherwise(q).cast("bigint")
