"""Date expressions: strict parsing of feed dates, calendar parts, UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of a feed date: M/D/YYYY (one- or two-digit month and day),
# YYYY-MM-DD, and M/D/YYYY followed by a midnight time of day.
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_US_DATE_MIDNIGHT = r"^\d{1,2}/\d{1,2}/\d{4} 00:00:00$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c: Column | str) -> Column:
    """Parse a feed date to ``DateType``; null when the text is not a real calendar day.

    The shape is checked with a pattern first so that lenient parsing never
    accepts three-digit months or one-digit ISO parts; ``try_to_date`` then
    rejects impossible days such as 2/30/2024.
    """
    c = _col(c)
    us = F.regexp_extract(c, r"^(\d{1,2}/\d{1,2}/\d{4})( 00:00:00)?$", 1)
    return (
        F.when(c.rlike(_US_DATE) | c.rlike(_US_DATE_MIDNIGHT), F.try_to_date(us, "M/d/yyyy"))
        .when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def is_bad_date(c: Column | str) -> Column:
    """True for a non-null text that is not an accepted date; null text passes."""
    c = _col(c)
    return c.isNotNull() & parse_feed_date(c).isNull()


def date_parts(d: Column | str) -> dict[str, Column]:
    """Calendar year, month, day of month and quarter of a date column."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _col(year) * F.lit(12) + _col(month) - F.lit(1)
