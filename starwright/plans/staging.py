"""From delivered feed lines to the staging table: dedup, validation, cleaning.

All steps are column expressions plus one keyed de-duplication, which shuffles
the keys of all lines but whole lines only if they have copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_parts, is_bad_date, parse_feed_date
from starwright.functions.numbers import MONEY, bin_values, is_int32_text, is_money_text, parse_int32
from starwright.functions.text import clean_text, recode
from starwright.operators.keys import materialize
from starwright.operators.lookup import row_count_at_most
from starwright.sources.csv_feed import MALFORMED, NO_HEADER, bind_fields
from starwright.plans.schema import (
    ACTIVITY_TYPE,
    FEED_FIELDS,
    GENDER_CODES,
    GENDER_LENGTH,
    INCOME_BAND_EDGES,
    INCOME_BAND_LABELS,
    LONG_TEXT_FIELDS,
    LONG_TEXT_LENGTH,
    SHORT_TEXT_FIELDS,
    SHORT_TEXT_LENGTH,
    STAGING_COLUMNS,
)

LINE_KEY = ["source_file", "line_no"]

# Up to so many hashes of copied lines, 8 bytes each, are sent to every executor.
COPIED_LINES = 2_000_000

# Validation reasons, in the order the tests run; a line gets the first that fails.
REASONS = ["bad_date", "bad_document_number", "bad_number", "bad_gender", "too_long"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); rows sharing that key are verbatim copies.

    Keyed de-duplication combines copies on the map side, so a line repeated
    many times costs one row per task in the shuffle. (A whole-row
    ``distinct`` hashes every wide text column and measured slower.)
    """
    return feed.dropDuplicates(LINE_KEY)


def without_copies(feed: DataFrame, broadcast_rows: int = COPIED_LINES) -> DataFrame:
    """The rows of ``distinct_lines``, for results that are stored before they are filtered.

    Few lines have copies, so a first pass over the keys alone finds those that
    may, by a hash of the key. Only these lines are shuffled; all others stay
    where they were read. With more than ``broadcast_rows`` such hashes all lines are shuffled.
    Filters on cleaned fields would be planned for both groups of lines, which takes much memory.
    """
    hashed = feed.withColumn("_key_hash", F.xxhash64(*LINE_KEY))
    copied = materialize(hashed.groupBy("_key_hash").count().where("count > 1").select("_key_hash"))
    if not row_count_at_most(copied, broadcast_rows):
        return distinct_lines(feed)
    copied = F.broadcast(copied)
    single = hashed.join(copied, "_key_hash", "left_anti")
    copies = hashed.join(copied, "_key_hash", "left_semi").dropDuplicates(LINE_KEY)
    return single.unionByName(copies).select(*feed.columns)


def normalized_fields(feed: DataFrame) -> DataFrame:
    """Missing-value tokens to null, trim every field, upper-case names, recode gender."""
    cols = []
    for name in FEED_FIELDS:
        c = clean_text(F.col(name))
        if name == "customer_name":
            c = F.upper(c)
        elif name == "gender":
            c = recode(c, GENDER_CODES)
        cols.append(c.alias(name))
    others = [c for c in feed.columns if c not in FEED_FIELDS]
    return feed.select(*others, *cols)


def _too_long() -> Column:
    conds = [F.length(F.col(c)) > SHORT_TEXT_LENGTH for c in SHORT_TEXT_FIELDS]
    conds += [F.length(F.col(c)) > LONG_TEXT_LENGTH for c in LONG_TEXT_FIELDS]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def violation_tests() -> dict[str, Column]:
    """Each validation test as a boolean column over normalised fields; null fields pass."""
    def failed(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    doc = F.col("document_number")
    return {
        "bad_date": failed(is_bad_date("date")),
        "bad_document_number": failed(doc.isNotNull() & ~is_int32_text(doc)),
        "bad_number": failed(
            (F.col("annual_income").isNotNull() & ~is_money_text("annual_income"))
            | (F.col("price_usd").isNotNull() & ~is_money_text("price_usd"))
        ),
        "bad_gender": failed(F.length("gender") > GENDER_LENGTH),
        "too_long": _too_long(),
    }


def reason_column() -> Column:
    """The first failing test's name, or null for an accepted line."""
    tests = violation_tests()
    out = None
    for reason in REASONS:
        out = F.when(tests[reason], F.lit(reason)) if out is None else out.when(tests[reason], F.lit(reason))
    return out


def validated(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Distinct lines with normalised fields and a ``reason`` column (null = accepted).

    With ``keep_raw`` failing lines also have their untouched fields, as ``_raw_<field>``.
    Every line is cleaned once and stored, as its fields are read several times.
    """
    return without_copies(materialize(check_lines(feed, keep_raw)))


def check_lines(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every line with normalised fields and a ``reason`` column (null = accepted)."""
    if not keep_raw:
        return normalized_fields(lines).withColumn("reason", reason_column())
    raw = {f"_raw_{c}": F.col(c) for c in FEED_FIELDS}
    checked = normalized_fields(lines.withColumns(raw)).withColumn("reason", reason_column())
    # Only the quarantine needs them, and accepted lines are far more.
    return checked.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in raw})


def quarantine(feed: DataFrame) -> DataFrame:
    """Failing lines with their reason: source_file, line_no, reason."""
    return validated(feed).where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def quarantine_with_fields(feed: DataFrame) -> DataFrame:
    """Failing lines with their raw fields and reason, for the quarantine table."""
    return quarantine_from_checked(validated(feed, keep_raw=True), feed.columns)


def typed_staging(normalized: DataFrame) -> DataFrame:
    """Cast accepted, normalised fields to staging types and derive dates, bands and tag."""
    income = F.col("annual_income").try_cast(MONEY)
    parts = date_parts(F.col("date"))
    staged = normalized.select(
        *LINE_KEY,
        *[c for c in normalized.columns if c == "received_at"],
        parse_feed_date(F.col("date")).alias("date"),
        F.col("customer_name"),
        parse_int32("document_number").alias("document_number"),
        F.col("gender"),
        income.alias("annual_income"),
        *[F.col(c) for c in ("car_ident", "company", "model", "engine", "transmission", "color", "body_style", "dealer_name", "dealer_region")],
        F.col("price_usd").try_cast(MONEY).alias("price"),
    )
    return staged.select(
        *LINE_KEY,
        *[c for c in staged.columns if c == "received_at"],
        "date",
        *[v.alias(k) for k, v in parts.items()],
        "customer_name",
        "document_number",
        "gender",
        "annual_income",
        bin_values("annual_income", INCOME_BAND_EDGES, INCOME_BAND_LABELS).alias("income_category"),
        "car_ident", "company", "model", "engine", "transmission", "color", "body_style",
        "dealer_name", "dealer_region", "price",
        F.lit(ACTIVITY_TYPE).alias("activity_type"),
    )


def clean_sales(feed: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """The staging table: one cleaned row per distinct accepted feed line."""
    return staging_from_checked(validated(feed), keep_received_at)


def staging_from_checked(checked: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Staging rows from validated lines (as returned by ``validated``)."""
    staged = typed_staging(checked.where(F.col("reason").isNull()).drop("reason"))
    if keep_received_at:
        return staged
    return staged.select(*STAGING_COLUMNS)


def quarantine_from_checked(checked: DataFrame, feed_columns: list[str]) -> DataFrame:
    """Failing lines with raw fields and reason, from ``validated(feed, keep_raw=True)``."""
    bad = checked.where(F.col("reason").isNotNull())
    others = [c for c in feed_columns if c not in FEED_FIELDS]
    return bad.select(*others, *[F.col(f"_raw_{c}").alias(c) for c in FEED_FIELDS], "reason")


def checked_csv_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines of raw CSV files with normalised fields and ``reason`` (null = accepted), stored.

    Lines that do not fit their file's header are set aside first; the others pass
    the same validation as parsed feed lines.
    """
    fields = bind_fields(lines, headers=headers)
    reason = (
        F.when(F.col(MALFORMED).isNull(), F.lit(NO_HEADER)).when(F.col(MALFORMED), F.lit(MALFORMED)).otherwise(reason_column())
    )
    return materialize(normalized_fields(fields).withColumn("reason", reason).drop(MALFORMED))


def csv_feed_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw CSV lines to staging rows, plus every set-aside line with its reason.

    Each line's verdict is computed once, in one stored pass, and both outputs
    are read from it.
    """
    checked = checked_csv_lines(lines)
    return staging_from_checked(checked), checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")
