"""CSV files without a given schema: column types found from the values.

Each value is reduced to the set of types that it fits, as the bits of a number.
A column's types are the bits that all its values share, which one ``bit_and``
finds in any order and over any split of the files. So the types come from
whole files, never from a sample, and only one number per file and column
leaves a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starwright.functions.dates import parse_feed_date
from starwright.functions.text import clean_text
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, sized_broadcast
from starwright.sources.csv_feed import MALFORMED, NO_HEADER

# From the narrowest to the widest.
TYPES = ("boolean", "bigint", "double", "date", "string")
_LINE_COLUMNS = ("source_file", "line_no")


def _fits(value: Column) -> dict[str, Column]:
    return {
        "boolean": value.rlike("^(?i:true|false)$"),
        "bigint": value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
        "date": parse_feed_date(value).isNotNull(),
        "string": F.lit(True),
    }


def fitting_types(value: Column) -> Column:
    """The types that a text fits, one bit each; null for a missing value."""
    bits = [F.when(fits, 1 << TYPES.index(name)).otherwise(0) for name, fits in _fits(value).items()]
    return F.when(value.isNotNull(), reduce(Column.bitwiseOR, bits))


def narrowest_type(types: Column) -> Column:
    """The first type of a set; a column without values is text."""
    return F.coalesce(*[F.when(types.bitwiseAND(1 << i) != 0, name) for i, name in enumerate(TYPES)], F.lit("string"))


def split_lines(lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Each file's header (source_file, header), and all data lines as (source_file, line_no, fields, header, reason).

    Line 1 is the header, whatever names it has. Double quotes are deleted, empty
    lines left out. reason is null for well-formed lines; it marks lines with more
    fields than the header, and those of files whose line 1 is missing or empty.
    """
    text = lines.select(*_LINE_COLUMNS, F.translate("line", '"', "").alias("_text")).where("_text != ''")
    headers = text.where("line_no = 1").select("source_file", F.split("_text", ",", -1).alias("header"))
    data = text.where("line_no > 1").select(*_LINE_COLUMNS, F.split("_text", ",", -1).alias("fields"))
    joined = data.join(sized_broadcast(headers, broadcast_rows), "source_file", "left")
    reason = F.when(F.col("header").isNull(), NO_HEADER).when(F.size("fields") > F.size("header"), MALFORMED)
    return headers, joined.withColumn("reason", reason)


def column_types(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Per file and header name: column_type, value_count, types (the set behind column_type) and repeats.

    Fields under a name that the header repeats count together; repeats says how many there are.
    """
    field = F.posexplode("header").alias("_place", "column_name")
    names = headers.select("source_file", field).groupBy("source_file", "column_name").agg(F.count(F.lit(1)).alias("repeats"))
    cells = data.where("reason IS NULL").select("source_file", "fields", field)
    value = clean_text(F.get("fields", F.col("_place")))
    found = cells.select("source_file", "column_name", value.alias("_value")).groupBy("source_file", "column_name").agg(
        F.bit_and(fitting_types(F.col("_value"))).alias("types"), F.count("_value").alias("value_count")
    )
    return names.join(found, ["source_file", "column_name"], "left").select(
        "source_file", "column_name", narrowest_type(F.col("types")).alias("column_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"), "types", "repeats",
    )


def table_columns(types: DataFrame) -> list[Row]:
    """The columns of one table for all files, by name: column_name, column_type (fits every file) and repeats."""
    columns = types.groupBy("column_name").agg(narrowest_type(F.bit_and("types")).alias("column_type"), F.max("repeats").alias("repeats"))
    return columns.orderBy("column_name").collect()  # a table's schema


def _typed(value: Column, kind: str) -> Column:
    return parse_feed_date(value) if kind == "date" else value.try_cast(kind)


def _place(column: Row, repeat: int) -> Column:
    """Where a line's file has the given repeat of a column, from 0; null or -1 if nowhere."""
    if column.repeats == 1:
        return (F.array_position("header", column.column_name) - 1).cast("int")
    places = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: F.get("header", i) == F.lit(column.column_name))
    return F.get(places, F.lit(repeat))


def typed_table(data: DataFrame, columns: list[Row]) -> DataFrame:
    """All well-formed lines: source_file, line_no and the typed fields.

    A repeated header name gives a column for each repeat. Table columns differ by
    more than case, so repeats, names that clash and empty names get a number.
    """
    taken = set(_LINE_COLUMNS)
    out = []
    for column in columns:
        for repeat in range(column.repeats):
            base = column.column_name or "column"
            name, number = base, 1
            while name.lower() in taken:
                number += 1
                name = f"{base}_{number}"
            taken.add(name.lower())
            value = clean_text(F.get("fields", _place(column, repeat)))
            out.append(_typed(value, column.column_type).alias(name))
    return data.where("reason IS NULL").select(*_LINE_COLUMNS, *out)
