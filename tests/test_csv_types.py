"""Column types found from CSV values: each type's borders, repeated names, and independence of order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.sources import csv_types


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["true", "FALSE"], "boolean"),
        (["1", "+007", "-9223372036854775808"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1.", ".5", "-2e10", "3"], "double"),
        (["1.2.3"], "string"),
        (["."], "string"),
        (["2/29/2024", "2024-01-31", "1/2/2024 00:00:00"], "date"),
        (["2/30/2024"], "string"),
        (["true", "1"], "string"),
        (["5", "NA", ""], "bigint"),
        (["5", " NA"], "string"),
        (["5", "  "], "string"),
        (["NA", ""], "string"),
    ],
)
def test_type_is_the_first_that_all_values_fit(spark, values, expected):
    # Made-up one-column files.
    lines = [("a.csv", 1, "x,y"), *[("a.csv", i, f"{v},1") for i, v in enumerate(values, 2)]]
    types = csv_types.column_types(*csv_types.split_lines(spark.createDataFrame(lines, "source_file string, line_no int, line string")))
    assert types.where("column_name = 'x'").first().column_type == expected


# Made-up files: other column orders, a repeated name, names that clash, and files without a usable header.
FILES = {
    "a.csv": ['"id,when,id,line_no"', "1,1/2/2024,2,x", "3", "", "1,2,3,4,5"],
    "b.csv": ["When,id,", "9,1.5,true"],
    "c.csv": ["id"],
    "d.csv": ["", "1,2"],
}


def lines_of(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame([*rows, ("e.csv", 2, "7")], "source_file string, line_no int, line string")


def test_one_table_for_files_with_different_columns(spark):
    headers, data = csv_types.split_lines(lines_of(spark, FILES))
    types = csv_types.column_types(headers, data)
    assert {(r.source_file, r.column_name): (r.column_type, r.value_count) for r in types.collect()} == {
        ("a.csv", "id"): ("bigint", 3), ("a.csv", "when"): ("date", 1), ("a.csv", "line_no"): ("string", 1),
        ("b.csv", "When"): ("bigint", 1), ("b.csv", "id"): ("double", 1), ("b.csv", ""): ("boolean", 1),
        ("c.csv", "id"): ("string", 0),
    }
    table = csv_types.typed_table(data, csv_types.table_columns(types))
    assert table.dtypes == [
        ("source_file", "string"), ("line_no", "int"), ("column", "boolean"), ("When", "bigint"),
        ("id", "double"), ("id_2", "double"), ("line_no_2", "string"), ("when_2", "date"),
    ]
    assert sorted(map(tuple, table.collect())) == [
        ("a.csv", 2, None, None, 1.0, 2.0, "x", dt.date(2024, 1, 2)),
        ("a.csv", 3, None, None, 3.0, None, None, None),
        ("b.csv", 2, True, 9, 1.5, None, None, None),
    ]
    assert sorted(tuple(r) for r in data.where("reason IS NOT NULL").select("source_file", "line_no", "reason").collect()) == [
        ("a.csv", 5, "too_many_fields"), ("d.csv", 2, "no_header"), ("e.csv", 2, "no_header"),
    ]


def test_splits_and_line_order_do_not_matter(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/feed_lines.parquet")
    found = [
        sorted(map(tuple, csv_types.column_types(*csv_types.split_lines(some, broadcast_rows)).collect()))
        for some, broadcast_rows in ((lines.coalesce(1), 1000), (lines.repartition(7, F.rand(1)), 0))
    ]
    assert found[0] == found[1] and found[0]


def test_files_without_lines_give_an_empty_table(spark):
    headers, data = csv_types.split_lines(spark.createDataFrame([], "source_file string, line_no int, line string"))
    types = csv_types.column_types(headers, data)
    assert types.count() == 0
    assert csv_types.typed_table(data, csv_types.table_columns(types)).columns == ["source_file", "line_no"]
