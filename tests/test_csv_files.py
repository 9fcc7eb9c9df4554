"""Reading CSV files in splits, and loading the warehouse from them."""

from __future__ import annotations

from pathlib import Path
from starwright.plans.schema import FEED_HEADER_TO_FIELD
from starwright.plans.staging import csv_feed_ingest


HEADER = ",".join(FEED_HEADER_TO_FIELD)
# Made-up sales; the buyer of the second one has two incomes over both files.
SALES = [
    "C1,1/2/2024,Ann,1,Female,1000,North,Aurora,Ford,Ka,V6,Auto,Red,SUV,10",
    "C2,1/3/2024,Bob,2,Male,2000,North,Aurora,Ford,Ka,V6,Auto,Red,SUV,20",
    "C3,1/3/2024,Bob,2,Male,3000,North,Aurora,Ford,Ka,V6,Auto,Red,SUV,30",
]


def test_lines_of_a_file_without_line_1_are_set_aside(spark):
    rows = [("whole.csv", 1, HEADER), ("whole.csv", 2, SALES[0]), ("cut.csv", 2, SALES[1]), ("cut.csv", 3, ""), ("cut.csv", 4, SALES[2])]
    accepted, rejected = csv_feed_ingest(spark.createDataFrame(rows, "source_file string, line_no int, line string"))
    assert [(r.source_file, r.line_no) for r in accepted.collect()] == [("whole.csv", 2)]
    assert {tuple(r) for r in rejected.collect()} == {("cut.csv", 2, "no_header"), ("cut.csv", 4, "no_header")}
