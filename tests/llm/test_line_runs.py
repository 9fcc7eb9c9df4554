"""Shared lines against a plain count, over any number of batches."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.llm.line_runs import LineRuns, drop_common_lines
from starwright.llm.storage import run_folder

BLANKS = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def brute(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    docs = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    rows = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if docs[key(line)] < least]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return rows


@pytest.mark.parametrize("batches", [1, 7])
def test_matches_a_plain_count(spark, batches):
    rng = random.Random(batches)
    lines = ["Menu", " menu\t", "MENU", "É", "é", "", "  ", "\x1cx", "x", "y\r", *[f"line {i}" for i in range(40)]]
    texts = [None, "", *["\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) for _ in range(60)]]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    found = drop_common_lines(docs, least_docs=9, batches=batches).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in found] == brute(texts, 9)


def test_runs_are_compacted_and_know_common_keys(spark):
    runs = LineRuns(spark, run_folder(spark, "test-line-runs"), least_docs=3, runs_a_level=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(b"a",), (bytes([batch]),)], "key binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [bytes(r.key) for r in runs.all_common().collect()] == [b"a"]
    runs.add(spark.createDataFrame([(b"a",)], "key binary"))
    assert runs.common().filter(F.col("key") == b"a").count() == 1


def test_copies_of_whole_documents_can_stay(spark):
    rows = [(i, "menu\nsame text\nmore") for i in range(3)] + [(3, "menu\none\ntwo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_common_lines(docs, least_docs=3, most_dropped=0.5).orderBy("doc_id").collect()
    assert [r.text for r in found] == [*["menu\nsame text\nmore"] * 3, "one\ntwo"]


@pytest.mark.parametrize("batches", [1, 5])
def test_a_line_counts_once_for_a_group(spark, batches):
    rows = [(i, "menu\nsame text\nmore") for i in range(4)] + [(4, "menu\none"), (5, "menu")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = spark.createDataFrame([(i, 0) for i in range(4)], "doc_id long, group long")
    found = drop_common_lines(docs, least_docs=3, batches=batches, groups=groups).orderBy("doc_id").collect()
    assert [r.text for r in found] == [*["same text\nmore"] * 4, "one", ""]


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in drop_common_lines(docs, least_docs=3).collect()} == {(1, "b"), (None, "")}
    assert drop_common_lines(docs.limit(0)).count() == 0
