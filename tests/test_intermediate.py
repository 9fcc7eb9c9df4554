"""Intermediate tables are deleted with their job, and the log knows the sizes of published tables."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from starwright.operators.keys import materialize
from starwright.plans import staging
from starwright.plans.incremental import incremental_warehouse_load
from starwright.session import checkpoint_dir, run_together, temporary_files
from starwright.sources.tables import publish, published_state, read_table


def intermediate_tables(spark) -> set[str]:
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "starwright"
    return {path.name for path in folder.iterdir()} if folder.exists() else set()


def test_tables_of_threads_and_failed_jobs_are_deleted(spark):
    before = intermediate_tables(spark)
    with temporary_files():
        lasting = materialize(spark.range(2), lasting=True)
        found = run_together({n: partial(materialize, spark.range(n)) for n in (1, 2, 3)})
        assert {n: df.count() for n, df in found.items()} == {1: 1, 2: 2, 3: 3}
        assert len(intermediate_tables(spark) - before) == 4
    assert len(intermediate_tables(spark) - before) == 1 and lasting.count() == 2
    with pytest.raises(KeyError), temporary_files():
        materialize(spark.range(5))
        raise KeyError
    assert len(intermediate_tables(spark) - before) == 1


def test_a_part_of_unknown_size_leaves_the_size_unknown(spark, scratch_dir):
    sizes = lambda: published_state(spark, scratch_dir).sizes
    publish(spark, {"t": spark.range(4)}, scratch_dir, keys={"t": "id"})
    assert sizes() == {"t": (4, 3)}
    publish(spark, {"t": spark.range(2)}, scratch_dir, mode="append")
    assert sizes() == {}
    publish(spark, {"t": spark.range(0)}, scratch_dir, keys={"t": "id"})
    assert sizes() == {"t": (0, 0)}


def test_raw_fields_are_stored_for_failing_lines_only(spark, tiny):
    feed = read_table(spark, tiny, "sale_feed")
    checked = staging.check_lines(staging.distinct_lines(feed), keep_raw=True)
    assert checked.where("reason IS NULL AND _raw_company IS NOT NULL").count() == 0
    failing = checked.where("reason IS NOT NULL").select("source_file", "line_no", "_raw_date", "_raw_company")
    delivered = feed.select("source_file", "line_no", "date", "company")
    assert failing.count() > 0
    assert failing.exceptAll(delivered).count() == 0
