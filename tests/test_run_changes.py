"""Changes between two runs: their kinds, their reversal, and that they turn the old run into the new one."""

from __future__ import annotations

import pytest

from compare import as_multiset
from starwright.plans.run_changes import apply_changes, changed_keys, follow, publish_changes, table_changes
from starwright.plans.schema import DIMENSIONS, FACTS, TABLES
from starwright.sources.tables import publish, published_state, read_published, read_table

OLD = [(1, "a", None), (2, "b", 2), (3, None, None), (4, "d", 4)]
NEW = [(1, "a", None), (2, "B", 2), (3, None, 3), (5, "e", None)]


@pytest.fixture(scope="module")
def runs(spark):
    return [spark.createDataFrame(rows, "id bigint, name string, change_no int") for rows in (OLD, NEW)]


def test_changes_by_hand_and_reversed(runs):
    old, new = runs
    kinds = lambda rows: {r.id: r.change for r in rows.collect()}
    assert kinds(table_changes(old, new, "id")) == {2: "updated", 3: "updated", 4: "deleted", 5: "inserted"}
    assert kinds(table_changes(new, old, "id")) == {2: "updated", 3: "updated", 5: "deleted", 4: "inserted"}
    assert kinds(table_changes(old, old, "id")) == {}


def test_applying_changes_gives_the_new_run_also_twice(runs):
    old, new = runs
    changes = table_changes(old, new, "id")
    once = apply_changes(old, changes, "id")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(NEW, key=str)
    assert sorted(map(tuple, apply_changes(once, changes, "id").collect()), key=str) == sorted(NEW, key=str)


def test_a_copy_follows_the_warehouse(spark, tiny, scratch_dir):
    tables = {t.name: read_table(spark, tiny, f"dw_{t.name}") for t in DIMENSIONS + FACTS}
    for root in ("main", "copy"):
        publish(spark, tables, f"{scratch_dir}/{root}")
    main, copy = f"{scratch_dir}/main", f"{scratch_dir}/copy"
    before = published_state(spark, main).number
    publish(spark, {"dim_dealer": tables["dim_dealer"].where("dealer_no % 3 <> 0").replace({"NA": "N"}, subset=["dealer_region"])}, main)
    # Appended later, so no part of these changes.
    publish(spark, {"fact_sales": tables["fact_sales"].limit(1)}, main, mode="append")

    assert read_published(spark, main, "dim_dealer", before).count() == tables["dim_dealer"].count()
    changes = publish_changes(spark, main, before, before + 1, f"{scratch_dir}/changes")
    assert {r.table_name for r in changed_keys(changes).collect()} == {"dim_dealer"}
    follow(spark, copy, changes)
    for name in TABLES:
        assert as_multiset(read_published(spark, copy, name).collect()) == as_multiset(read_published(spark, main, name, before + 1).collect())
