"""Link audits against a small warehouse worked out by hand."""

from __future__ import annotations

import pytest

from starwright.plans.audits import key_uniqueness_audit, null_member_usage, orphan_key_audit
from starwright.plans.schema import DIMENSIONS, FACTS


@pytest.fixture(scope="module")
def tables(spark, tiny):
    """Empty warehouse tables, but for three customers and five sales."""
    out = {t.name: spark.read.parquet(f"{tiny}/dw_{t.name}.parquet").limit(0) for t in DIMENSIONS + FACTS}

    def filled(name, columns, rows):
        given = spark.createDataFrame(rows, columns)
        return out[name].unionByName(given, allowMissingColumns=True)

    # Customer 2 has no document number; customer 9 does not exist.
    out["dim_customer"] = filled("dim_customer", "customer_id bigint, document_number int", [(1, 10), (2, None), (3, 30)])
    out["fact_sales"] = filled("fact_sales", "sale_id bigint, customer_id bigint", [(1, 1), (2, 2), (3, 2), (3, 9), (None, None)])
    return out


def test_orphans_are_counted_by_row_and_key(tables):
    found = {(r.fact_table, r.fk_column): (r.orphan_rows, r.orphan_keys) for r in orphan_key_audit(tables).collect()}
    assert len(found) == 13
    assert found.pop(("fact_sales", "customer_id")) == (1, 1)
    assert set(found.values()) == {(0, 0)}


def test_null_members_are_counted_by_fact_row(tables):
    found = {(r.fact_table, r.dim_table): r["rows"] for r in null_member_usage(tables).collect()}
    assert found.pop(("fact_sales", "dim_customer")) == 2
    assert set(found.values()) == {0}


def test_repeated_and_null_primary_keys_are_listed(tables):
    found = {(r.table_name, r.column_name, r.key_value, r.occurrences) for r in key_uniqueness_audit(tables).collect()}
    assert found == {("fact_sales", "sale_id", "3", 2), ("fact_sales", "sale_id", None, 1)}
