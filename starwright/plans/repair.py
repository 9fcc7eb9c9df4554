"""Repair of a warehouse in which several dimension rows share one natural key.

A fact looks its members up by natural key, so a sale appears once per
dimension row of an ambiguous document number or car ident and its revenue
counts several times. The repair keeps one dimension row per natural key, points the
facts at it and removes the repeats, but not sales that really happened twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup
from starwright.plans.schema import DIMENSIONS, FACTS, TABLES, Table

# The dimensions whose natural key can own several rows.
AMBIGUOUS = {"dim_customer": "document_number", "dim_car": "car_ident"}


def shared_members(dim: DataFrame, key: str, natural: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``key`` of each dimension row that shares its natural key, and ``stays``, the lowest key of those rows."""
    shared = dim.groupBy(natural).agg(F.min(key).alias("stays"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = lookup(dim.select(key, natural), shared, [natural], ["stays"], spread_by=[key], broadcast_rows=broadcast_rows)
    return found.where("stays IS NOT NULL").select(key, "stays")


def repaired_fact(fact: DataFrame, table: Table, members: Mapping[str, DataFrame], broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``fact`` with links to the rows that stay, and without the rows that ambiguous keys repeated.

    Rows that are equal but for their key are one sale or several. Each real
    sale gave one row per combination of members, so the most frequent
    combination counts the sales. Rows without an ambiguous link need no count.
    """
    links = [fk for fk, dim in table.links.items() if dim in members]
    for fk in links:
        side = members[table.links[fk]].withColumnRenamed("stays", f"_new_{fk}")
        fact = lookup(fact, side, [fk], [f"_new_{fk}"], dim_on=[TABLES[table.links[fk]].key], spread_by=[table.key], broadcast_rows=broadcast_rows)
    linked = fact.withColumn("_shared", F.coalesce(*[F.col(f"_new_{fk}") for fk in links]).isNotNull())
    for fk in links:
        linked = linked.withColumn(f"_old_{fk}", F.col(fk)).withColumn(fk, F.coalesce(f"_new_{fk}", fk))
    content = [c for c in table.columns if c != table.key]
    same_sale = Window.partitionBy(*content)
    same_links = Window.partitionBy(*content, *[f"_old_{fk}" for fk in links])
    repeats = (
        linked.where("_shared")
        .withColumn("_rows", F.count(F.lit(1)).over(same_links))
        .withColumn("_sales", F.max("_rows").over(same_sale))
        .withColumn("_place", F.row_number().over(same_sale.orderBy(table.key)))
    )
    kept = repeats.where("_place <= _sales").select(*table.columns)
    return linked.where("NOT _shared").select(*table.columns).unionByName(kept)


def repair_fanout(tables: Mapping[str, DataFrame], broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """All eight tables with one customer per document number and one car per ident (null is a value)."""
    out, members = {}, {}
    for dim in DIMENSIONS:
        rows = tables[dim.name]
        if dim.name in AMBIGUOUS:
            members[dim.name] = shared_members(rows, dim.key, AMBIGUOUS[dim.name], broadcast_rows)
            rows = rows.join(members[dim.name].where(F.col("stays") != F.col(dim.key)).select(dim.key), dim.key, "left_anti")
        out[dim.name] = rows.select(*dim.columns)
    for fact in FACTS:
        out[fact.name] = repaired_fact(tables[fact.name], fact, members, broadcast_rows)
    return out
