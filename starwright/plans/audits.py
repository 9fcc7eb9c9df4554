"""Integrity audits of a published warehouse: keys, links, null members, ambiguity.

Each audit first aggregates a fact by the key it checks (map-side combined,
so a hot key costs one row per task) and only then compares with the
dimension, so the shuffled data grows with the number of distinct keys rather
than with the number of fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.plans.schema import DIMENSIONS, FACTS, NATURAL_KEYS

# Unique, nullable columns besides the primary keys.
UNIQUE_COLUMNS = {"dim_time": ["date"]}

# What names a link from a fact to a dimension.
LINK = ("fact_table", "fk_column", "dim_table")


def key_uniqueness_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and unique values, and null primary keys, one row per value.

    ``tables`` maps warehouse table names (without prefix) to DataFrames.
    """
    parts = []
    for t in DIMENSIONS + FACTS:
        df = tables[t.name]
        checks = [(t.key, True)] + [(c, False) for c in UNIQUE_COLUMNS.get(t.name, [])]
        for column, is_primary in checks:
            dtype = dict(df.dtypes)[column]
            text = F.date_format(F.col(column), "yyyy-MM-dd") if dtype == "date" else F.col(column).cast("string")
            counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            repeated = counted.where(F.col(column).isNotNull() & (F.col("occurrences") > 1))
            if is_primary:
                repeated = counted.where(
                    (F.col(column).isNotNull() & (F.col("occurrences") > 1)) | F.col(column).isNull()
                )
            parts.append(
                repeated.select(
                    F.lit(t.name).alias("table_name"), F.lit(column).alias("column_name"),
                    text.alias("key_value"), F.col("occurrences").cast("bigint"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _link_report(tables: Mapping[str, DataFrame], **measures: Column) -> DataFrame:
    """``measures`` of each of the thirteen fact-to-dimension links; one without rows has 0.

    They are summed over the distinct keys in use, each with its number of fact
    rows ``n``, whether the dimension has it (``found``) and whether it is a
    member without a natural key there (``unnamed``). Each table is read once.
    """
    used, members = [], []
    for fact in FACTS:
        links = [
            F.struct(F.lit(fk).alias("fk_column"), F.lit(dim).alias("dim_table"), F.col(fk).cast("bigint").alias("key"))
            for fk, dim in fact.links.items()
        ]
        keys = tables[fact.name].select(F.lit(fact.name).alias("fact_table"), F.inline(F.array(*links))).where("key IS NOT NULL")
        used.append(keys.groupBy(*LINK, "key").agg(F.count(F.lit(1)).alias("n")))
    for dim in DIMENSIONS:
        unnamed = reduce(or_, [F.col(c).isNull() for c in NATURAL_KEYS[dim.name]])
        rows = tables[dim.name].select(F.lit(dim.name).alias("dim_table"), F.col(dim.key).cast("bigint").alias("key"), unnamed.alias("unnamed"))
        members.append(rows.groupBy("dim_table", "key").agg(F.max("unnamed").alias("unnamed"), F.lit(True).alias("found")))
    joined = reduce(DataFrame.unionByName, used).join(reduce(DataFrame.unionByName, members), ["dim_table", "key"], "left")
    joined = joined.fillna(False, ["found", "unnamed"])
    sums = joined.groupBy(*LINK).agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    links = [(fact.name, fk, dim) for fact in FACTS for fk, dim in fact.links.items()]
    every = tables[FACTS[0].name].sparkSession.createDataFrame(links, [*LINK])
    return every.join(sums, [*LINK], "left").fillna(0, [*measures])


def orphan_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each of the thirteen fact-to-dimension links: fact rows and distinct keys missing from the dimension."""
    missing = ~F.col("found")
    return _link_report(tables, orphan_rows=F.when(missing, F.col("n")), orphan_keys=F.when(missing, 1))


def rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared rule and the number of rows that break it: table_name, column_name, rule, violations.

    A primary key must be present and a unique value must not repeat (all rows
    that share a value count), a link must find its member and text must fit.
    """
    parts = []
    for t in DIMENSIONS + FACTS:
        df = tables[t.name]
        for column, rule in [(t.key, "primary_key"), *((c, "unique") for c in UNIQUE_COLUMNS.get(t.name, []))]:
            missing = F.col(column).isNull() if rule == "primary_key" else F.lit(False)
            broken = missing | (F.col(column).isNotNull() & (F.col("n") > 1))
            counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            parts.append(counted.agg(F.sum(F.when(broken, F.col("n"))).alias("violations")).select(
                F.lit(t.name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), "violations"
            ))
        if t.varchar:
            long = df.agg(*[F.count(F.when(F.length(c) > n, 1)).alias(c) for c, n in t.varchar.items()])
            parts.append(long.unpivot([], list(t.varchar), "column_name", "violations").select(
                F.lit(t.name).alias("table_name"), "column_name", F.lit("length").alias("rule"), "violations"
            ))
    parts.append(orphan_key_audit(tables).select(
        F.col("fact_table").alias("table_name"), F.col("fk_column").alias("column_name"),
        F.lit("foreign_key").alias("rule"), F.col("orphan_rows").alias("violations"),
    ))
    return reduce(DataFrame.unionByName, parts).fillna(0, ["violations"])


def null_member_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each link: fact rows pointing at a dimension member whose natural key is null."""
    return _link_report(tables, rows=F.when(F.col("unnamed"), F.col("n"))).select("fact_table", "dim_table", "rows")


def ambiguous_keys(dim: DataFrame, natural_key: str) -> DataFrame:
    """Natural keys (null counted as one value) owning more than one dimension row, with the row count."""
    return dim.groupBy(natural_key).agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") > 1)


def ambiguous_key_report(dim_customer: DataFrame, dim_car: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Ambiguous document numbers and car idents with their dimension rows and the sales rows they touch."""
    parts = []
    for label, dim, natural, key in (
        ("customer", dim_customer, "document_number", "customer_id"),
        ("car", dim_car, "car_ident", "car_id"),
    ):
        amb = ambiguous_keys(dim, natural)
        members = dim.select(key, natural).join(amb.select(F.col(natural).alias("_n")), F.col(natural).eqNullSafe(F.col("_n")))
        per_key = fact_sales.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        touched = members.join(per_key, key, "left").groupBy("_n").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("fact_sales_rows"))
        out = amb.join(touched, amb[natural].eqNullSafe(touched["_n"]), "left").select(
            F.lit(label).alias("dimension"),
            amb[natural].cast("string").alias("natural_key"),
            F.col("dim_rows").cast("bigint"),
            F.coalesce(F.col("fact_sales_rows"), F.lit(0)).cast("bigint").alias("fact_sales_rows"),
        )
        parts.append(out)
    return parts[0].unionByName(parts[1])


def key_map(dimension: DataFrame, key: str, natural: Sequence[str]) -> DataFrame:
    """Natural key columns, surrogate_key and whether another row has the same natural key (null equals null)."""
    counts = dimension.groupBy(*natural).count().where(F.col("count") > 1)
    repeated = counts.select(*[F.col(c).alias(f"_same_{c}") for c in natural])
    same = F.lit(True)
    for c in natural:
        same = same & F.col(c).eqNullSafe(F.col(f"_same_{c}"))
    found = dimension.select(*natural, key).join(repeated.withColumn("_repeated", F.lit(True)), same, "left")
    return found.select(*natural, F.col(key).cast("bigint").alias("surrogate_key"), F.coalesce("_repeated", F.lit(False)).alias("ambiguous"))
