"""Removal of names and document numbers of customers who stopped buying.

The reports count and add up purchases by gender, income, region and date, never by
name or document number, so they return the same rows afterwards. Rows of one
document number stay recognisable as one customer by a new number. Older states
in the log keep the names until their files are removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.keys import materialize, with_dense_key
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup, sized_broadcast
from starwright.plans.schema import DIM_CUSTOMER, FACT_CUSTOMER_ACTIVITY, FACTS, KEYS
from starwright.session import temporary_files
from starwright.sources.tables import publish, published_state, read_published

INACTIVE_DAYS = 730
SMALLEST_NUMBER = -(2**31)


def latest_day(tables: Mapping[str, DataFrame]) -> dt.date | None:
    """The latest day of any purchase, None if no purchase has a day."""
    used = reduce(DataFrame.unionByName, [tables[fact.name].select("date_id") for fact in FACTS]).distinct()
    return tables["dim_time"].join(used, "date_id", "left_semi").agg(F.max("date")).first()[0]


def mark_inactive(tables: Mapping[str, DataFrame], days: int = INACTIVE_DAYS, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim_customer`` with ``anonymised``: no purchase in the ``days`` days up to the latest one.

    Rows with one document number are one customer; a row without a number is a
    customer of its own. Purchases without a day do not count. Without any
    dated purchase nobody can be told to have stopped, so nobody is inactive.
    """
    customers, latest = tables["dim_customer"], latest_day(tables)
    if latest is None:
        return customers.withColumn("anonymised", F.lit(False))
    recent = tables["dim_time"].where(F.col("date") >= F.lit(latest - dt.timedelta(days=days))).select("date_id")
    recent = sized_broadcast(recent, broadcast_rows)
    bought = {fact.name: tables[fact.name].join(recent, "date_id", "left_semi") for fact in FACTS}
    by_id = [rows.select("customer_id") for rows in bought.values() if "customer_id" in rows.columns]
    buyers = materialize(reduce(DataFrame.unionByName, by_id).distinct())
    numbers = customers.join(buyers, "customer_id", "left_semi").select("document_number")
    numbers = numbers.unionByName(bought[FACT_CUSTOMER_ACTIVITY.name].select("document_number")).where("document_number IS NOT NULL")
    marked = customers.join(buyers.withColumn("_bought", F.lit(True)), "customer_id", "left")
    marked = marked.join(numbers.distinct().withColumn("_known", F.lit(True)), "document_number", "left")
    return marked.select(*customers.columns, F.coalesce("_bought", "_known").isNull().alias("anonymised"))


def replacement_numbers(marked: DataFrame, activity: DataFrame) -> DataFrame:
    """A number below all existing ones for the ``document_number`` of each inactive customer.

    They are given in a random order, so that they tell nothing about the old ones.
    """
    old = marked.where("anonymised AND document_number IS NOT NULL").select("document_number").distinct()
    shuffled = F.xxhash64("document_number", F.lit(uuid.uuid4().hex))
    numbered = with_dense_key(old, "_place", [shuffled], tiebreak=["document_number"])
    lowest = marked.select("document_number").unionByName(activity.select("document_number")).agg(F.min("document_number")).first()[0]
    start = min(lowest or 0, 0)
    if start - numbered.count() < SMALLEST_NUMBER:
        raise ValueError("no unused document numbers are left below the existing ones")
    return numbered.select("document_number", (F.lit(start) - F.col("_place")).cast("int").alias("_number"))


@temporary_files()
def anonymise_inactive(
    spark: SparkSession, root: str, days: int = INACTIVE_DAYS, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Anonymise inactive customers of the warehouse published under ``root``, in both tables that name them.

    Names become null and document numbers new ones. Activity whose document number
    no customer has stays as it is. Returns customer_id, customer_name and anonymised for each
    customer row. Raises ``OutdatedLoadError`` if anything was published meanwhile.
    """
    state = published_state(spark, root)
    tables = {name: read_published(spark, root, name, state.number) for name in ("dim_time", "dim_customer", *[f.name for f in FACTS])}
    activity = tables[FACT_CUSTOMER_ACTIVITY.name]
    marked = materialize(mark_inactive(tables, days, broadcast_rows))
    numbers = materialize(replacement_numbers(marked, activity))

    def renumbered(rows: DataFrame, key: str, gone: str) -> DataFrame:
        found = lookup(rows, numbers, ["document_number"], ["_number"], spread_by=[key], broadcast_rows=broadcast_rows)
        return found.withColumn("customer_name", F.expr(f"IF({gone}, NULL, customer_name)")).withColumn(
            "document_number", F.coalesce("_number", "document_number")
        )

    customers = materialize(renumbered(marked, DIM_CUSTOMER.key, "anonymised").select(*marked.columns), lasting=True)
    activity = renumbered(activity, FACT_CUSTOMER_ACTIVITY.key, "_number IS NOT NULL").select(*activity.columns)
    publish(spark, {"dim_customer": customers.drop("anonymised"), FACT_CUSTOMER_ACTIVITY.name: activity}, root, after=state.number, keys=KEYS)
    return customers.select("customer_id", "customer_name", "anonymised")
