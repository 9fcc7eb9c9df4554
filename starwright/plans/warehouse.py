"""The star-schema warehouse built from the staging table.

Four dimensions hold the distinct attribute tuples of the feed, each numbered
1..N by its natural key. Four facts keep every staging row (sale grain),
resolve surrogate keys by null-safe lookups (a natural key owning several
dimension rows repeats the sale once per row), drop rows with a null in their
own columns and are numbered by all their columns.

The lookups run once: their result is stored, and all four facts read it. A fact
that is built alone takes their result directly, without storing it first.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import keys_in_spans, matching_spans, materialize, with_dense_key
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup
from starwright.plans.schema import CAR_ATTRS, CUSTOMER_ATTRS, DEALER_ATTRS, TIME_ATTRS
from starwright.session import run_together

LINE_KEY = ["source_file", "line_no"]
LINE = "_line"  # hash of the line key, which is much shorter


def _dimension(staging: DataFrame, attrs: list[str], key: str, order_by: list[str]) -> DataFrame:
    tuples = staging.select(*attrs).distinct()
    return with_dense_key(tuples, key, order_by)


def dim_time(staging: DataFrame) -> DataFrame:
    """One row per sale date that occurs (plus one all-null row when a date is missing)."""
    return _dimension(staging, TIME_ATTRS, "date_id", ["date"])


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per distinct customer attribute tuple, numbered by document number first."""
    order = ["document_number", "customer_name", "gender", "annual_income", "income_category"]
    return _dimension(staging, CUSTOMER_ATTRS, "customer_id", order)


def dim_car(staging: DataFrame) -> DataFrame:
    """One row per distinct tuple of the seven car attributes."""
    return _dimension(staging, CAR_ATTRS, "car_id", CAR_ATTRS)


def dim_dealer(staging: DataFrame) -> DataFrame:
    """One row per distinct (dealer_name, dealer_region) pair."""
    return _dimension(staging, DEALER_ATTRS, "dealer_no", DEALER_ATTRS)


class Dimensions:
    """The four dimensions of one staging table, each built (and numbered) on first use."""

    def __init__(self, staging: DataFrame):
        self.staging = staging
        self._lock = threading.RLock()
        self._built: dict[str, DataFrame] = {}
        self._builders = {"dim_time": dim_time, "dim_customer": dim_customer, "dim_car": dim_car, "dim_dealer": dim_dealer}

    def get(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._built:
                self._built[name] = self._builders[name](self.staging)
            return self._built[name]

    @property
    def time(self) -> DataFrame:
        return self.get("dim_time")

    @property
    def customer(self) -> DataFrame:
        return self.get("dim_customer")

    @property
    def car(self) -> DataFrame:
        return self.get("dim_car")

    @property
    def dealer(self) -> DataFrame:
        return self.get("dim_dealer")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.get(name) for name in self._builders}


def build_dimensions(staging: DataFrame) -> Dimensions:
    return Dimensions(staging)


FACT_COLUMNS = {
    "fact_sales": ["date_id", "car_id", "customer_id", "dealer_no", "price"],
    "fact_customer_activity": [
        "document_number", "customer_name", "gender", "annual_income", "date_id", "dealer_no", "car_id", "activity_type"
    ],
    "fact_dealers": ["dealer_name", "dealer_region", "date_id", "car_id", "customer_id"],
    "fact_cars": [*CAR_ATTRS, "customer_id", "date_id", "dealer_no"],
}
SALES_COLUMNS = FACT_COLUMNS["fact_sales"]
# Keys of which a sale can have several, and the column that holds them as spans.
MATCHES = {"car_id": "car_ids", "customer_id": "customer_ids"}


class FactResolver:
    """Resolves the surrogate keys of staging rows against a set of dimensions, once for all facts.

    ``facts`` names those that will be built from it. Of a sale's feed line only a hash
    is carried along, and the columns in ``keep``.
    """

    def __init__(
        self,
        staging: DataFrame,
        dims: Dimensions,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        facts: Sequence[str] = tuple(FACT_COLUMNS),
        keep: Sequence[str] = (),
    ):
        self.keep = keep
        self.facts = facts
        self.staging = staging
        self.dims = dims
        self.broadcast_rows = broadcast_rows
        self._lock = threading.Lock()
        self._resolved = None

    def _lookup(self, df, dim, on, take, spread_by=(LINE,)):
        # Key frequencies come from the materialised staging rows: a hot key
        # there is hot in every fact built from them.
        return lookup(df, dim, on, take, spread_by=spread_by, broadcast_rows=self.broadcast_rows, key_source=self.staging)

    @property
    def resolved(self) -> DataFrame:
        """The staging rows with their keys; ``car_ids`` and ``customer_ids`` hold all keys of the ident and document number.

        Every staging row finds its members, as the dimensions hold its own
        attributes. Sales without a document number match every customer without
        one, and likewise for cars, so the matches grow faster than the sales.
        They are kept as spans of keys until a fact is written.
        The rows are stored if several facts read them.
        """
        with self._lock:
            if self._resolved is None:
                used = dict.fromkeys(c for fact in self.facts for c in FACT_COLUMNS[fact])
                df = self._lookup(self.staging.withColumn(LINE, F.hash(*LINE_KEY)), self.dims.dealer, DEALER_ATTRS, ["dealer_no"])
                df = self._lookup(df, self.dims.time, ["date"], ["date_id"])
                if "car_id" in used:
                    df = self._lookup(df, matching_spans(self.dims.car, "car_ident", "car_id", "car_ids"), ["car_ident"], ["car_ids"])
                if "customer_id" in used:
                    customers = matching_spans(self.dims.customer, "document_number", "customer_id", "customer_ids")
                    df = self._lookup(df, customers, ["document_number"], ["customer_ids"])
                df = df.select(LINE, *self.keep, *[MATCHES.get(c, c) for c in used])
                self._resolved = materialize(df) if len(self.facts) > 1 else df
            return self._resolved


def _complete(resolved: DataFrame, columns: list[str]) -> DataFrame:
    """The rows without a null in ``columns``."""
    return resolved.dropna(subset=[MATCHES.get(c, c) for c in columns])


def sales_per_file(resolver: FactResolver) -> DataFrame:
    """(source_file, sales_rows): the rows of the sales fact that each file's lines give; the resolver keeps ``source_file``."""
    sales = _complete(resolver.resolved, SALES_COLUMNS)
    return sales.groupBy("source_file").agg(F.sum(keys_in_spans("car_ids") * keys_in_spans("customer_ids")).alias("sales_rows"))


def _fact(resolved: DataFrame, key: str, columns: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``columns``, drop rows with a null in any of them, number rows by all of them.

    The columns in ``keep``, or else a hash of the staging line key, break ties, so a
    hot run of equal rows is spread over range partitions. Rows that still tie are
    equal in every output column.
    """
    complete = _complete(resolved, columns)
    spans = [c for c in columns if c in MATCHES]
    for c in spans:
        complete = complete.withColumn(c, F.explode(MATCHES[c]))
    if keep:
        return with_dense_key(complete.select(*columns, *keep), key, columns, tiebreak=keep, spans=spans)
    return with_dense_key(complete.select(*columns, LINE), key, columns, tiebreak=[LINE], drop=[LINE], spans=spans)


def fact_sales(resolver: FactResolver) -> DataFrame:
    out = _fact(resolver.resolved, "sale_id", SALES_COLUMNS)
    return out.select("sale_id", "car_id", "date_id", "customer_id", "dealer_no", "price")


def fact_sales_by_line(resolver: FactResolver) -> DataFrame:
    """The sales fact with the feed line behind each row, to trace sales that ambiguous keys repeat.

    The resolver keeps the line key.
    """
    out = _fact(resolver.resolved, "sale_id", SALES_COLUMNS, keep=LINE_KEY)
    return out.select("sale_id", *LINE_KEY, "car_id", "date_id", "customer_id", "dealer_no", "price")


def fact_customer_activity(resolver: FactResolver) -> DataFrame:
    out = _fact(resolver.resolved, "activity_cust_id", FACT_COLUMNS["fact_customer_activity"])
    return out.select(
        "activity_cust_id", "customer_name", "document_number", "gender", "annual_income",
        "date_id", "dealer_no", "car_id", "activity_type",
    )


def fact_dealers(resolver: FactResolver) -> DataFrame:
    return _fact(resolver.resolved, "dealer_id", FACT_COLUMNS["fact_dealers"])


def fact_cars(resolver: FactResolver) -> DataFrame:
    return _fact(resolver.resolved, "car_id", FACT_COLUMNS["fact_cars"])


FACT_BUILDERS = {
    "fact_sales": fact_sales,
    "fact_customer_activity": fact_customer_activity,
    "fact_dealers": fact_dealers,
    "fact_cars": fact_cars,
}
TABLE_NAMES = ["dim_time", "dim_customer", "dim_car", "dim_dealer", *FACT_BUILDERS]


class Warehouse:
    """The eight tables of one staging table, or those of ``facts`` alone; each is built on first use and then reused."""

    def __init__(
        self,
        staging: DataFrame,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        facts: Sequence[str] = tuple(FACT_COLUMNS),
        keep: Sequence[str] = (),
    ):
        self.staging = staging
        self.dims = Dimensions(staging)
        self.resolver = FactResolver(staging, self.dims, broadcast_rows, facts, keep)
        self._facts: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name.startswith("dim_"):
            return self.dims.get(name)
        if name not in self._facts:
            self._facts[name] = FACT_BUILDERS[name](self.resolver)
        return self._facts[name]

    def tables(self, parallelism: int = 4) -> dict[str, DataFrame]:
        """All eight tables; the dimensions, then the facts, are built concurrently."""
        for group in (TABLE_NAMES[:4], TABLE_NAMES[4:]):
            run_together({name: partial(self.table, name) for name in group}, parallelism)
        return {name: self.table(name) for name in TABLE_NAMES}


def build_warehouse(
    staging: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    materialized: bool = False,
    facts: Sequence[str] = tuple(FACT_COLUMNS),
    keep: Sequence[str] = (),
) -> Warehouse:
    """The warehouse of one staging table, which is materialised once and shared by all tables.

    Pass ``materialized=True`` when ``staging`` already reads a written table. ``keep`` names
    columns of the feed line that are needed with the resolved keys.
    """
    return Warehouse(staging if materialized else materialize(staging), broadcast_rows, facts, keep)
