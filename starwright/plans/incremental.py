"""Incremental load: merge new feed lines into a published warehouse.

New lines are those not yet in the ``loaded_lines`` ledger. A dimension keeps
every existing row and key; each attribute tuple it lacks gets one new row with
a key above the current largest, numbered in the same order as a full build.
Facts get one row per match against the merged dimensions (so a document
number that already holds another income matches both rows), keyed above the
current largest. Existing rows never change.

The new rows of all eight tables, the quarantined lines and the ledger entries
are committed as one appended run, so a load that stops part-way leaves no
trace and a rerun loads each line exactly once. Before that the new rows are
checked like a full build, with links to the merged dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import utc_date
from starwright.operators.keys import materialize, with_dense_key
from starwright.operators.lookup import sized_broadcast
from starwright.plans import staging as stg
from starwright.plans.audits import rule_violations
from starwright.plans.refresh import ARRIVAL_DAY, LEDGER, check_warehouse, loaded_lines
from starwright.plans.schema import CAR_ATTRS, CUSTOMER_ATTRS, DEALER_ATTRS, KEYS, TABLES, TIME_ATTRS
from starwright.plans.summaries import SUMMARIES, summarise
from starwright.plans.warehouse import FACT_BUILDERS, TABLE_NAMES, FactResolver
from starwright.session import run_together, temporary_files
from starwright.sources.tables import OutdatedLoadError, Published, publish, published_state, run_sizes, table_sizes

QUARANTINE = "feed_quarantine"
REFUSED_QUARANTINE = "refused_load_quarantine"

_DIM_ORDER = {
    "dim_time": (TIME_ATTRS, ["date"]),
    "dim_customer": (CUSTOMER_ATTRS, ["document_number", "customer_name", "gender", "annual_income", "income_category"]),
    "dim_car": (CAR_ATTRS, CAR_ATTRS),
    "dim_dealer": (DEALER_ATTRS, DEALER_ATTRS),
}


def _shift_key(df: DataFrame, key: str, offset: int) -> DataFrame:
    return df.withColumn(key, F.col(key) + F.lit(offset))


class _MergedDims:
    """Duck-typed stand-in for ``Dimensions``: existing rows plus new members."""

    def __init__(self, dims: dict[str, DataFrame]):
        self._dims = dims

    def get(self, name: str) -> DataFrame:
        return self._dims[name]

    time = property(lambda self: self._dims["dim_time"])
    customer = property(lambda self: self._dims["dim_customer"])
    car = property(lambda self: self._dims["dim_car"])
    dealer = property(lambda self: self._dims["dim_dealer"])


def new_dimension_rows(staged: DataFrame, existing: DataFrame, name: str, max_key: int) -> DataFrame:
    """Attribute tuples of ``staged`` absent from ``existing`` (null equals null), keyed above its maximum."""
    attrs, order = _DIM_ORDER[name]
    key = TABLES[name].key
    tuples = staged.select(*attrs).distinct()
    present = existing.select(*[F.col(a).alias(f"_e_{a}") for a in attrs])
    cond = None
    for a in attrs:
        part = tuples[a].eqNullSafe(present[f"_e_{a}"])
        cond = part if cond is None else cond & part
    fresh = tuples.join(present, cond, "left_anti")
    numbered = with_dense_key(fresh, key, order)
    return _shift_key(numbered, key, max_key).select(*TABLES[name].columns)


def lines_not_loaded(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The lines that ``ledger`` lacks; they are shuffled only if it holds many of the same arrival days."""
    # Copies of a line share its arrival time, so only the ledger entries of
    # the arrival days present here can match; the sorted ledger files let
    # Parquet statistics skip every other day.
    days = [r[0] for r in lines.select(ARRIVAL_DAY).distinct().collect()]  # one value per arrival day
    seen = ledger.where(F.col(ARRIVAL_DAY).isin(days)).select(*stg.LINE_KEY)
    return lines.join(sized_broadcast(seen), stg.LINE_KEY, "left_anti")


def plan_incremental_load(
    feed: DataFrame, current: dict[str, DataFrame], stats: dict[str, tuple[int, int]] | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows to append to each table, and the quarantined new lines.

    ``current`` holds the eight tables and, when present, the ledger of lines
    loaded before; ``stats`` their row counts and largest keys, if known.
    """
    stats = stats or table_sizes({name: current[name] for name in TABLE_NAMES}, KEYS)
    lines = stg.without_copies(feed).withColumn(ARRIVAL_DAY, utc_date("received_at"))
    if LEDGER in current:
        lines = lines_not_loaded(lines, current[LEDGER])
    # Every new line is validated once; staging and quarantine both read the result.
    raw = lines.drop(ARRIVAL_DAY)
    checked = materialize(stg.check_lines(lines, keep_raw=True))
    staged = materialize(stg.staging_from_checked(checked))
    rejected = stg.quarantine_from_checked(checked, raw.columns)

    added: dict[str, DataFrame] = {}
    dims = ("dim_time", "dim_customer", "dim_car", "dim_dealer")
    # The four dimensions, then the four facts, are numbered concurrently.
    added.update(run_together({name: partial(new_dimension_rows, staged, current[name], name, stats[name][1]) for name in dims}))
    merged = {name: current[name].select(*TABLES[name].columns).unionByName(added[name]) for name in dims}
    resolver = FactResolver(staged, _MergedDims(merged))
    for name, fact in run_together({name: partial(build, resolver) for name, build in FACT_BUILDERS.items()}).items():
        added[name] = _shift_key(fact, TABLES[name].key, stats[name][1])
    added[LEDGER] = loaded_lines(checked)
    return added, rejected


@dataclass(frozen=True)
class PlannedLoad:
    """The new rows of a load, and the published state that they were planned for."""

    root: str
    state: Published
    current: dict[str, DataFrame]
    stats: dict[str, tuple[int, int]]
    added: dict[str, DataFrame]
    rejected: DataFrame

    def merged(self, name: str) -> DataFrame:
        """Table ``name`` as it will be after the load."""
        return self.current[name].select(*TABLES[name].columns).unionByName(self.added[name])

    def commit(self, spark: SparkSession) -> dict[str, str]:
        """Publish the new rows, the lines set aside and the record of loaded lines together.

        If the warehouse has report summaries, those of the new rows go with them.
        Raises ``OutdatedLoadError`` if anything was published since the load was planned.
        """
        tables = {**self.added, QUARANTINE: self.rejected}
        if SUMMARIES in self.state.paths:
            links = {name: self.merged(name) for name in TABLE_NAMES if name.startswith("dim_")}
            tables[SUMMARIES] = summarise({**self.added, **links})
        return publish(spark, tables, self.root, mode="append", after=self.state.number, keys=KEYS)


def plan_load(spark: SparkSession, feed: DataFrame, root: str) -> PlannedLoad:
    """Work out what loading the new lines of ``feed`` adds to the warehouse published under ``root``."""
    state = published_state(spark, root)
    current = {name: spark.read.parquet(*p) for name, p in state.paths.items() if name in TABLE_NAMES or name == LEDGER}
    # Only tables that were published without their size are read for it.
    stats = state.sizes | table_sizes({name: current[name] for name in TABLE_NAMES if name not in state.sizes}, KEYS)
    return PlannedLoad(root, state, current, stats, *plan_incremental_load(feed, current, stats))


@temporary_files()
def incremental_warehouse_load(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Load the new lines of ``feed`` into the warehouse published under ``root``.

    Returns one row per warehouse table: table_name, rows_before, rows_added.
    Raises ``WarehouseCheckError`` if a new row breaks a rule, and
    ``OutdatedLoadError`` if another run was published in the meantime.
    """
    counts = load_counts(spark, checked_load(spark, feed, root))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint")


def checked_load(spark: SparkSession, feed: DataFrame, root: str) -> PlannedLoad:
    """A planned load whose new rows break no rule."""
    load = plan_load(spark, feed, root)
    dims = {name: load.merged(name) for name in TABLE_NAMES if name.startswith("dim_")}
    check_warehouse({name: load.added[name] for name in TABLE_NAMES}, dims)
    return load


def load_counts(spark: SparkSession, load: PlannedLoad) -> list[tuple[str, int, int]]:
    """Commits a load; returns each table's name, rows before and rows added."""
    load.commit(spark)
    new_rows = run_sizes(spark, load.root, load.state.number + 1)
    return [(name, load.stats[name][0], new_rows[name][0]) for name in TABLE_NAMES]


@temporary_files()
def overlapping_loads(spark: SparkSession, feeds: Sequence[DataFrame], root: str) -> DataFrame:
    """Load several feeds that are prepared at the same time, and publish them one after the other.

    All loads are planned on the same published state. The first one to be
    committed wins its number in the log; each later one is refused, changes
    nothing and is planned again on the state that it then finds. Returns one row
    per load and table: load_no (from 1), table_name, rows_before and rows_added.
    """
    prepared = [checked_load(spark, feed, root) for feed in feeds]
    found = []
    for number, (feed, load) in enumerate(zip(feeds, prepared, strict=True), 1):
        counts = None
        while counts is None:
            try:
                counts = load_counts(spark, load)
            except OutdatedLoadError:
                load = checked_load(spark, feed, root)
        found += [(number, *row) for row in counts]
    return spark.createDataFrame(found, "load_no int, table_name string, rows_before bigint, rows_added bigint")


@temporary_files()
def gated_warehouse_load(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Load ``feed`` like ``incremental_warehouse_load``, but only if the whole merged warehouse keeps every rule.

    Returns each rule with the rows that break it, and whether the load was
    published. A refused load changes no table and records no line; only the
    lines that failed validation are written, as ``refused_load_quarantine``.
    """
    load = plan_load(spark, feed, root)
    broken = [tuple(r) for r in rule_violations({name: load.merged(name) for name in TABLE_NAMES}).collect()]  # one row per rule
    accepted = not any(rows for *_, rows in broken)
    if accepted:
        load.commit(spark)
    else:
        publish(spark, {REFUSED_QUARANTINE: load.rejected}, root)
    return spark.createDataFrame(
        [(*rule, accepted) for rule in broken],
        "table_name string, column_name string, rule string, violations bigint, published boolean",
    )
