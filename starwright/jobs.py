"""Runnable jobs: each takes a session and the folder holding the source tables.

Source tables are Parquet files named ``<table>.parquet`` in that folder:
``sale_feed`` (delivered feed lines), ``feed_lines`` (raw archived CSV text)
and the published warehouse snapshot ``dw_*``. Jobs that build or publish
tables write them under the session's warehouse folder
(``spark.sql.warehouse.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.keys import materialize
from starwright.plans import anonymise, audits, changes, feed_reports, incremental, learning, line_repair, refresh, repair, reports, run_changes, staging, summaries, versioned, warehouse
from starwright.plans.schema import KEYS, TABLES
from starwright.session import new_run_id, temporary_files, warehouse_dir
from starwright.sources import csv_feed, csv_types, jdbc
from starwright.sources.tables import clustered_write, publish, published_state, read_table, register

PUBLISH_FOLDER = "car_sales"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def publish_root(spark: SparkSession) -> str:
    return f"{warehouse_dir(spark)}/{PUBLISH_FOLDER}"


def tables_root(spark: SparkSession) -> str:
    """Where jobs publish single tables: apart from the warehouse, whose keys they do not share."""
    return f"{warehouse_dir(spark)}/{PUBLISH_FOLDER}_tables"


# ------------------------------------------------------------------ staging


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows: every distinct accepted feed line, cleaned and typed."""
    return staging.clean_sales(_t(spark, folder, "sale_feed"))


def feed_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines failing validation, one reason each; writes the quarantine table with raw fields."""
    feed = _t(spark, folder, "sale_feed")
    paths = publish(spark, {"feed_quarantine": staging.quarantine_with_fields(feed)}, tables_root(spark))
    return spark.read.parquet(paths["feed_quarantine"]).select("source_file", "line_no", "reason")


def quarantine_repair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, then repair quarantined lines; returns every quarantined line with what became of it."""
    root = f"{tables_root(spark)}/staging/{new_run_id()}"
    line_repair.stage_feed(spark, _t(spark, folder, "sale_feed"), root)
    return line_repair.repair_quarantine(spark, root)


# ---------------------------------------------------------------- warehouse


def _built(spark: SparkSession, folder: str, *facts: str) -> warehouse.Warehouse:
    """The feed's warehouse: with all facts, or only those named."""
    return warehouse.build_warehouse(staging.clean_sales(_t(spark, folder, "sale_feed")), facts=facts or tuple(warehouse.FACT_COLUMNS))


@temporary_files()
def _build_and_write(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = _built(spark, folder, *[name] * (name in warehouse.FACT_COLUMNS)).table(name)
    paths = publish(spark, {name: table}, tables_root(spark))
    return spark.read.parquet(paths[name])


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Day dimension of the feed's sale dates, written as table dim_time."""
    return _build_and_write(spark, folder, "dim_time")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the feed, written as table dim_customer."""
    return _build_and_write(spark, folder, "dim_customer")


def dim_car(spark: SparkSession, folder: str) -> DataFrame:
    """Car dimension of the feed, written as table dim_car."""
    return _build_and_write(spark, folder, "dim_car")


def dim_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Dealer dimension of the feed, written as table dim_dealer."""
    return _build_and_write(spark, folder, "dim_dealer")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact of the feed, written as table fact_sales."""
    return _build_and_write(spark, folder, "fact_sales")


def fact_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Customer activity fact of the feed, written as table fact_customer_activity."""
    return _build_and_write(spark, folder, "fact_customer_activity")


def fact_dealers(spark: SparkSession, folder: str) -> DataFrame:
    """Dealer fact of the feed, written as table fact_dealers."""
    return _build_and_write(spark, folder, "fact_dealers")


def fact_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Car fact of the feed, written as table fact_cars."""
    return _build_and_write(spark, folder, "fact_cars")


def fact_sales_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's sales fact with the feed line that each row came from."""
    staged = staging.clean_sales(_t(spark, folder, "sale_feed"))
    return warehouse.fact_sales_by_line(warehouse.build_warehouse(staged, facts=["fact_sales"], keep=staging.LINE_KEY).resolver)


# ------------------------------------------------------------------ reports


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_time"))


def sales_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_model(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"))


def sales_count_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_count_by_region(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_dealer"))


def sales_by_income_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_income_category(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_customer"))


def dealer_activity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dealer_activity_by_region(_t(spark, folder, "dw_fact_dealers"))


def customers_by_region_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_region_gender(_t(spark, folder, "dw_fact_dealers"), _t(spark, folder, "dw_dim_customer"))


def avg_income_by_gender(spark: SparkSession, folder: str, male_code: str = "M") -> DataFrame:
    return reports.avg_income_by_gender(_t(spark, folder, "dw_fact_customer_activity"), male_code)


def activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activity_by_year(_t(spark, folder, "dw_fact_customer_activity"), _t(spark, folder, "dw_dim_time"))


def cars_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cars_by_company(_t(spark, folder, "dw_fact_cars"))


def cars_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cars_by_company_month(_t(spark, folder, "dw_fact_cars"), _t(spark, folder, "dw_dim_time"))


def high_volume_companies(spark: SparkSession, folder: str, threshold: int = 500) -> DataFrame:
    return reports.high_volume_companies(_t(spark, folder, "dw_fact_cars"), _t(spark, folder, "dw_dim_time"), threshold)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_dealer"),
        _t(spark, folder, "dw_dim_car"), _t(spark, folder, "dw_dim_time"),
    )


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_growth(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_time"))


def rolling_revenue_3m(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_revenue_3m(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"), _t(spark, folder, "dw_dim_time")
    )


def dealer_rank_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dealer_rank_by_region(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_dealer"))


def top_models_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_models_per_year(_t(spark, folder, "dw_fact_cars"), _t(spark, folder, "dw_dim_time"))


def revenue_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_share_by_region(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_dealer"), _t(spark, folder, "dw_dim_time")
    )


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifetime_summary(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_customer"), _t(spark, folder, "dw_dim_time")
    )


def new_vs_returning_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_vs_returning_by_month(_t(spark, folder, "dw_fact_customer_activity"), _t(spark, folder, "dw_dim_time"))


def make_switching_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.make_switching_matrix(
        _t(spark, folder, "dw_fact_customer_activity"), _t(spark, folder, "dw_dim_car"), _t(spark, folder, "dw_dim_time")
    )


def price_quantiles_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_quantiles_by_company(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"))


def income_band_by_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_band_by_region_pivot(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_customer"), _t(spark, folder, "dw_dim_dealer")
    )


def dealers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dealers_per_region(_t(spark, folder, "dw_fact_dealers"))


def distinct_customers_by_region_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_customers_by_region_gender(_t(spark, folder, "dw_fact_dealers"), _t(spark, folder, "dw_dim_customer"))


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_region(_t(spark, folder, "dw_fact_dealers"), _t(spark, folder, "dw_dim_customer"))


def approx_price_quantiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_price_quantiles_by_model(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_top_models(_t(spark, folder, "dw_fact_cars"))


def price_outliers_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_outliers_by_model(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"))


# ------------------------------------------------------------- feed reports


def feed_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.redelivery_dedup(_t(spark, folder, "sale_feed"))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.feed_profile(_t(spark, folder, "sale_feed"))


def schema_conformance_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.schema_conformance_audit(_t(spark, folder, "sale_feed"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.late_row_report(_t(spark, folder, "sale_feed"))


def revenue_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue grew as late feed lines arrived."""
    return feed_reports.revenue_restatement(_t(spark, folder, "sale_feed"))


@temporary_files()
def customer_income_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 income history per document number, written as table customer_income_history."""
    history = feed_reports.customer_income_history(staging.clean_sales(_t(spark, folder, "sale_feed"), keep_received_at=True))
    paths = publish(spark, {"customer_income_history": history}, tables_root(spark))
    return spark.read.parquet(paths["customer_income_history"])


def dealer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.dealer_name_conflicts(staging.clean_sales(_t(spark, folder, "sale_feed")))


def car_ident_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.car_ident_conflicts(staging.clean_sales(_t(spark, folder, "sale_feed")))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.revenue_reconciliation(materialize(staging.clean_sales(_t(spark, folder, "sale_feed"))))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fields of the archived CSV lines, bound by each file's header; tokens become null."""
    return csv_feed.scan_fields(_t(spark, folder, "feed_lines"))


@temporary_files()
def csv_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows from the raw archived CSV lines; set-aside lines are written as csv_quarantine."""
    accepted, rejected = staging.csv_feed_ingest(_t(spark, folder, "feed_lines"))
    paths = publish(spark, {"csv_staging": accepted, "csv_quarantine": rejected}, tables_root(spark))
    return spark.read.parquet(paths["csv_staging"])


def csv_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type and number of values of every column of the archived CSV files, found without a schema.

    Writes all well-formed lines as table csv_typed and the others, with their reason, as csv_typed_quarantine.
    """
    headers, data = csv_types.split_lines(_t(spark, folder, "feed_lines"))
    types = materialize(csv_types.column_types(headers, data))
    set_aside = data.where("reason IS NOT NULL").select("source_file", "line_no", "reason")
    typed = csv_types.typed_table(data, csv_types.table_columns(types))
    publish(spark, {"csv_typed": typed, "csv_typed_quarantine": set_aside}, tables_root(spark))
    return types.select("source_file", "column_name", "column_type", "value_count")


# ------------------------------------------------------------------- audits


def _snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, f"dw_{name}") for name in warehouse.TABLE_NAMES}


def key_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.key_uniqueness_audit(_snapshot(spark, folder)).withColumn(
        "table_name", F.concat(F.lit("dw_"), F.col("table_name"))
    )


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_key_audit(_snapshot(spark, folder)).select(
        F.concat(F.lit("dw_"), F.col("fact_table")).alias("fact_table"), "fk_column",
        F.concat(F.lit("dw_"), F.col("dim_table")).alias("dim_table"), "orphan_rows", "orphan_keys",
    )


def null_member_usage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_member_usage(_snapshot(spark, folder)).select(
        F.concat(F.lit("dw_"), F.col("fact_table")).alias("fact_table"),
        F.concat(F.lit("dw_"), F.col("dim_table")).alias("dim_table"), "rows",
    )


def ambiguous_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ambiguous_key_report(
        _t(spark, folder, "dw_dim_customer"), _t(spark, folder, "dw_dim_car"), _t(spark, folder, "dw_fact_sales")
    )


NATURAL_KEYS = {
    "dim_customer": ["document_number"],
    "dim_car": ["car_ident"],
    "dim_dealer": ["dealer_name", "dealer_region"],
    "dim_time": ["date"],
}


def warehouse_key_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Natural to surrogate keys of all dimensions, for other loaders; writes one typed map table per dimension."""
    maps = {
        f"key_map_{name}": audits.key_map(_t(spark, folder, f"dw_{name}"), TABLES[name].key, natural)
        for name, natural in NATURAL_KEYS.items()
    }
    paths = publish(spark, maps, tables_root(spark))
    out = None
    for name, natural in NATURAL_KEYS.items():
        written = spark.read.parquet(paths[f"key_map_{name}"])
        region = F.col("dealer_region") if "dealer_region" in natural else F.lit(None).cast("string")
        part = written.select(
            F.lit(name.removeprefix("dim_")).alias("dimension"), F.col(natural[0]).cast("string").alias("natural_key"),
            region.alias("dealer_region"), "surrogate_key", "ambiguous",
        )
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------- publishing


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full, checked reload of the eight tables from the feed; returns row counts per table."""
    summary, _ = refresh.warehouse_refresh(spark, _t(spark, folder, "sale_feed"), publish_root(spark))
    return summary


def reload_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table that a full reload from the feed would keep, lose and add; publishes nothing."""
    return changes.reload_changes(_snapshot(spark, folder), _built(spark, folder).tables())


def warehouse_fanout_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of the snapshot without sales repeated by ambiguous keys; returns its sales fact."""
    paths = publish(spark, repair.repair_fanout(_snapshot(spark, folder)), f"{publish_root(spark)}_repaired")
    return spark.read.parquet(paths["fact_sales"])


def warehouse_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the fan-out repair deletes, inserts or updates, as changes between two runs of one warehouse.

    The repair is published over a working copy of the snapshot. The changes are
    written with their new values, and a follower's copy is brought up to date by them.
    """
    root = _working_copy(spark, folder)
    before = published_state(spark, root).number
    publish(spark, repair.repair_fanout(_snapshot(spark, folder)), root, after=before)
    written = run_changes.publish_changes(spark, root, before, before + 1, f"{root}_changes")
    follower = _working_copy(spark, folder)
    run_changes.follow(spark, follower, written)
    return run_changes.changed_keys(written).withColumn("table_name", F.concat(F.lit("dw_"), F.col("table_name")))


def inactive_customer_anonymisation(spark: SparkSession, folder: str, days: int = anonymise.INACTIVE_DAYS) -> DataFrame:
    """Remove names and document numbers of customers without a purchase in ``days`` days from a working copy of the snapshot."""
    return anonymise.anonymise_inactive(spark, _working_copy(spark, folder), days)


def clustered_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the snapshot tables organised by their lookup columns; returns rows per table."""
    root = f"{publish_root(spark)}/clustered/{new_run_id()}"
    counts = []
    for name in warehouse.TABLE_NAMES:
        path = f"{root}/dw_{name}"
        clustered_write(_t(spark, folder, f"dw_{name}"), path, TABLES[name].lookup_columns)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"dw_{name}").alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _working_copy(spark: SparkSession, folder: str) -> str:
    """A root of its own at which the snapshot tables are registered, so that loads leave the snapshot unchanged."""
    root = f"{publish_root(spark)}/incremental/{new_run_id()}"
    register(spark, root, {name: f"{folder.rstrip('/')}/dw_{name}.parquet" for name in warehouse.TABLE_NAMES}, keys=KEYS)
    return root


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a working copy of the snapshot; returns rows before and added per table."""
    out = incremental.incremental_warehouse_load(spark, _t(spark, folder, "sale_feed"), _working_copy(spark, folder))
    return out.withColumn("table_name", F.concat(F.lit("dw_"), F.col("table_name")))


def incremental_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a working copy of the snapshot unless a rule is broken; returns violations per rule."""
    out = incremental.gated_warehouse_load(spark, _t(spark, folder, "sale_feed"), _working_copy(spark, folder))
    return out.withColumn("table_name", F.concat(F.lit("dw_"), F.col("table_name")))


def overlapping_feed_loads(spark: SparkSession, folder: str, cutoff: str = "2024-07-01 00:00:00+00:00") -> DataFrame:
    """Two loads prepared at the same time: lines received before ``cutoff``, and the others.

    The second one to publish is refused and starts again from what the first published.
    """
    feed = _t(spark, folder, "sale_feed")
    early = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    out = incremental.overlapping_loads(spark, [feed.where(early), feed.where(~early)], _working_copy(spark, folder))
    return out.withColumn("table_name", F.concat(F.lit("dw_"), F.col("table_name")))


def report_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven reports after loading the feed, from summaries that only the loaded rows updated."""
    root = _working_copy(spark, folder)
    summaries.start_summaries(spark, root)
    incremental.incremental_warehouse_load(spark, _t(spark, folder, "sale_feed"), root)
    return summaries.read_reports(spark, root)


@temporary_files()
def versioned_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced sale once, with the income valid on its date; writes the income versions and the sales."""
    staged = materialize(staging.clean_sales(_t(spark, folder, "sale_feed"), keep_received_at=True))
    history = materialize(feed_reports.customer_income_history(staged))
    tables = {"customer_income_history": history, "versioned_sales": versioned.versioned_sales(staged, history)}
    return spark.read.parquet(publish(spark, tables, tables_root(spark))["versioned_sales"])


# --------------------------------------------------------------------- jdbc

EMBEDDED_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _embedded_url(name: str) -> str:
    """An in-process, in-memory Derby database: no server and no port."""
    return f"jdbc:derby:memory:{name};create=true"


def publish_snapshot_jdbc(spark: SparkSession, folder: str, url: str, properties: dict, embedded: bool) -> DataFrame:
    counts = []
    for name in warehouse.TABLE_NAMES:
        jdbc.write_jdbc(_t(spark, folder, f"dw_{name}"), TABLES[name], name, url, properties, text_as_clob=embedded)
        counts.append(
            jdbc.read_jdbc(spark, url, name, properties=properties).agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "rows_written")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def warehouse_publish_jdbc(spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish the snapshot tables to a database; returns the rows each database table holds.

    Without ``url`` the target is an in-process, in-memory Derby database.
    """
    embedded = url is None
    url = url or _embedded_url(f"car_sales_{new_run_id().replace('-', '_')}")
    props = properties if properties is not None else (EMBEDDED_DRIVER if embedded else {})
    return publish_snapshot_jdbc(spark, folder, url, props, embedded)


def warehouse_extract_jdbc(spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Read the published tables back in parallel key ranges; per table rows, partitions and equality with the source.

    Without ``url`` the snapshot is first published to an in-process Derby database.
    """
    embedded = url is None
    if embedded:
        url = _embedded_url(f"car_sales_{new_run_id().replace('-', '_')}")
        props = EMBEDDED_DRIVER
        publish_snapshot_jdbc(spark, folder, url, props, True).collect()
    else:
        props = properties or {}
    parts = []
    for name in warehouse.TABLE_NAMES:
        source = _t(spark, folder, f"dw_{name}")
        extracted = jdbc.read_jdbc(spark, url, name, TABLES[name].key, 4, props).select(*source.columns)
        parts.append(_extract_summary(name, extracted, source))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _extract_summary(name: str, extracted: DataFrame, source: DataFrame) -> DataFrame:
    """rows read, read partitions and whether the rows equal the source's, in one aggregate."""
    cols = source.columns
    diff = extracted.exceptAll(source.select(*cols)).unionByName(source.select(*cols).exceptAll(extracted))
    flags = extracted.select(F.lit(1).alias("_r"), F.lit(0).alias("_d")).unionByName(
        diff.select(F.lit(0).alias("_r"), F.lit(1).alias("_d"))
    )
    return flags.agg(F.sum("_r").alias("rows"), F.sum("_d").alias("_diff")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(extracted.rdd.getNumPartitions()).alias("read_partitions"),
        (F.coalesce(F.col("_diff"), F.lit(0)) == 0).alias("same_as_source"),
    )


# ----------------------------------------------------------------- learning


def _model_root(spark: SparkSession) -> str:
    return f"{publish_root(spark)}/models/{new_run_id()}"


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the price model on sales whose sale_id is not divisible by 5, save it, and score every sale."""
    sales = learning.priced_sales(_t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_car"), _t(spark, folder, "dw_dim_time"))
    model = learning.fit_price_model(sales)
    model.write().save(f"{_model_root(spark)}/price_model")
    return learning.score_prices(model, sales)


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.monthly_sales_forecast(_t(spark, folder, "dw_fact_cars"), _t(spark, folder, "dw_dim_time"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    features = learning.customer_features(
        _t(spark, folder, "dw_fact_sales"), _t(spark, folder, "dw_dim_customer"), _t(spark, folder, "dw_dim_car")
    )
    return learning.customer_segments(features)
