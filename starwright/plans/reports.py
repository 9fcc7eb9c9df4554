"""Reports over the published warehouse.

A report that needs one small dimension first aggregates the fact by its foreign
key (combined on the map side, so a hot key is reduced to one row per task) and
joins that much smaller result. Where the foreign keys together are nearly
unique, that would shuffle the fact for nothing: such reports join first and
group by the attributes. Sums of decimal partial sums stay exact; they
are cast back to the ``decimal(28,2)`` a single ``sum`` of ``decimal(18,2)``
would give. Orders follow SQL defaults: nulls last ascending, first descending.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_index
from starwright.functions.numbers import exact_mean_rounded
from starwright.functions.text import case_label
from starwright.operators.aggregate import nearest_rank_quantiles
from starwright.operators.keys import materialize
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, sized_broadcast

REVENUE = "decimal(28,2)"


def _dim(df: DataFrame, broadcast_rows: int) -> DataFrame:
    return sized_broadcast(df, broadcast_rows)


def _asc(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def sales_by_month(fact_sales: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue per calendar year and month, in time order."""
    per_day = fact_sales.groupBy("date_id").agg(F.sum("price").alias("s"))
    t = _dim(dim_time.select("date_id", "year", "month"), broadcast_rows)
    out = per_day.join(t, "date_id").groupBy("year", "month").agg(F.sum("s").cast(REVENUE).alias("total_sales"))
    return out.orderBy(*_asc("year", "month"))


def sales_by_model(fact_sales: DataFrame, dim_car: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Revenue per make and model, highest first."""
    per_car = fact_sales.groupBy("car_id").agg(F.sum("price").alias("s"))
    c = _dim(dim_car.select("car_id", "company", "model"), broadcast_rows)
    out = per_car.join(c, "car_id").groupBy("company", "model").agg(F.sum("s").cast(REVENUE).alias("total_sales"))
    return out.orderBy(F.col("total_sales").desc_nulls_first(), *_asc("company", "model"))


def sales_count_by_region(fact_sales: DataFrame, dim_dealer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sales (rows with a customer) per dealer region, most first."""
    per_dealer = fact_sales.groupBy("dealer_no").agg(F.count("customer_id").alias("n"))
    d = _dim(dim_dealer.select("dealer_no", "dealer_region"), broadcast_rows)
    out = per_dealer.join(d, "dealer_no").groupBy("dealer_region").agg(F.sum("n").cast("bigint").alias("count_sales"))
    return out.orderBy(F.col("count_sales").desc_nulls_first(), *_asc("dealer_region"))


def sales_by_income_category(fact_sales: DataFrame, dim_customer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sales per income band (null band is a group), most first, counted as ``int``."""
    per_customer = fact_sales.groupBy("customer_id").agg(F.count("sale_id").alias("n"))
    c = _dim(dim_customer.select("customer_id", "income_category"), broadcast_rows)
    out = per_customer.join(c, "customer_id").groupBy("income_category").agg(F.sum("n").cast("int").alias("sales"))
    return out.orderBy(F.col("sales").desc_nulls_first(), *_asc("income_category"))


def dealer_activity_by_region(fact_dealers: DataFrame) -> DataFrame:
    """Rows of the dealer fact per region: sales, not distinct dealers."""
    return fact_dealers.groupBy("dealer_region").agg(F.count(F.lit(1)).alias("cantidad")).select("cantidad", "dealer_region")


def customers_by_region_gender(fact_dealers: DataFrame, dim_customer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Purchases per dealer region and customer gender, sorted by both."""
    per = fact_dealers.groupBy("dealer_region", "customer_id").agg(F.count("customer_id").alias("n"))
    c = _dim(dim_customer.select("customer_id", "gender"), broadcast_rows)
    out = per.join(c, "customer_id").groupBy("dealer_region", "gender").agg(F.sum("n").cast("bigint").alias("count"))
    return out.orderBy(*_asc("dealer_region", "gender"))


def avg_income_by_gender(fact_customer_activity: DataFrame, male_code: str = "M") -> DataFrame:
    """Purchase-weighted mean income per stored gender code, rounded, labelled in Spanish.

    Groups are formed on the stored code first and labelled afterwards, so two
    codes may share a label; ``male_code='m'`` labels every group femenino.
    """
    g = fact_customer_activity.groupBy("gender").agg(
        F.sum("annual_income").alias("total"), F.count("annual_income").alias("n")
    )
    return g.select(
        case_label(F.col("gender") == F.lit(male_code), "masculino", "femenino").alias("gender"),
        exact_mean_rounded("total", "n").alias("avg_income"),
    )


def activity_by_year(fact_customer_activity: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Customer activities per year and activity type."""
    per = fact_customer_activity.groupBy("date_id", "activity_type").agg(F.count("activity_cust_id").alias("n"))
    t = _dim(dim_time.select("date_id", "year"), broadcast_rows)
    return per.join(t, "date_id").groupBy("year", "activity_type").agg(F.sum("n").cast("bigint").alias("cantidad"))


def cars_by_company(fact_cars: DataFrame) -> DataFrame:
    """Units sold per make."""
    return fact_cars.groupBy("company").agg(F.count(F.lit(1)).alias("count"))


def _cars_by_company_day(fact_cars: DataFrame, dim_time: DataFrame, attrs: list[str], broadcast_rows: int) -> DataFrame:
    per = fact_cars.groupBy("company", "date_id").agg(F.count(F.lit(1)).alias("n"))
    t = _dim(dim_time.select("date_id", *attrs), broadcast_rows)
    return per.join(t, "date_id").groupBy("company", *attrs).agg(F.sum("n").cast("bigint").alias("count"))


def cars_by_company_month(fact_cars: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Units sold per make, year and month, sorted by all three."""
    out = _cars_by_company_day(fact_cars, dim_time, ["year", "month"], broadcast_rows)
    return out.orderBy(*_asc("company", "year", "month"))


def high_volume_companies(
    fact_cars: DataFrame, dim_time: DataFrame, threshold: int = 500, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Make-years with strictly more than ``threshold`` units, sorted by make and year."""
    out = _cars_by_company_day(fact_cars, dim_time, ["year"], broadcast_rows)
    return out.where(F.col("count") > F.lit(threshold)).orderBy(*_asc("company", "year"))


# ---------------------------------------------------------------- analytics


def revenue_rollup(
    fact_sales: DataFrame, dim_dealer: DataFrame, dim_car: DataFrame, dim_time: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Revenue and sales by region, make and year, with subtotals (levels 1-2) and a grand total (3)."""
    j = (
        fact_sales.join(_dim(dim_dealer.select("dealer_no", "dealer_region"), broadcast_rows), "dealer_no")
        .join(_dim(dim_time.select("date_id", "year"), broadcast_rows), "date_id")
        .join(_dim(dim_car.select("car_id", "company"), broadcast_rows), "car_id")
    )
    # Only the finest groups are copied for the subtotals.
    finest = j.groupBy("dealer_region", "company", "year").agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"))
    r = finest.rollup("dealer_region", "company", "year").agg(
        F.sum("s").cast(REVENUE).alias("revenue"),
        F.sum("n").cast("bigint").alias("sales"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "dealer_region", "company", "year", "revenue", "sales")


def _monthly_revenue(fact_sales: DataFrame, dim_time: DataFrame, broadcast_rows: int, extra=()) -> DataFrame:
    per = fact_sales.groupBy("date_id", *extra).agg(F.sum("price").alias("s"))
    t = _dim(dim_time.select("date_id", "year", "month"), broadcast_rows)
    j = per.join(t, "date_id").where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return j.groupBy(*extra, "year", "month").agg(F.sum("s").cast(REVENUE).alias("revenue"))


def monthly_revenue_growth(fact_sales: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Monthly revenue, the previous calendar month's revenue and the relative change."""
    m = _monthly_revenue(fact_sales, dim_time, broadcast_rows).withColumn("_i", month_index("year", "month"))
    prev = m.select((F.col("_i") + 1).alias("_i"), F.col("revenue").alias("prev_revenue"))
    j = m.join(prev, "_i", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return j.select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def rolling_revenue_3m(
    fact_sales: DataFrame, dim_car: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per make, monthly revenue and the sum over that month and the two calendar months before."""
    sales = fact_sales.join(_dim(dim_car.select("car_id", "company"), broadcast_rows), "car_id")
    m = _monthly_revenue(sales, dim_time, broadcast_rows, extra=["company"]).withColumn("_i", month_index("year", "month"))
    # A range frame over the calendar month index: months without sales add nothing.
    w = Window.partitionBy("company").orderBy("_i").rangeBetween(-2, 0)
    return m.select("company", "year", "month", "revenue", F.sum("revenue").over(w).cast(REVENUE).alias("revenue_3m"))


def dealer_rank_by_region(fact_sales: DataFrame, dim_dealer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Dealers ranked by revenue within their region; ties share a rank."""
    per = fact_sales.groupBy("dealer_no").agg(F.sum("price").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("sales"))
    j = per.join(_dim(dim_dealer, broadcast_rows), "dealer_no")
    w = Window.partitionBy("dealer_region").orderBy(F.col("revenue").desc_nulls_last())
    return j.select(
        "dealer_no", "dealer_name", "dealer_region", "revenue", "sales", F.rank().over(w).cast("int").alias("region_rank")
    )


def top_models_per_year(
    fact_cars: DataFrame, dim_time: DataFrame, top: int = 5, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The ``top`` best-selling make and model pairs of each year by units, ties at the cut kept."""
    per = fact_cars.groupBy("date_id", "company", "model").agg(F.count(F.lit(1)).alias("n"))
    t = _dim(dim_time.select("date_id", "year"), broadcast_rows)
    units = (
        per.join(t, "date_id").where(F.col("year").isNotNull())
        .groupBy("year", "company", "model").agg(F.sum("n").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("year").orderBy(F.col("units").desc())
    ranked = units.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def revenue_share_by_region(
    fact_sales: DataFrame, dim_dealer: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each region's revenue and share of its year's total revenue."""
    per = fact_sales.groupBy("dealer_no", "date_id").agg(F.sum("price").alias("s"))
    j = (
        per.join(_dim(dim_dealer.select("dealer_no", "dealer_region"), broadcast_rows), "dealer_no")
        .join(_dim(dim_time.select("date_id", "year"), broadcast_rows), "date_id")
        .where(F.col("year").isNotNull())
    )
    g = j.groupBy("year", "dealer_region").agg(F.sum("s").cast(REVENUE).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return g.select("year", "dealer_region", "revenue", share.alias("share"))


def customer_lifetime_summary(
    fact_sales: DataFrame, dim_customer: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per document number: purchases, spend, first and last purchase date, repeat buyer."""
    j = (
        fact_sales.join(_dim(dim_time.select("date_id", "date"), broadcast_rows), "date_id")
        .join(_dim(dim_customer.select("customer_id", "document_number"), broadcast_rows), "customer_id")
    )
    g = j.groupBy("document_number").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("price").cast(REVENUE).alias("total_spend"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.withColumn("repeat_buyer", F.col("purchases") >= 2)


def new_vs_returning_by_month(
    fact_customer_activity: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per month, active customers split into first-time and returning buyers."""
    per = fact_customer_activity.select("document_number", "date_id").distinct()
    # Calendar parts come from the date itself, as a day's stored year or month may be missing.
    dated = dim_time.where("date IS NOT NULL").select("date_id", F.year("date").alias("year"), F.month("date").alias("month"))
    active = (
        per.join(_dim(dated, broadcast_rows), "date_id")
        .select("document_number", "year", "month", month_index("year", "month").alias("_i")).distinct()
    )
    first = active.groupBy("document_number").agg(F.min("_i").alias("_first"))
    j = active.join(first, "document_number")
    g = j.groupBy("year", "month").agg(
        F.count_distinct("document_number").alias("customers"),
        F.count_distinct(F.when(F.col("_i") == F.col("_first"), F.col("document_number"))).alias("new_customers"),
    )
    return g.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def make_switching_matrix(
    fact_customer_activity: DataFrame, dim_car: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """How often a customer's purchase of one make is followed by each make at the next purchase.

    An ambiguous car ident repeats a sale, so equal purchases on one day count
    once. ``share`` is relative to all follow-up purchases after ``from_company``.
    """
    days = dim_time.where("date IS NOT NULL").select("date_id", "date")
    purchases = (
        fact_customer_activity.select("document_number", "car_id", "date_id")
        .join(_dim(days, broadcast_rows), "date_id")
        .join(_dim(dim_car.select("car_id", "car_ident", "company"), broadcast_rows), "car_id")
        .select("document_number", "date", "car_ident", "company").distinct()
    )
    in_order = Window.partitionBy("document_number").orderBy(
        "date", F.col("car_ident").asc_nulls_last(), F.col("company").asc_nulls_last()
    )
    # A struct tells a next purchase of no known make from no next purchase.
    pairs = purchases.select(
        F.col("company").alias("from_company"), F.lead(F.struct("company")).over(in_order).alias("_next")
    ).where("_next IS NOT NULL")
    counts = pairs.groupBy("from_company", F.col("_next.company").alias("to_company")).agg(F.count(F.lit(1)).alias("purchases"))
    share = F.col("purchases") / F.sum("purchases").over(Window.partitionBy("from_company"))
    return counts.withColumn("share", share)


def price_quantiles_by_company(fact_sales: DataFrame, dim_car: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Exact nearest-rank price distribution per make: n, min, median, p90, max."""
    j = fact_sales.join(_dim(dim_car.select("car_id", "company"), broadcast_rows), "car_id")
    q = nearest_rank_quantiles(j, ["company"], "price", {"median_price": Fraction(1, 2), "p90_price": Fraction(9, 10)})
    return q.select("company", "n", "min_price", "median_price", "p90_price", "max_price")


def income_band_by_region_pivot(
    fact_sales: DataFrame, dim_customer: DataFrame, dim_dealer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Sales by dealer region (rows) and income band (columns); unknown bands in no_band."""
    j = (
        fact_sales.join(_dim(dim_dealer.select("dealer_no", "dealer_region"), broadcast_rows), "dealer_no")
        .join(_dim(dim_customer.select("customer_id", "income_category"), broadcast_rows), "customer_id")
    )
    bands = {"low": "Low", "medium": "Medium", "high": "High", "very_high": "Very High", "top": "Top"}
    cat = F.col("income_category")
    aggs = [F.count(F.when(cat == F.lit(v), 1)).alias(k) for k, v in bands.items()]
    aggs.append(F.count(F.when(cat.isNull() | ~cat.isin(*bands.values()), 1)).alias("no_band"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return j.groupBy("dealer_region").agg(*aggs)


def dealers_per_region(fact_dealers: DataFrame) -> DataFrame:
    """Distinct dealer names and sales per region (the count the original report's comment meant)."""
    per = fact_dealers.groupBy("dealer_region", "dealer_name").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("dealer_region").agg(
        F.count("dealer_name").alias("dealers"), F.sum("n").cast("bigint").alias("sales")
    )


def distinct_customers_by_region_gender(
    fact_dealers: DataFrame, dim_customer: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Distinct customers (document numbers) and purchases per dealer region and gender."""
    per = fact_dealers.groupBy("dealer_region", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(_dim(dim_customer.select("customer_id", "gender", "document_number"), broadcast_rows), "customer_id")
    g = j.groupBy("dealer_region", "gender").agg(
        F.count_distinct("document_number").alias("customers"), F.sum("n").cast("bigint").alias("purchases")
    )
    return g.orderBy(*_asc("dealer_region", "gender"))


def approx_distinct_customers_by_region(
    fact_dealers: DataFrame, dim_customer: DataFrame, rsd: float = 0.01, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """HyperLogLog++ estimate of distinct document numbers per dealer region.

    The sketch is merged across tasks, so no task sees a whole region; with
    ``rsd=0.01`` an estimate is far inside a 5 % relative error.
    """
    per = fact_dealers.select("dealer_region", "customer_id").distinct()
    j = per.join(_dim(dim_customer.select("customer_id", "document_number"), broadcast_rows), "customer_id")
    return j.groupBy("dealer_region").agg(
        F.approx_count_distinct("document_number", rsd).cast("double").alias("approx_customers")
    )


def approx_price_quantiles_by_model(
    fact_sales: DataFrame, dim_car: DataFrame, accuracy: int = 10_000, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Median and 90th percentile price per make and model from mergeable quantile sketches.

    ``percentile_approx`` returns one of the group's values with a rank error
    of at most ``n / accuracy``.
    """
    j = fact_sales.select("car_id", "price").join(_dim(dim_car.select("car_id", "company", "model"), broadcast_rows), "car_id")
    g = j.groupBy("company", "model").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "company", "model", "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("approx_median"),
        F.col("_q")[1].cast("decimal(18,2)").alias("approx_p90"),
    )


def approx_top_models(fact_cars: DataFrame, share: float = 0.01) -> DataFrame:
    """Make and model pairs holding at least ``share`` of all units, with their units.

    The per-pair counts are exact partial aggregates merged across tasks,
    which in Spark is cheaper than a frequency sketch and meets any error
    bound. The total is a single count, used as a literal.
    """
    total = fact_cars.count()
    per = fact_cars.groupBy("company", "model").agg(F.count(F.lit(1)).alias("units"))
    return per.where(F.col("units") >= F.lit(total * share)).select(
        "company", "model", F.col("units").cast("double").alias("est_units")
    )


def price_outliers_by_model(
    fact_sales: DataFrame, dim_car: DataFrame, k: str = "3", broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Sales priced below q1 - k*iqr or above q3 + k*iqr of their make and model."""
    car = _dim(dim_car.select("car_id", "company", "model"), broadcast_rows)
    sales = fact_sales.select("sale_id", "car_id", "price").join(car, "car_id")
    q = nearest_rank_quantiles(sales, ["company", "model"], "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)})
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(
        F.col("company").alias("_c"), F.col("model").alias("_m"), "q1", "q3",
        (F.col("q1") - F.lit(Decimal(k)) * iqr).alias("_lo"), (F.col("q3") + F.lit(Decimal(k)) * iqr).alias("_hi"),
    )
    # Stored, as both the size check and the join read them.
    bounds = sized_broadcast(materialize(bounds), broadcast_rows)
    j = sales.join(bounds, sales["company"].eqNullSafe(bounds["_c"]) & sales["model"].eqNullSafe(bounds["_m"]))
    return j.where((F.col("price") < F.col("_lo")) | (F.col("price") > F.col("_hi"))).select(
        "sale_id", "company", "model", "price", "q1", "q3"
    )
