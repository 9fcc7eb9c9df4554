"""Models over the warehouse: sale price, monthly units forecast, customer segments.

All fitting runs in Spark: the price model and the segments use Spark ML
pipelines (distributed optimisers over DataFrames), and the forecast fits one
least-squares trend per make from five aggregated sums, so no group is ever
collected into one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import month_index
from starwright.operators.keys import materialize
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, sized_broadcast

PRICE_FEATURES = ["company", "model", "engine", "transmission", "color", "body_style"]


def priced_sales(fact_sales: DataFrame, dim_car: DataFrame, dim_time: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every sale joined to its car attributes and sale year."""
    return (
        fact_sales.select("sale_id", "car_id", "date_id", "price")
        .join(sized_broadcast(dim_car.select("car_id", *PRICE_FEATURES), broadcast_rows), "car_id")
        .join(sized_broadcast(dim_time.select("date_id", "year"), broadcast_rows), "date_id")
    )


def price_pipeline() -> Pipeline:
    """Indexed and one-hot car attributes plus the year, linear in log price.

    A missing year counts as the mean year and is marked by a feature of its own.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in PRICE_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in PRICE_FEATURES], outputCols=[f"{c}_oh" for c in PRICE_FEATURES])
    years = Imputer(inputCols=["_known_year"], outputCols=["_year"], strategy="mean")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in PRICE_FEATURES] + ["_year", "_no_year"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="_log_price", regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, years, assembler, regression])


def _prepare(df: DataFrame) -> DataFrame:
    filled = df.fillna("(none)", subset=PRICE_FEATURES)
    return filled.withColumns({
        "_known_year": F.col("year").cast("double"),
        "_no_year": F.col("year").isNull().cast("double"),
        "_log_price": F.log(F.col("price").cast("double")),
    })


def fit_price_model(sales: DataFrame, holdout_every: int = 5) -> PipelineModel:
    """Fit on sales whose sale_id is not divisible by ``holdout_every``."""
    train = _prepare(sales).where((F.col("sale_id") % holdout_every != 0) & (F.col("price") > 0))
    return price_pipeline().fit(train)


def score_prices(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """sale_id and predicted_price for every sale."""
    scored = model.transform(_prepare(sales))
    return scored.select("sale_id", F.exp(F.col("prediction")).cast("double").alias("predicted_price"))


def mape(scored: DataFrame, sales: DataFrame, holdout_every: int = 5) -> dict[str, float]:
    """Mean absolute percentage error on held-out sales, for the model and for the training mean."""
    train_mean = sales.where(F.col("sale_id") % holdout_every != 0).agg(F.avg(F.col("price").cast("double"))).first()[0]
    held = scored.join(sales.select("sale_id", "price"), "sale_id").where(
        (F.col("sale_id") % holdout_every == 0) & (F.col("price") != 0)
    )
    price = F.col("price").cast("double")
    row = held.agg(
        F.avg(F.abs(F.col("predicted_price") - price) / F.abs(price)).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - price) / F.abs(price)).alias("mean"),
    ).first()
    return {"model": row["model"], "mean": row["mean"]}


def monthly_sales_forecast(
    fact_cars: DataFrame, dim_time: DataFrame, horizon: int = 3, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Units per make for the ``horizon`` months after the last month in the warehouse.

    Each make gets a least-squares trend over all months of the warehouse, from
    the first to the last, and for each calendar month its mean distance from the
    trend. Months without sales count as zero units. Everything is fitted from
    aggregated sums; forecasts are floored at zero.
    """
    per = fact_cars.groupBy("company", "date_id").agg(F.count(F.lit(1)).alias("n"))
    t = sized_broadcast(dim_time.select("date_id", "year", "month"), broadcast_rows)
    monthly = (
        per.join(t, "date_id").where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("company", month_index("year", "month").alias("m")).agg(F.sum("n").alias("units"))
    )
    first, last = monthly.agg(F.min("m"), F.max("m")).first()
    if last is None:
        return monthly.sparkSession.createDataFrame([], "company string, year int, month int, forecast_units double")
    # Sums over all months; those without sales add nothing to the sums of units.
    months = range(last - first + 1)
    k, sx, sxx = float(len(months)), float(sum(months)), float(sum(i * i for i in months))
    x = F.col("m") - F.lit(first)
    fit = monthly.groupBy("company").agg(F.sum("units").alias("sy"), F.sum(x * F.col("units")).alias("sxy"))
    spread = k * sxx - sx * sx
    slope = (F.lit(k) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(spread) if spread else F.lit(0.0)
    trend = fit.select("company", slope.alias("b"), ((F.col("sy") - slope * F.lit(sx)) / F.lit(k)).alias("a"))
    season = monthly.groupBy(F.col("company").alias("_make"), (F.col("m") % 12).alias("_season")).agg(F.sum("units").alias("season_units"))
    # One row for each month to forecast: how often its calendar month has occurred, and when on average.
    ahead = []
    for m in range(last + 1, last + 1 + horizon):
        same = [i for i in months if (first + i) % 12 == m % 12]
        ahead.append((m, len(same), sum(same) / max(len(same), 1)))
    future = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(n).alias("n"), F.lit(mean).alias("mean")) for m, n, mean in ahead]))
    joined = trend.select("company", "a", "b", future.alias("to")).select("company", "a", "b", "to.*").join(
        season, F.col("company").eqNullSafe(F.col("_make")) & (F.col("m") % 12 == F.col("_season")), "left"
    )
    usual = F.col("a") + F.col("b") * F.col("mean")
    seasonal = F.when(F.col("n") > 0, F.coalesce("season_units", F.lit(0)) / F.greatest("n", F.lit(1)) - usual).otherwise(F.lit(0.0))
    return joined.select(
        "company",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.greatest(F.col("a") + F.col("b") * x + seasonal, F.lit(0.0)).alias("forecast_units"),
    )


def customer_features(
    fact_sales: DataFrame, dim_customer: DataFrame, dim_car: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per document number: income, spend, purchases and most bought body style."""
    cust = dim_customer.select("customer_id", "document_number", "annual_income")
    j = fact_sales.join(sized_broadcast(cust, broadcast_rows), "customer_id").join(
        sized_broadcast(dim_car.select("car_id", "body_style"), broadcast_rows), "car_id"
    ).where(F.col("document_number").isNotNull())
    styles = j.groupBy("document_number", "body_style").agg(F.count(F.lit(1)).alias("n"))
    preferred = styles.groupBy("document_number").agg(
        F.min_by("body_style", F.struct(-F.col("n"), F.col("body_style"))).alias("preferred_body_style")
    )
    totals = j.groupBy("document_number").agg(
        F.max("annual_income").cast("double").alias("income"),
        F.sum("price").cast("double").alias("spend"),
        F.count(F.lit(1)).cast("double").alias("purchases"),
    )
    return totals.join(preferred, "document_number")


def customer_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments over scaled income, spend, purchases and the preferred body style.

    The features are stored first, as each step of the fit reads them again.
    """
    prepared = materialize(features.fillna({"income": 0.0, "preferred_body_style": "(none)"}))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="preferred_body_style", outputCol="_style_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_style_ix"], outputCols=["_style_oh"]),
        VectorAssembler(inputCols=["income", "spend", "purchases"], outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_scaled", "_style_oh"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "document_number", F.col("segment").cast("int"), "income", "spend", "purchases", "preferred_body_style"
    )
