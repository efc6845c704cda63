"""Customer segments and a revenue forecast learned from the landed sales.

Both start with a partially aggregated group-by that shrinks the fact to one
row per customer or per day; the models then train with Spark ML on that
small, distributed table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelark.functions.money import exact_sum
from lakelark.session import checkpointed
from lakelark.sources.lake import read_table

SEGMENTS = 4
SEED = 7
FORECAST_DAYS = 28


# -- RFM segments ------------------------------------------------------------------
def rfm_features(sales: DataFrame) -> DataFrame:
    """Per customer: days since the last sale (to the day after the newest sale),
    sales rows and total amount, over rows with a sale time."""
    dated = sales.where(F.col("time_id").isNotNull() & F.col("cust_id").isNotNull())
    per_customer = dated.groupBy("cust_id").agg(
        F.max(F.to_date("time_id")).alias("last_sale"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("amount_sold").alias("monetary"))
    as_of = F.date_add(dated.select(F.max(F.to_date("time_id"))).scalar(), 1)
    return per_customer.select(
        "cust_id", F.datediff(as_of, F.col("last_sale")).cast("bigint").alias("recency_days"),
        "frequency", "monetary")


def rfm_segments_of(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """K-means on standardised log recency, log frequency and signed-log spend.

    Segment numbers are ordered by mean spend, 0 being the highest-spending.
    """
    monetary = F.col("monetary").cast("double")
    x = features.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        (F.signum(monetary) * F.log1p(F.abs(monetary))).alias("m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features",
               predictionCol="cluster"),
    ])
    scored = pipeline.fit(x).transform(x).transform(checkpointed)
    # One row per cluster: ordering k clusters by spend needs a single small window.
    order = (scored.groupBy("cluster").agg(F.avg(monetary).alias("mean_spend"))
             .withColumn("segment", (F.row_number().over(
                 Window.orderBy(F.col("mean_spend").desc(), "cluster")) - 1).cast("int")))
    return (scored.join(F.broadcast(order.select("cluster", "segment")), "cluster")
            .select("cust_id", "recency_days", "frequency", "monetary", "segment"))


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers clustered by recency, frequency and monetary value of their sales."""
    return rfm_segments_of(rfm_features(read_table(spark, root, "sh_sales")))


# -- revenue forecast --------------------------------------------------------------
def daily_totals(sales: DataFrame, until: _dt.date | None = None) -> DataFrame:
    """Exact amount sold per sale day (days before ``until`` only, when given)."""
    dated = sales.where(F.col("time_id").isNotNull())
    daily = dated.groupBy(F.to_date("time_id").alias("sale_date")).agg(
        exact_sum("amount_sold").alias("total_sold"))
    return daily.where(F.col("sale_date") < F.lit(until)) if until else daily


def _calendar_features(df: DataFrame, origin: _dt.date) -> DataFrame:
    d = F.col("sale_date")
    return df.select("*", F.datediff(d, F.lit(origin)).cast("double").alias("t"),
                     (F.dayofweek(d) - 1).cast("double").alias("dow"),
                     (F.month(d) - 1).cast("double").alias("month"))


def fit_forecaster(history: DataFrame, origin: _dt.date):
    """A linear model of daily revenue: trend plus weekday and month effects."""
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow", "month"], outputCols=["dow_v", "month_v"],
                      dropLast=True),
        VectorAssembler(inputCols=["t", "dow_v", "month_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    train = _calendar_features(history, origin).withColumn(
        "label", F.col("total_sold").cast("double"))
    return pipeline.fit(train)


def forecast_days(model, spark: SparkSession, first: _dt.date, days: int,
                  origin: _dt.date) -> DataFrame:
    future = spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("sale_date"))
    return (model.transform(_calendar_features(future, origin))
            .select(F.col("sale_date").alias("forecast_date"),
                    F.col("prediction").alias("forecast_amount")))


def daily_revenue_forecast(spark: SparkSession, root: str,
                           days: int = FORECAST_DAYS) -> DataFrame:
    """Daily amount sold forecast for the days after the last landed batch.

    The history is every sale dated before the last batch's landing day;
    the forecast starts on that day.
    """
    sales = read_table(spark, root, "sh_sales")
    landed = sales.select(F.max("snapshot_date")).first()[0]
    history = daily_totals(sales, landed)
    origin = history.select(F.min("sale_date")).first()[0]
    model = fit_forecaster(history, origin)
    return forecast_days(model, spark, landed, days, origin)
