"""Learned analyses: behavioural customer clusters, next year's sales
forecast and repeat-purchase propensity.

Features are built with DataFrame aggregations; models are Spark ML
estimators, so training data stays distributed and only model parameters
(cluster centres, coefficients) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, pct
from tillroll.functions.ranking import with_grand_total
from tillroll.operators.kpis import time_frame_filter
from tillroll.session import checkpoint_root

#: Groups of categories whose shares describe what a customer buys.
MIX = 32


def _signed_log(c: F.Column) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


def customer_features(sales: DataFrame, as_of: F.Column | None = None) -> DataFrame:
    """Per identified customer: recency_days (to ``as_of``, default the day
    after the last sale in the data), frequency, monetary, average order
    value, shops visited and the share of spend in each of ``MIX`` groups of
    categories, chosen by a hash of the label."""
    known = sales.filter(F.col("customer_id").isNotNull())
    if as_of is None:
        as_of = F.date_add(known.select(F.to_date(F.max("sold_at"))).scalar(), 1)
    group = F.pmod(F.xxhash64("category"), F.lit(MIX))
    spent = [F.coalesce(F.sum(F.when(group == i, F.col("amount"))), F.lit(0)).cast("double") for i in range(MIX)]
    base = known.groupBy("customer_id").agg(
        F.date_diff(as_of, F.to_date(F.max("sold_at"))).alias("recency_days"),
        F.count_distinct("receipt_id").alias("frequency"),
        F.sum("amount").cast("double").alias("monetary"),
        F.count_distinct("shop_id").alias("shops"),
    )
    mix = known.groupBy("customer_id").agg(F.array(*spent).alias("spent"))
    total = F.aggregate("spent", F.lit(0.0), lambda sum_, x: sum_ + F.abs(x))
    shares = F.transform("spent", lambda x: F.coalesce(F.try_divide(x, F.col("total")), F.lit(0.0)))
    mix = mix.withColumn("total", total).select("customer_id", shares.alias("mix"))
    return base.join(mix, "customer_id").withColumn("aov", F.col("monetary") / F.col("frequency"))


def customer_cluster_segments(sales: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Behavioural clusters of customers (k-means on standardised recency,
    frequency, spend, order value, shops and category mix)."""
    checkpoint_root(sales.sparkSession)
    prepared = customer_features(sales).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _signed_log(F.col("recency_days").cast("double")).alias("f_recency"),
        _signed_log(F.col("frequency").cast("double")).alias("f_frequency"),
        _signed_log(F.col("monetary")).alias("f_monetary"),
        _signed_log(F.col("aov")).alias("f_aov"),
        F.col("shops").cast("double").alias("f_shops"),
        array_to_vector("mix").alias("f_mix"),
    )
    # The model passes over the features many times; they are built once.
    prepared = prepared.checkpoint()
    inputs = ["f_recency", "f_frequency", "f_monetary", "f_aov", "f_shops", "f_mix"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "recency_days", "frequency",
        F.col("monetary").cast(MONEY).alias("monetary"),
    )


def category_monthly_series(sales: DataFrame) -> DataFrame:
    """(category, year, month, days, sales) for every category and every month
    from the first to the last sale, 0 where a category sold nothing.  ``days``
    is how much of the month the data covers."""
    daily = sales.groupBy("category", F.to_date("sold_at").alias("day")).agg(F.sum("amount").alias("sales"))
    month_start = F.trunc("day", "month")
    monthly = daily.groupBy("category", month_start.alias("month_start")).agg(F.sum("sales").alias("sales"))
    span = F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))
    months = F.sequence(F.trunc("span.lo", "month"), F.col("span.hi"), F.expr("INTERVAL 1 MONTH"))
    calendar = with_grand_total(monthly.select("category").distinct(), span, "span", source=daily)
    last_day = F.least(F.last_day("month_start"), F.col("span.hi"))
    return (
        calendar.select("category", "span", F.explode(months).alias("month_start"))
        .join(monthly, ["category", "month_start"], "left")
        .select(
            "category",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            (F.date_diff(last_day, F.greatest("month_start", "span.lo")) + 1).alias("days"),
            F.coalesce("sales", F.lit(0)).cast("double").alias("sales"),
        )
    )


def next_year_sales_forecast(sales: DataFrame) -> DataFrame:
    """Monthly sales forecast per category for the year after the last sale.

    All months count, by the days they cover.  A month's season is its sales per
    day against the category's mean.  A year's level is its sales per day with
    the season taken out; a least-squares line through the levels, weighted by
    days, gives the next year's level.  With a single year the level stays."""
    series = category_monthly_series(sales)
    category = Window.partitionBy("category")
    seasons = (
        series.groupBy("category", "month")
        .agg(F.sum("sales").alias("_s"), F.sum("days").alias("_d"))
        .withColumn("_mean", F.try_divide(F.sum("_s").over(category), F.sum("_d").over(category)))
        .select("category", "month", F.coalesce(F.try_divide(F.col("_s") / F.col("_d"), "_mean"), F.lit(1.0)).alias("season"))
    )
    levels = (
        series.join(seasons, ["category", "month"])
        .groupBy("category", "year")
        .agg(F.sum("days").alias("w"), F.try_divide(F.sum("sales"), F.sum(F.col("days") * F.col("season"))).alias("y"))
        .where("y is not null")
        .withColumn("x", F.col("year") - F.max("year").over(category) - 1)
    )
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    sums = levels.groupBy("category").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
    )
    # The line's value at x = 0, the next year.
    slope = F.coalesce(
        F.try_divide(F.expr("n * sxy - sx * sy"), F.expr("cast(n * sxx - sx * sx as double)")), F.lit(0.0)
    )
    level = sums.select("category", F.greatest((F.col("sy") - slope * F.col("sx")) / F.col("n"), F.lit(0.0)).alias("level"))
    last_year = with_grand_total(series, F.max("year"), "_last").where("year = _last")
    ahead = with_grand_total(level, F.max("year") + 1, "next_year", source=series).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    start = F.make_date("next_year", "month", F.lit(1))
    forecast = F.col("level") * F.coalesce("season", F.lit(1.0)) * F.dayofmonth(F.last_day(start))
    return (
        ahead.join(seasons, ["category", "month"], "left")
        .join(last_year.select("category", "month", F.col("sales").alias("last_year_sales")), ["category", "month"], "left")
        .select(
            "category",
            F.date_format(start, "yyyy-MM").alias("year_month"),
            forecast.cast(MONEY).alias("forecast_sales"),
            F.col("last_year_sales").cast(MONEY).alias("last_year_sales"),
        )
        .withColumn("growth_pct", pct(F.col("forecast_sales") - F.col("last_year_sales"), F.col("last_year_sales")))
    )


def propensity_features(sales: DataFrame, members: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Features of each customer with a receipt in the year before
    ``cutoff``, from sales lines before ``cutoff`` and the member table."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    history = sales.filter(F.col("customer_id").isNotNull() & (F.col("sold_at") < cut))
    receipts = history.groupBy("customer_id", "receipt_id", "sold_at").agg(F.sum("amount").alias("value"))
    days_before = F.date_diff(F.lit(cutoff.date()), F.to_date("sold_at"))
    feats = receipts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(days_before <= 365).alias("orders_365"),
        F.count_if(days_before <= 180).alias("orders_180"),
        F.count_if(days_before <= 90).alias("orders_90"),
        F.min(days_before).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.sum("value").cast("double").alias("spend"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
    )
    breadth = history.groupBy("customer_id").agg(
        F.count_distinct("shop_id").alias("shops"), F.count_distinct("category").alias("categories")
    )
    registered = members.select(
        "customer_id",
        F.lit(1.0).alias("is_member"),
        F.when(F.col("registered_at") < cut, 1.0).otherwise(0.0).alias("registered"),
    )
    return (
        feats.filter(F.col("orders_365") > 0)
        .join(breadth, "customer_id")
        .join(registered, "customer_id", "left")
        .fillna(0.0, ["is_member", "registered"])
    )


PROPENSITY_INPUTS = (
    "orders",
    "orders_365",
    "orders_180",
    "orders_90",
    "recency_days",
    "tenure_days",
    "spend",
    "avg_value",
    "shops",
    "categories",
    "is_member",
    "registered",
)


def repeat_purchase_propensity(
    sales: DataFrame,
    members: DataFrame,
    cutoff: str = "2024-01-01",
    horizon_end: str = "2024-07-01",
) -> DataFrame:
    """Score in [0, 1] of each customer who bought in the year before
    ``cutoff`` buying again in [cutoff, horizon_end).

    Features use only sales before ``cutoff``; a logistic regression is
    trained on customers with an even customer_id and scores everyone, so
    the odd ids are a held-out check."""
    cut = dt.datetime.fromisoformat(cutoff)
    features = propensity_features(sales, members, cut)
    buyers = (
        time_frame_filter(sales, cutoff, horizon_end)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    data = features.join(buyers, "customer_id", "left").fillna(0.0, ["label"])
    transformed = [
        _signed_log(F.col(c).cast("double")).alias(c) for c in PROPENSITY_INPUTS
    ]
    checkpoint_root(sales.sparkSession)
    data = data.select("customer_id", "label", *transformed).checkpoint()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROPENSITY_INPUTS), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(data.filter(F.col("customer_id") % 2 == 0))
    return model.transform(data).select(
        "customer_id", vector_to_array("probability")[1].alias("score")
    )


