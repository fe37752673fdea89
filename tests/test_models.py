"""Learned analyses: held-out accuracy and output shape."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tillroll.operators import models
from tillroll.operators.kpis import time_frame_filter
from tillroll.plans.sales_lines import load_sales_lines
from tillroll.sources import PosTables


@pytest.fixture(scope="module")
def small(spark, data_dir):
    t = PosTables(spark, f"{data_dir}/sf0.01")
    return t, load_sales_lines(t)


def test_propensity_ranks_held_out_customers(small):
    tables, sales = small
    scores = models.repeat_purchase_propensity(sales, tables.members)
    buyers_2023 = time_frame_filter(sales, "2023-01-01", "2024-01-01").filter(F.col("customer_id").isNotNull())
    assert {r[0] for r in scores.select("customer_id").collect()} == {
        r[0] for r in buyers_2023.select("customer_id").distinct().collect()
    }
    label = (
        time_frame_filter(sales, "2024-01-01", "2024-07-01")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    held_out = scores.join(label, "customer_id", "left").fillna(0.0, ["label"]).filter(F.col("customer_id") % 2 == 1)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held_out)
    assert auc >= 0.65
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_clusters_cover_every_customer_once(small):
    _, sales = small
    rows = models.customer_cluster_segments(sales, k=4).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) == sales.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert {r.cluster for r in rows} <= set(range(4))


def test_forecast_beats_flat_average_on_a_held_out_year(small):
    _, sales = small
    train = sales.filter(F.col("sold_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    forecast = {(r.category, r.year_month): float(r.forecast_sales) for r in models.next_year_sales_forecast(train).collect()}
    assert {ym[:4] for _, ym in forecast} == {"2024"}
    actual = {
        (r.category, r.ym): float(r.s)
        for r in time_frame_filter(sales, "2024-01-01", "2025-01-01")
        .groupBy("category", F.date_format("sold_at", "yyyy-MM").alias("ym"))
        .agg(F.sum("amount").alias("s"))
        .collect()
    }
    history = {
        r.category: float(r.s) / 24
        for r in train.groupBy("category").agg(F.sum("amount").alias("s")).collect()
    }
    model_err = sum(abs(forecast.get(k, 0.0) - v) for k, v in actual.items())
    flat_err = sum(abs(history.get(k[0], 0.0) - v) for k, v in actual.items())
    assert model_err < flat_err
