"""Customers and repeat purchases in any time frame, from stored daily summaries.

A day's summary keeps the customers whose hash lies below a rate that leaves
about ``SIZE`` of them, with their number of receipts.  The same customers are
kept on every day whose rate allows it, so summaries of several days can be
merged: below the smallest of their rates they hold every customer.  Counts
divided by that rate estimate the whole; below ``SIZE`` customers they are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import pct
from tillroll.plans.sales_lines import over_sales_lines

#: Customers kept of a day, about; the standard error of a count is one over its root, 0.8%.
SIZE = 16_384

Frames = Sequence[tuple[dt.date, dt.date]]


def thinned(rows: DataFrame, by: str, size: int) -> DataFrame:
    """``rows`` of (``by``, ``draw``, ``rate``) cut to a rate that leaves about ``size`` of each group."""
    sizes = rows.groupBy(by).agg((size / F.count("*") * F.min("rate")).alias("_most"))
    lower = rows.join(sizes, by).withColumn("rate", F.least("rate", "_most"))
    return lower.where("draw < rate").drop("_most")


def daily_customers(sales: DataFrame, size: int = SIZE) -> DataFrame:
    """The summary of every day: ``sale_date``, ``draw`` (a customer's hash from 0 to 1), ``orders`` and ``rate``."""
    receipts = sales.where("customer_id IS NOT NULL").select(F.to_date("sold_at").alias("sale_date"), "customer_id", "receipt_id")
    draw = (F.shiftrightunsigned(F.xxhash64("customer_id"), 11) / F.lit(2.0**53)).alias("draw")
    daily = receipts.distinct().groupBy("sale_date", "customer_id").agg(F.count("*").alias("orders"))
    return thinned(daily.select("sale_date", draw, "orders", F.lit(1.0).alias("rate")), "sale_date", size)


def repeat_rate_in_frames(summaries: DataFrame, frames: Frames, size: int = SIZE) -> DataFrame:
    """Estimated customers and repeat purchase rate of each half-open frame [start, end).

    Days between two neighbouring bounds are merged once, and each frame then
    merges such spans, however many frames share them.
    """
    spark = summaries.sparkSession
    bounds = sorted({bound for frame in frames for bound in frame})
    spans = spark.createDataFrame(list(enumerate(zip(bounds, bounds[1:]))), "span int, days struct<first: date, after: date>")
    wanted = spark.createDataFrame([(a, b, list(range(bounds.index(a), bounds.index(b)))) for a, b in frames], "frame_start date, frame_end date, spans array<int>")
    dated = summaries.join(F.broadcast(spans), (F.col("sale_date") >= F.col("days.first")) & (F.col("sale_date") < F.col("days.after")))
    rates = dated.groupBy("span").agg(F.min("rate").alias("rate"))
    merged = dated.drop("rate").join(rates, "span").where("draw < rate").groupBy("span", "draw", "rate").agg(F.sum("orders").alias("orders"))
    small = thinned(merged, "span", size)
    parts = wanted.withColumn("span", F.explode("spans")).drop("spans")
    lowest = parts.join(small.groupBy("span").agg(F.min("rate").alias("rate")), "span").groupBy("frame_start", "frame_end").agg(F.min("rate").alias("rate"))
    key = ["frame_start", "frame_end"]
    customers = (
        parts.join(lowest, key).join(small.drop("rate"), "span").where("draw < rate").groupBy(*key, "rate", "draw").agg(F.sum("orders").alias("orders"))
    )
    found = customers.groupBy(*key).agg(
        (F.count("*") / F.min("rate")).alias("customers_estimate"), pct(F.count_if(F.col("orders") > 1), F.count("*")).alias("repeat_rate_pct")
    )
    return wanted.select(*key).join(found, key, "left").withColumn("customers_estimate", F.coalesce("customers_estimate", F.lit(0.0)))


REPEAT_RATE_ANY_FRAME_SQL = over_sales_lines("""
, days AS (
  SELECT sold_at::DATE AS sale_date, customer_id, count(DISTINCT receipt_id) AS orders
  FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY ALL),
bounds AS (SELECT unnest(generate_series(DATE '2022-01-15', DATE '2024-12-15', INTERVAL 1 MONTH))::DATE AS d),
frames AS (SELECT a.d AS frame_start, b.d AS frame_end FROM bounds a JOIN bounds b ON b.d > a.d),
c AS (
  SELECT frame_start, frame_end, customer_id, sum(orders) AS orders
  FROM frames JOIN days ON sale_date >= frame_start AND sale_date < frame_end GROUP BY ALL)
SELECT frame_start, frame_end, count(customer_id)::DOUBLE AS customers_estimate,
       100.0 * count(*) FILTER (WHERE orders > 1) / nullif(count(customer_id), 0) AS repeat_rate_pct
FROM frames LEFT JOIN c USING (frame_start, frame_end) GROUP BY ALL
""")
