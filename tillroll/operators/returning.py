"""When customers come back: after rewards, and how long it takes.

A very frequent buyer can hold a large part of all receipts, so no window runs
over one customer's whole history.  The next purchase is looked for among the
customer's purchases of the same day, and from the last one of a day in the
customer's days, of which the calendar allows only so many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import pct
from tillroll.plans.sales_lines import over_sales_lines


def with_next_purchase(purchases: DataFrame) -> DataFrame:
    """``purchases``, one row for each customer and ``sold_at``, with the time of the next one as ``next_at``."""
    dated = purchases.withColumn("_day", F.to_date("sold_at"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("sold_at")
    within = dated.withColumn("next_at", F.lead("sold_at").over(in_day)).where("next_at IS NOT NULL")
    days = dated.groupBy("customer_id", "_day").agg(
        F.min("sold_at").alias("first"), F.max_by(F.struct(*purchases.columns), "sold_at").alias("last")
    )
    next_day = F.lead("first").over(Window.partitionBy("customer_id").orderBy("_day"))
    return within.drop("_day").unionByName(days.select("last.*", next_day.alias("next_at")))


def reward_return_rate(
    sales: DataFrame, members: DataFrame, entries: DataFrame, start="2022-01-01", end="2024-10-01", days: int = 90
) -> DataFrame:
    """How often registered customers buy again within ``days``, after purchases with and without a redeemed reward.

    Purchases are receipts in [start, end) of customers who had registered by
    then; the next purchase may lie after ``end``.
    """
    redeemed = entries.where((F.lower(F.trim("kind")) == "redeem") & (F.col("points") > 0)).select("receipt_id").distinct()
    receipts = sales.where("customer_id IS NOT NULL").select("receipt_id", "customer_id", "sold_at").distinct()
    marked = receipts.join(redeemed.withColumn("redeemed", F.lit(True)), "receipt_id", "left")
    purchases = marked.groupBy("customer_id", "sold_at").agg(
        F.count("redeemed").alias("with_reward"), (F.count("*") - F.count("redeemed")).alias("without")
    )
    registered = members.select("customer_id", "registered_at")
    wait = F.col("next_at") - F.col("sold_at")
    kinds = F.array(
        F.struct(F.lit(True).alias("redeemed"), F.col("with_reward").alias("orders")),
        F.struct(F.lit(False).alias("redeemed"), F.col("without").alias("orders")),
    )
    return (
        with_next_purchase(purchases)
        .where((F.col("sold_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("sold_at") < F.lit(end).cast("timestamp_ntz")))
        .join(registered, "customer_id")
        .where("registered_at <= sold_at")
        .select(F.year("sold_at").alias("year"), (wait <= F.make_dt_interval(F.lit(days))).alias("back"), F.explode(kinds).alias("kind"))
        .groupBy("year", "kind.redeemed")
        .agg(F.sum("kind.orders").alias("orders"), F.coalesce(F.sum(F.when(F.col("back"), F.col("kind.orders"))), F.lit(0)).alias("returned"))
        .where("orders > 0")
        .withColumn("return_pct", pct("returned", "orders"))
    )


def next_purchase_curve(sales: DataFrame, as_of="2025-01-01 00:00:00") -> DataFrame:
    """Share of each segment's purchases still waiting for the customer's next one after every number of days.

    A survival curve by the product-limit method: purchases without a next one
    by ``as_of`` are at risk up to then and leave without counting as returned.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    receipts = sales.where(F.col("customer_id").isNotNull() & (F.col("sold_at") < end))
    purchases = (
        receipts.select("customer_id", "segment", "receipt_id", "sold_at")
        .distinct()
        .groupBy("customer_id", "segment", "sold_at")
        .agg(F.count("*").alias("receipts"))
    )
    wait = F.extract(F.lit("DAY"), F.coalesce("next_at", end) - F.col("sold_at"))
    # Of several receipts at one moment, all but the last are followed at once.
    waits = F.array(
        F.struct(wait.cast("int").alias("day"), F.lit(1).cast("long").alias("n"), F.col("next_at").isNotNull().alias("back")),
        F.struct(F.lit(0).alias("day"), (F.col("receipts") - 1).alias("n"), F.lit(True).alias("back")),
    )
    by_day = (
        with_next_purchase(purchases)
        .select("segment", F.explode(waits).alias("wait"))
        .groupBy("segment", "wait.day")
        .agg(F.sum("wait.n").alias("waits"), F.sum(F.when(F.col("wait.back"), F.col("wait.n")).otherwise(0)).alias("returned"))
    )
    # One row for each segment and day from here on.
    later = Window.partitionBy("segment").orderBy(F.desc("day"))
    so_far = Window.partitionBy("segment").orderBy("day")
    at_risk = by_day.withColumn("at_risk", F.sum("waits").over(later)).where("returned > 0")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select("segment", "day", "at_risk", "returned", (100 * staying).alias("waiting_pct"))


REWARD_RETURN_RATE_SQL = over_sales_lines("""
, r AS (SELECT DISTINCT receipt_id, customer_id, sold_at FROM sales_lines WHERE customer_id IS NOT NULL),
p AS (
  SELECT year(r.sold_at)::INT AS year,
         r.receipt_id IN (SELECT receipt_id FROM reward_entries
                          WHERE lower(trim(kind)) = 'redeem' AND points > 0 AND receipt_id IS NOT NULL) AS redeemed,
         EXISTS (SELECT 1 FROM r n WHERE n.customer_id = r.customer_id AND n.sold_at > r.sold_at
                 AND n.sold_at <= r.sold_at + INTERVAL 2160 HOUR) AS returned
  FROM r JOIN members m ON m.customer_id = r.customer_id AND m.registered_at <= r.sold_at
  WHERE r.sold_at >= '2022-01-01' AND r.sold_at < '2024-10-01')
SELECT year, redeemed, count(*) AS orders, count(*) FILTER (WHERE returned) AS returned,
       100.0 * count(*) FILTER (WHERE returned) / count(*) AS return_pct
FROM p GROUP BY ALL
""")

NEXT_PURCHASE_CURVE_SQL = over_sales_lines("""
, w AS (
  SELECT segment, lead(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at, receipt_id) AS next_at,
         (epoch_us(coalesce(next_at, TIMESTAMP '2025-01-01')) - epoch_us(sold_at)) // 86400000000 AS day
  FROM (SELECT DISTINCT receipt_id, customer_id, segment, sold_at FROM sales_lines
        WHERE customer_id IS NOT NULL AND sold_at < '2025-01-01')),
d AS (SELECT segment, day, count(*) AS waits, count(next_at) AS returned FROM w GROUP BY ALL),
r AS (SELECT *, sum(waits) OVER (PARTITION BY segment ORDER BY day DESC) AS at_risk FROM d)
SELECT segment, day::INT AS day, at_risk::BIGINT AS at_risk, returned,
       100 * product(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY day) AS waiting_pct
FROM r WHERE returned > 0
""")
