"""Key performance indicators: order value, repeat purchase rate and the
per-period key metrics.

Measures that count distinct things (orders, customers) are recomputed at
each grain, never summed across groups, because one receipt spans
categories.  Per-customer measures are built in two levels: first per
(group, customer), then per group, which needs a single distinct count and
keeps anonymous sales (one large NULL-customer group) in partial
aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, money_sum, pct, ratio, year_month
from tillroll.functions.ranking import with_share
from tillroll.plans.sales_lines import over_sales_lines


def receipt_totals(sales: DataFrame) -> DataFrame:
    """One row per receipt: customer, shop, sale time, lines, units and value.

    The sales lines come partitioned by ``receipt_id``, so this rollup runs
    without a shuffle.
    """
    return sales.groupBy("receipt_id", "customer_id", "shop_id", "sold_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("amount").alias("order_value"),
    )


def time_frame_filter(sales: DataFrame, start=None, end=None, column: str = "sold_at") -> DataFrame:
    """Rows with ``start <= column < end``; either bound may be None (open).

    The comparison is on the raw column, so it reaches the Parquet scan of a
    written sales-line table.  When the frame still carries that table's
    ``sale_month`` partition column, the bounds are also stated on it, which
    prunes whole month folders.  (On the raw tables the bound stays above the
    pick of each receipt's latest state: filtering earlier could keep an
    out-of-frame receipt's older state.)"""
    out = sales
    prune = column == "sold_at" and "sale_month" in sales.columns
    if start is not None:
        out = out.filter(F.col(column) >= _ts(start))
        if prune:
            out = out.filter(F.col("sale_month") >= F.date_format(_ts(start), "yyyy-MM"))
    if end is not None:
        out = out.filter(F.col(column) < _ts(end))
        if prune:
            out = out.filter(F.col("sale_month") <= F.date_format(_ts(end), "yyyy-MM"))
    return out


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def average_order_value(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Average amount spent per transaction: sales / distinct receipts."""
    return (
        sales.groupBy(*by)
        .agg(money_sum("amount").alias("sales"), F.count_distinct("receipt_id").alias("orders"))
        .withColumn("aov", ratio("sales", "orders"))
    )


def customer_orders(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (group, customer): sales, units and distinct receipts.

    Anonymous sales form one row per group with a NULL customer."""
    return sales.groupBy(*by, "customer_id").agg(
        F.sum("amount").alias("sales"),
        F.sum("quantity").alias("units"),
        F.count_distinct("receipt_id").alias("orders"),
    )


def repeat_purchase_rate(sales: DataFrame, start=None, end=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Percentage of customers with more than one purchase in [start, end).

    A purchase is a distinct receipt; anonymous sales are left out."""
    framed = time_frame_filter(sales, start, end).filter(F.col("customer_id").isNotNull())
    per_customer = framed.groupBy(*by, "customer_id").agg(F.count_distinct("receipt_id").alias("orders"))
    return (
        per_customer.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_customers", "customers"))
    )


def key_metrics(sales: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """sales, orders, customers, units, aov and repeat_rate_pct per group."""
    per_customer = customer_orders(sales, by)
    return (
        per_customer.groupBy(*by)
        .agg(
            F.sum("sales").cast(MONEY).alias("sales"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.count("customer_id").alias("customers"),
            F.sum("units").cast("bigint").alias("units"),
            F.count_if(F.col("customer_id").isNotNull() & (F.col("orders") > 1)).alias("_repeat"),
        )
        .withColumn("aov", ratio("sales", "orders"))
        .withColumn("repeat_rate_pct", pct("_repeat", "customers"))
        .drop("_repeat")
    )


def kpi_summary(sales: DataFrame, by: tuple[str, ...] = ("year",)) -> DataFrame:
    """Key metrics per group plus each group's share of all sales.

    ``year`` is derived from ``sold_at`` when asked for and not present."""
    if "year" in by and "year" not in sales.columns:
        sales = sales.withColumn("year", F.year("sold_at"))
    return with_share(key_metrics(sales, by)).select(
        *by, "sales", "orders", "customers", "units", "aov", "repeat_rate_pct", "share_pct"
    )


def aov_by_shop_month(sales: DataFrame) -> DataFrame:
    """Average order value of each shop in each month."""
    return average_order_value(
        sales.withColumn("year_month", year_month("sold_at")), ("shop_id", "year_month")
    ).select("shop_id", "year_month", "sales", "orders", "aov")


def repeat_rate_by_registration(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Yearly repeat purchase rate of rewards-programme members against other
    customers.  A customer is 'registered' in a year when registered before
    the year ends, 'unknown' when not a member, else 'not_registered'."""
    per_customer = (
        sales.filter(F.col("customer_id").isNotNull())
        .withColumn("year", F.year("sold_at"))
        .groupBy("year", "customer_id")
        .agg(F.count_distinct("receipt_id").alias("orders"))
    )
    registered = members.select("customer_id", "registered_at", F.lit(True).alias("_member"))
    year_end = F.make_timestamp_ntz(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    status = (
        F.when(F.col("_member").isNull(), F.lit("unknown"))
        .when(F.col("registered_at").isNotNull() & (F.col("registered_at") < year_end), F.lit("registered"))
        .otherwise(F.lit("not_registered"))
    )
    return (
        per_customer.join(registered, "customer_id", "left")
        .withColumn("member_status", status)
        .groupBy("year", "member_status")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_customers", "customers"))
    )


def registration_uplift(
    sales: DataFrame,
    members: DataFrame,
    registered_from="2022-07-01",
    registered_to="2024-07-01",
    days: int = 180,
) -> DataFrame:
    """Purchases in the ``days`` before and after registering, over members
    who registered in [registered_from, registered_to)."""
    cohort = time_frame_filter(
        members.filter(F.col("registered_at").isNotNull()),
        registered_from,
        registered_to,
        column="registered_at",
    ).select("customer_id", "registered_at")
    window = F.make_interval(days=F.lit(days))
    receipts = receipt_totals(sales.filter(F.col("customer_id").isNotNull()))
    joined = receipts.join(cohort, "customer_id")
    before = (F.col("sold_at") >= F.col("registered_at") - window) & (F.col("sold_at") < F.col("registered_at"))
    after = (F.col("sold_at") >= F.col("registered_at")) & (F.col("sold_at") < F.col("registered_at") + window)
    totals = joined.agg(
        F.count_if(before).alias("orders_before"),
        F.count_if(after).alias("orders_after"),
        F.sum(F.when(before, F.col("order_value"))).cast(MONEY).alias("sales_before"),
        F.sum(F.when(after, F.col("order_value"))).cast(MONEY).alias("sales_after"),
    )
    customers = cohort.select(F.count(F.lit(1))).scalar()
    return totals.select(
        customers.alias("customers"),
        "orders_before",
        "orders_after",
        "sales_before",
        "sales_after",
        pct(F.col("orders_after") - F.col("orders_before"), F.col("orders_before")).alias("uplift_pct"),
    )


RECEIPT_TOTALS_SQL = over_sales_lines("""
SELECT receipt_id, customer_id, shop_id, sold_at, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(amount) AS order_value
FROM sales_lines GROUP BY receipt_id, customer_id, shop_id, sold_at
""")

AVERAGE_ORDER_VALUE_SQL = over_sales_lines("""
SELECT sum(amount) AS sales, count(DISTINCT receipt_id) AS orders,
       sum(amount)::DOUBLE / nullif(count(DISTINCT receipt_id), 0) AS aov
FROM sales_lines
""")

# Receipt channels that are ordered through the web shop.
WEB_CHANNELS = ("online", "click_collect")


def channel_repeat_rate(sales: DataFrame) -> DataFrame:
    """Yearly repeat purchase rate of customers who ordered through the web
    shop (online or click and collect) at least once in the year, against
    customers who bought only in shops.

    ``sales`` needs a ``channel`` column (the receipt's channel); a missing
    channel counts as a shop sale.  Anonymous sales are left out.  Built in
    two levels like the other per-customer measures: one row per (year,
    customer), then one per (year, buyer group)."""
    web = F.lower(F.trim("channel")).isin(*WEB_CHANNELS)
    per_customer = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy(F.year("sold_at").alias("year"), "customer_id")
        .agg(
            F.count_distinct("receipt_id").alias("orders"),
            F.coalesce(F.max(web), F.lit(False)).alias("_web"),
        )
    )
    return (
        per_customer.groupBy(
            "year", F.when(F.col("_web"), "web").otherwise("shop_only").alias("buyer_group")
        )
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        )
        .withColumn("repeat_rate_pct", pct("repeat_customers", "customers"))
    )


CHANNEL_REPEAT_RATE_SQL = over_sales_lines("""
, per_customer AS (
  SELECT year(sold_at)::INT AS year, customer_id, count(DISTINCT receipt_id) AS orders,
         coalesce(bool_or(lower(trim(channel)) IN ('online', 'click_collect')), false) AS web
  FROM sales_lines_wide WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT year, CASE WHEN web THEN 'web' ELSE 'shop_only' END AS buyer_group,
       count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_rate_pct
FROM per_customer GROUP BY ALL
""")


REPEAT_PURCHASE_RATE_SQL = over_sales_lines("""
, per_customer AS (
  SELECT customer_id, count(DISTINCT receipt_id) AS orders FROM sales_lines
  WHERE customer_id IS NOT NULL
    AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2025-01-01'
  GROUP BY customer_id)
SELECT count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE orders > 1) / nullif(count(*), 0) AS repeat_rate_pct
FROM per_customer
""")

KPI_SUMMARY_SQL = over_sales_lines("""
, per_year AS (
  SELECT year(sold_at)::INT AS year, sum(amount) AS sales, count(DISTINCT receipt_id) AS orders,
         count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units
  FROM sales_lines GROUP BY ALL),
repeaters AS (
  SELECT year, count(*) AS repeat_customers FROM (
    SELECT year(sold_at)::INT AS year, customer_id FROM sales_lines
    WHERE customer_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT receipt_id) > 1)
  GROUP BY year)
SELECT p.year, p.sales, p.orders, p.customers, p.units,
       p.sales::DOUBLE / nullif(p.orders, 0) AS aov,
       100.0 * coalesce(r.repeat_customers, 0) / nullif(p.customers, 0) AS repeat_rate_pct,
       100.0 * p.sales::DOUBLE / (SELECT sum(amount) FROM sales_lines)::DOUBLE AS share_pct
FROM per_year p LEFT JOIN repeaters r ON r.year = p.year
""")


AOV_BY_SHOP_MONTH_SQL = over_sales_lines("""
SELECT shop_id, strftime(sold_at, '%Y-%m') AS year_month, sum(amount) AS sales,
       count(DISTINCT receipt_id) AS orders,
       sum(amount)::DOUBLE / count(DISTINCT receipt_id) AS aov
FROM sales_lines GROUP BY ALL
""")

REPEAT_RATE_BY_REGISTRATION_SQL = over_sales_lines("""
, per_customer AS (
  SELECT year(sold_at) AS year, customer_id, count(DISTINCT receipt_id) AS orders
  FROM sales_lines WHERE customer_id IS NOT NULL GROUP BY ALL),
labelled AS (
  SELECT p.*, CASE
      WHEN m.customer_id IS NULL THEN 'unknown'
      WHEN m.registered_at IS NOT NULL AND m.registered_at < make_timestamp(p.year + 1, 1, 1, 0, 0, 0)
        THEN 'registered'
      ELSE 'not_registered' END AS member_status
  FROM per_customer p LEFT JOIN members m ON m.customer_id = p.customer_id)
SELECT year, member_status, count(*) AS customers,
       count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_rate_pct
FROM labelled GROUP BY ALL
""")

REGISTRATION_UPLIFT_SQL = over_sales_lines("""
, cohort AS (
  SELECT customer_id, registered_at FROM members
  WHERE registered_at >= TIMESTAMP '2022-07-01' AND registered_at < TIMESTAMP '2024-07-01'),
flagged AS (
  SELECT s.receipt_id, s.amount,
         s.sold_at >= c.registered_at - INTERVAL 180 DAY AND s.sold_at < c.registered_at AS before,
         s.sold_at >= c.registered_at AND s.sold_at < c.registered_at + INTERVAL 180 DAY AS after
  FROM sales_lines s JOIN cohort c ON c.customer_id = s.customer_id)
SELECT (SELECT count(*) FROM cohort) AS customers,
       count(DISTINCT receipt_id) FILTER (WHERE before) AS orders_before,
       count(DISTINCT receipt_id) FILTER (WHERE after) AS orders_after,
       sum(amount) FILTER (WHERE before) AS sales_before,
       sum(amount) FILTER (WHERE after) AS sales_after,
       100.0 * (count(DISTINCT receipt_id) FILTER (WHERE after)
                - count(DISTINCT receipt_id) FILTER (WHERE before))
         / nullif(count(DISTINCT receipt_id) FILTER (WHERE before), 0) AS uplift_pct
FROM flagged
""")
