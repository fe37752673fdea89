"""Shop-level analyses: performance, category mix, like-for-like growth,
density, voids, payment mix and daily series.

Each receipt belongs to one shop, so per-shop order counts add up.  Shops are
a fixed-size dimension; the flagship shop carries a large share of receipts,
which partial (map-side) aggregation absorbs before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, money_sum, pct, ratio, year_month
from tillroll.functions.grains import with_orders_and_customers
from tillroll.functions.ranking import with_grand_total, with_rank, with_share
from tillroll.plans.sales_lines import over_sales_lines


def shop_performance(sales: DataFrame) -> DataFrame:
    """Sales, orders, customers, order value, share and rank of each shop."""
    per_shop = with_orders_and_customers(sales, ["shop_id"], {"sales": F.sum("amount")}).withColumn(
        "sales", F.col("sales").cast(MONEY)
    )
    return with_rank(with_share(per_shop.withColumn("aov", ratio("sales", "orders")))).select(
        "shop_id", "sales", "orders", "customers", "aov", "share_pct", "sales_rank"
    )


def shop_category_performance(sales: DataFrame) -> DataFrame:
    """Each shop's category mix against the chain's: share within the shop,
    the chain index (shop share / chain share) and the rank in the shop."""
    cells = sales.groupBy("shop_id", "category").agg(money_sum("amount").alias("sales"))
    in_shop = Window.partitionBy("shop_id")
    in_category = Window.partitionBy("category")
    return (
        with_rank(with_grand_total(cells, F.sum("sales"), "_chain_total"), by=["shop_id"])
        .withColumn("share_pct", pct(F.col("sales"), F.sum("sales").over(in_shop)))
        .withColumn("_chain_pct", pct(F.sum("sales").over(in_category), F.col("_chain_total")))
        .withColumn("chain_index", F.try_divide(F.col("share_pct"), F.col("_chain_pct")))
        .select("shop_id", "category", "sales", "share_pct", "chain_index", "sales_rank")
    )


def like_for_like_growth(sales: DataFrame, shops: DataFrame, year: int = 2024) -> DataFrame:
    """Sales growth of ``year`` over the year before, over shops trading in
    both full years (opened by 1 January of the prior year, not closed before
    the end of ``year``), plus a total row with a NULL shop_id."""
    prior = year - 1
    comparable = shops.filter(
        F.col("opened_on").isNotNull()
        & (F.col("opened_on") <= F.make_date(F.lit(prior), F.lit(1), F.lit(1)))
        & (F.col("closed_on").isNull() | (F.col("closed_on") > F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    ).select("shop_id")
    y = F.year("sold_at")
    per_shop = (
        sales.filter((y == prior) | (y == year))
        .groupBy("shop_id")
        .agg(
            F.sum(F.when(y == prior, F.col("amount"))).alias("a"),
            F.sum(F.when(y == year, F.col("amount"))).alias("b"),
        )
    )
    joined = comparable.join(per_shop, "shop_id", "left").select(
        "shop_id",
        F.coalesce("a", F.lit(0)).alias("a"),
        F.coalesce("b", F.lit(0)).alias("b"),
    )
    col_prior, col_year = f"sales_{prior}", f"sales_{year}"
    return (
        joined.rollup("shop_id")
        .agg(F.sum("a").cast(MONEY).alias(col_prior), F.sum("b").cast(MONEY).alias(col_year))
        .withColumn("growth_pct", pct(F.col(col_year) - F.col(col_prior), F.col(col_prior)))
        .select("shop_id", col_prior, col_year, "growth_pct")
    )


def sales_per_floor_area(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Yearly sales per square metre of each shop with a known floor area."""
    areas = shops.filter(F.col("floor_area_m2") > 0).select("shop_id", "floor_area_m2")
    return (
        sales.groupBy("shop_id", F.year("sold_at").alias("year"))
        .agg(money_sum("amount").alias("sales"))
        .join(areas, "shop_id")
        .withColumn("sales_per_m2", ratio("sales", "floor_area_m2"))
        .select("shop_id", "year", "sales", "floor_area_m2", "sales_per_m2")
    )


def void_rate_by_shop(receipts: DataFrame) -> DataFrame:
    """Share of receipts voided per shop and till, over cleaned receipts
    (one state per receipt, post-voids included)."""
    return (
        receipts.groupBy("shop_id", "till_no")
        .agg(
            F.count_distinct("receipt_id").alias("receipts"),
            F.count_distinct(F.when(F.col("status") == "voided", F.col("receipt_id"))).alias("voided"),
        )
        .withColumn("void_rate_pct", pct("voided", "receipts"))
    )


def payment_mix_by_shop(sales: DataFrame) -> DataFrame:
    """Orders and sales of each payment type in each shop, with its share of
    the shop's orders.  ``sales`` must carry the receipt's ``payment_type``
    (cleaned; NULL shown as 'unknown')."""
    per_type = (
        sales.withColumn("payment_type", F.coalesce("payment_type", F.lit("unknown")))
        .groupBy("shop_id", "payment_type")
        .agg(F.count_distinct("receipt_id").alias("orders"), money_sum("amount").alias("sales"))
    )
    return per_type.withColumn(
        "order_share_pct", pct(F.col("orders"), F.sum("orders").over(Window.partitionBy("shop_id")))
    )


def daily_shop_sales(sales: DataFrame) -> DataFrame:
    """(shop_id, sale_date, sales, orders) for days with sales lines."""
    return sales.groupBy("shop_id", F.to_date("sold_at").alias("sale_date")).agg(
        money_sum("amount").alias("sales"), F.count_distinct("receipt_id").alias("orders")
    )


def shop_daily_sales(sales: DataFrame) -> DataFrame:
    """Gap-free daily series of each shop from its first to its last day
    with sales, with the trailing seven-day sales.

    The calendar of each shop is generated from its own first and last day
    (a sequence per shop, bounded by the calendar), so the window counts
    calendar days."""
    daily = daily_shop_sales(sales)
    calendar = (
        daily.groupBy("shop_id")
        .agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
        .select("shop_id", F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    )
    week = Window.partitionBy("shop_id").orderBy("sale_date").rowsBetween(-6, 0)
    return (
        calendar.join(daily, ["shop_id", "sale_date"], "left")
        .select(
            "shop_id",
            "sale_date",
            F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        )
        .withColumn("sales_7d", F.sum("sales").over(week).cast(MONEY))
    )


def month_to_date_sales(sales: DataFrame) -> DataFrame:
    """Running month-to-date and year-to-date sales per shop for each
    trading day."""
    daily = sales.groupBy("shop_id", F.to_date("sold_at").alias("sale_date")).agg(
        money_sum("amount").alias("day_sales")
    )
    mtd = Window.partitionBy("shop_id", F.trunc("sale_date", "month")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ytd = Window.partitionBy("shop_id", F.year("sale_date")).orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        "shop_id",
        "sale_date",
        "day_sales",
        F.sum("day_sales").over(mtd).cast(MONEY).alias("mtd_sales"),
        F.sum("day_sales").over(ytd).cast(MONEY).alias("ytd_sales"),
    )


SHOP_PERFORMANCE_SQL = over_sales_lines("""
SELECT shop_id, sum(amount) AS sales, count(DISTINCT receipt_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(amount)::DOUBLE / count(DISTINCT receipt_id) AS aov,
       100.0 * sum(amount)::DOUBLE / (SELECT sum(amount) FROM sales_lines)::DOUBLE AS share_pct,
       rank() OVER (ORDER BY sum(amount) DESC)::INT AS sales_rank
FROM sales_lines GROUP BY ALL
""")

SHOP_CATEGORY_PERFORMANCE_SQL = over_sales_lines("""
, c AS (SELECT shop_id, category, sum(amount) AS sales FROM sales_lines GROUP BY ALL),
s AS (
  SELECT *, 100.0 * sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY shop_id), 0)::DOUBLE AS share_pct,
         100.0 * (sum(sales) OVER (PARTITION BY category))::DOUBLE
           / nullif(sum(sales) OVER (), 0)::DOUBLE AS chain_pct
  FROM c)
SELECT shop_id, category, sales, share_pct, share_pct / nullif(chain_pct, 0) AS chain_index,
       rank() OVER (PARTITION BY shop_id ORDER BY sales DESC)::INT AS sales_rank
FROM s
""")

LIKE_FOR_LIKE_GROWTH_SQL = over_sales_lines("""
, comparable AS (
  SELECT shop_id FROM shops WHERE opened_on IS NOT NULL AND opened_on <= DATE '2023-01-01'
    AND (closed_on IS NULL OR closed_on > DATE '2024-12-31')),
per_shop AS (
  SELECT c.shop_id,
         coalesce(sum(s.amount) FILTER (WHERE year(s.sold_at) = 2023), 0) AS sales_2023,
         coalesce(sum(s.amount) FILTER (WHERE year(s.sold_at) = 2024), 0) AS sales_2024
  FROM comparable c LEFT JOIN sales_lines s ON s.shop_id = c.shop_id GROUP BY c.shop_id),
with_total AS (
  SELECT * FROM per_shop
  UNION ALL SELECT NULL, sum(sales_2023), sum(sales_2024) FROM per_shop)
SELECT shop_id, sales_2023, sales_2024,
       100.0 * (sales_2024 - sales_2023)::DOUBLE / nullif(sales_2023, 0)::DOUBLE AS growth_pct
FROM with_total
""")

SALES_PER_FLOOR_AREA_SQL = over_sales_lines("""
SELECT s.shop_id, year(s.sold_at)::INT AS year, sum(s.amount) AS sales, h.floor_area_m2,
       sum(s.amount)::DOUBLE / h.floor_area_m2 AS sales_per_m2
FROM sales_lines s JOIN shops h ON h.shop_id = s.shop_id AND h.floor_area_m2 > 0
GROUP BY s.shop_id, year(s.sold_at), h.floor_area_m2
""")

VOID_RATE_BY_SHOP_SQL = over_sales_lines("""
SELECT shop_id, till_no, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT receipt_id) FILTER (WHERE status = 'voided') AS voided,
       100.0 * count(DISTINCT receipt_id) FILTER (WHERE status = 'voided') / count(DISTINCT receipt_id)
         AS void_rate_pct
FROM clean_receipts GROUP BY ALL
""")

PAYMENT_MIX_BY_SHOP_SQL = over_sales_lines("""
, p AS (
  SELECT shop_id, coalesce(payment_type, 'unknown') AS payment_type,
         count(DISTINCT receipt_id) AS orders, sum(amount) AS sales
  FROM sales_lines_wide GROUP BY ALL)
SELECT *, 100.0 * orders / sum(orders) OVER (PARTITION BY shop_id) AS order_share_pct FROM p
""")

SHOP_DAILY_SALES_SQL = over_sales_lines("""
, d AS (
  SELECT shop_id, sold_at::DATE AS sale_date, sum(amount) AS sales, count(DISTINCT receipt_id) AS orders
  FROM sales_lines GROUP BY ALL),
cal AS (
  SELECT shop_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
  FROM d GROUP BY shop_id),
f AS (
  SELECT c.shop_id, c.sale_date, coalesce(d.sales, 0) AS sales, coalesce(d.orders, 0) AS orders
  FROM cal c LEFT JOIN d USING (shop_id, sale_date))
SELECT shop_id, sale_date, sales, orders,
       sum(sales) OVER (PARTITION BY shop_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sales_7d
FROM f
""")

MONTH_TO_DATE_SALES_SQL = over_sales_lines("""
, d AS (SELECT shop_id, sold_at::DATE AS sale_date, sum(amount) AS day_sales FROM sales_lines GROUP BY ALL)
SELECT shop_id, sale_date, day_sales,
       sum(day_sales) OVER (PARTITION BY shop_id, date_trunc('month', sale_date) ORDER BY sale_date
                            ROWS UNBOUNDED PRECEDING) AS mtd_sales,
       sum(day_sales) OVER (PARTITION BY shop_id, year(sale_date) ORDER BY sale_date
                            ROWS UNBOUNDED PRECEDING) AS ytd_sales
FROM d
""")
