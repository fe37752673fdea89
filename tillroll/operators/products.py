"""Product analyses: performance, best sellers, Pareto classes, launches,
returns, discounts and promotion codes.

Windows run within a category or over value bands of products, never over
all products in one task: a catalogue can grow to millions of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, clean_label, money_sum, pct
from tillroll.functions.grains import with_orders_and_customers
from tillroll.functions.ranking import running_total_desc, with_rank, with_share
from tillroll.plans.sales_lines import over_sales_lines
from tillroll.session import checkpoint_root


def product_performance(sales: DataFrame) -> DataFrame:
    """Sales, units, orders, customers and share of each product; manual
    entries (NULL product) form one row."""
    per_product = with_orders_and_customers(
        sales,
        ["product_id", "category"],
        {"sales": F.sum("amount"), "units": F.sum("quantity").cast("bigint")},
    ).withColumn("sales", F.col("sales").cast(MONEY))
    return with_share(per_product).select(
        "product_id", "category", "sales", "units", "orders", "customers", "share_pct"
    )


def top_products_per_category(sales: DataFrame, n: int = 5) -> DataFrame:
    """Products ranked n or better by sales within their category.

    Filtering on the rank lets Spark apply a partial top-n per category
    before the shuffle (a window group limit)."""
    per_product = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(money_sum("amount").alias("sales"))
    )
    return with_rank(per_product, by=["category"]).filter(F.col("sales_rank") <= n)


def abc_product_classes(sales: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Pareto classes: products with positive sales sorted by sales; 'A'
    while the running sum before the product is below ``a_pct`` of the total,
    then 'B' below ``b_pct``, else 'C'.  Thresholds compare exact decimals.

    The per-product totals are checkpointed once, so finding the value
    bands of the running total and the total itself read that small table
    instead of the sales lines."""
    checkpoint_root(sales.sparkSession)
    per_product = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(money_sum("amount").alias("sales"))
        .filter(F.col("sales") > 0)
        .checkpoint()
    )
    total = per_product.select(F.sum("sales")).scalar()
    before = F.col("_cum") - F.col("sales")
    return (
        running_total_desc(per_product, "sales", "product_id", "_cum")
        .withColumn("cum_share_pct", pct(F.col("_cum"), total))
        .withColumn(
            "abc_class",
            F.when(before * 100 < total * a_pct, F.lit("A"))
            .when(before * 100 < total * b_pct, F.lit("B"))
            .otherwise(F.lit("C")),
        )
        .select("product_id", "sales", "cum_share_pct", "abc_class")
    )


def new_product_launch_sales(
    sales: DataFrame,
    products: DataFrame,
    launched_from: str = "2022-01-01",
    launched_to: str = "2024-10-01",
    days: int = 90,
) -> DataFrame:
    """Sales of each product in its first ``days`` days after launch, for
    products launched in [launched_from, launched_to); products without
    sales get zeros."""
    launched = products.filter(
        (F.col("launched_on") >= F.lit(launched_from).cast("date"))
        & (F.col("launched_on") < F.lit(launched_to).cast("date"))
    ).select("product_id", clean_label("category").alias("category"), "launched_on")
    start = F.col("launched_on").cast("timestamp_ntz")
    in_window = (F.col("sold_at") >= start) & (F.col("sold_at") < F.date_add("launched_on", days).cast("timestamp_ntz"))
    launch = (
        sales.select("product_id", "receipt_id", "sold_at", "quantity", "amount")
        .join(launched.select("product_id", "launched_on"), "product_id")
        .filter(in_window)
        .groupBy("product_id")
        .agg(
            F.sum("amount").alias("launch_sales"),
            F.sum("quantity").alias("launch_units"),
            F.count_distinct("receipt_id").alias("launch_orders"),
        )
    )
    return launched.join(launch, "product_id", "left").select(
        "product_id",
        "category",
        "launched_on",
        F.coalesce("launch_sales", F.lit(0)).cast(MONEY).alias("launch_sales"),
        F.coalesce("launch_units", F.lit(0)).cast("bigint").alias("launch_units"),
        F.coalesce("launch_orders", F.lit(0)).cast("bigint").alias("launch_orders"),
    )


def return_rate_by_category(sales: DataFrame) -> DataFrame:
    """Units sold and returned (negative quantity) per category."""
    q = F.col("quantity")
    return (
        sales.groupBy("category")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
            F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_units"),
            F.coalesce(-F.sum(F.when(q < 0, F.col("amount"))), F.lit(0)).cast(MONEY).alias("returned_value"),
        )
        .withColumn("return_rate_pct", pct("returned_units", "sold_units"))
    )


def discount_share_by_category(sales: DataFrame) -> DataFrame:
    """Share of each category's sales sold on discount, and discount depth.

    ``sales`` must carry the line's ``discount_amount`` (NULL counts as 0)."""
    disc = F.coalesce(F.col("discount_amount"), F.lit(0))
    return (
        sales.groupBy("category")
        .agg(
            money_sum("amount").alias("sales"),
            F.coalesce(F.sum(F.when(disc != 0, F.col("amount"))), F.lit(0)).cast(MONEY).alias("discounted_sales"),
            F.sum(disc).cast(MONEY).alias("discount_value"),
        )
        .withColumn("discounted_share_pct", pct("discounted_sales", "sales"))
        .withColumn("discount_depth_pct", pct("discount_value", F.col("sales") + F.col("discount_value")))
    )


def promo_code_performance(sales: DataFrame) -> DataFrame:
    """Lines, orders, sales, discount and customers per promotion code.

    ``sales`` must carry ``promo_code`` and ``discount_amount``.  Codes are
    compared trimmed and upper-cased; blank or missing codes are left out."""
    code = F.upper(F.trim("promo_code"))
    coded = (
        sales.withColumn("promo_code", code)
        .filter(F.col("promo_code").isNotNull() & (F.col("promo_code") != ""))
    )
    totals = with_orders_and_customers(
        coded,
        ["promo_code"],
        {
            "lines": F.count(F.lit(1)),
            "sales": F.sum("amount"),
            "discount_value": F.sum(F.coalesce("discount_amount", F.lit(0))),
        },
    )
    return totals.select(
        "promo_code",
        "lines",
        "orders",
        F.col("sales").cast(MONEY).alias("sales"),
        F.col("discount_value").cast(MONEY).alias("discount_value"),
        "customers",
    )


PRODUCT_PERFORMANCE_SQL = over_sales_lines("""
SELECT product_id, category, sum(amount) AS sales, sum(quantity)::BIGINT AS units,
       count(DISTINCT receipt_id) AS orders, count(DISTINCT customer_id) AS customers,
       100.0 * sum(amount)::DOUBLE / (SELECT sum(amount) FROM sales_lines)::DOUBLE AS share_pct
FROM sales_lines GROUP BY ALL
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = over_sales_lines("""
, p AS (
  SELECT category, product_id, sum(amount) AS sales FROM sales_lines
  WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT category, product_id, sales,
       rank() OVER (PARTITION BY category ORDER BY sales DESC)::INT AS sales_rank
FROM p QUALIFY sales_rank <= 5
""")

ABC_PRODUCT_CLASSES_SQL = over_sales_lines("""
, p AS (
  SELECT product_id, sum(amount) AS sales FROM sales_lines
  WHERE product_id IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0),
c AS (
  SELECT product_id, sales,
         sum(sales) OVER (ORDER BY sales DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
         sum(sales) OVER () AS total
  FROM p)
SELECT product_id, sales, 100.0 * cum::DOUBLE / total::DOUBLE AS cum_share_pct,
       CASE WHEN (cum - sales) * 100 < total * 80 THEN 'A'
            WHEN (cum - sales) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
""")

NEW_PRODUCT_LAUNCH_SALES_SQL = over_sales_lines("""
, launched AS (
  SELECT product_id, coalesce(lower(trim(category)), 'unknown') AS category, launched_on
  FROM products WHERE launched_on >= DATE '2022-01-01' AND launched_on < DATE '2024-10-01')
SELECT l.product_id, l.category, l.launched_on,
       coalesce(sum(s.amount), 0) AS launch_sales, coalesce(sum(s.quantity), 0)::BIGINT AS launch_units,
       count(DISTINCT s.receipt_id) AS launch_orders
FROM launched l LEFT JOIN sales_lines s
  ON s.product_id = l.product_id AND s.sold_at >= l.launched_on
 AND s.sold_at < l.launched_on + INTERVAL 90 DAY
GROUP BY ALL
""")

RETURN_RATE_BY_CATEGORY_SQL = over_sales_lines("""
SELECT category,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0)::BIGINT AS sold_units,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)::BIGINT AS returned_units,
       coalesce(-sum(amount) FILTER (WHERE quantity < 0), 0) AS returned_value,
       100.0 * coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0)
         / nullif(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0), 0) AS return_rate_pct
FROM sales_lines GROUP BY ALL
""")

DISCOUNT_SHARE_BY_CATEGORY_SQL = over_sales_lines("""
, d AS (SELECT category, amount, coalesce(discount_amount, 0) AS disc FROM sales_lines_wide)
SELECT category, sum(amount) AS sales,
       coalesce(sum(amount) FILTER (WHERE disc <> 0), 0) AS discounted_sales,
       sum(disc) AS discount_value,
       100.0 * coalesce(sum(amount) FILTER (WHERE disc <> 0), 0)::DOUBLE / nullif(sum(amount), 0)::DOUBLE
         AS discounted_share_pct,
       100.0 * sum(disc)::DOUBLE / nullif(sum(amount) + sum(disc), 0)::DOUBLE AS discount_depth_pct
FROM d GROUP BY ALL
""")

PROMO_CODE_PERFORMANCE_SQL = over_sales_lines("""
, p AS (
  SELECT upper(trim(promo_code)) AS promo_code, receipt_id, amount, discount_amount, customer_id
  FROM sales_lines_wide WHERE promo_code IS NOT NULL AND trim(promo_code) <> '')
SELECT promo_code, count(*) AS lines, count(DISTINCT receipt_id) AS orders, sum(amount) AS sales,
       sum(coalesce(discount_amount, 0)) AS discount_value, count(DISTINCT customer_id) AS customers
FROM p GROUP BY ALL
""")
