"""Analysis jobs over a delivery folder of raw tables.

Each builds the sales lines lazily from the raw tables and applies one
operator.  Most jobs are one lazy Spark plan; exact percentiles, banded running
totals and models run smaller jobs first, to find their bounds or to learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, baskets, customers, kpis, models, products, reports, shares, shops, trends
from tillroll.plans import identity
from tillroll.plans.ingest import clean_receipts
from tillroll.plans.sales_lines import load_sales_lines
from tillroll.sources.readers import PosTables


def _sales(spark: SparkSession, root: str, **extras) -> DataFrame:
    return load_sales_lines(PosTables(spark, root), **extras)


def sales_line_view(spark: SparkSession, root: str) -> DataFrame:
    """The sales lines, built lazily (no table written)."""
    return _sales(spark, root)


# KPIs
def receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    return kpis.receipt_totals(_sales(spark, root))


def time_frame_filter(spark: SparkSession, root: str) -> DataFrame:
    return kpis.time_frame_filter(_sales(spark, root), "2023-08-01", "2023-09-01")


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return kpis.average_order_value(_sales(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.repeat_purchase_rate(_sales(spark, root), "2024-01-01", "2025-01-01")


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_summary(_sales(spark, root), ("year",))


def aov_by_shop_month(spark: SparkSession, root: str) -> DataFrame:
    return kpis.aov_by_shop_month(_sales(spark, root))


def repeat_rate_by_registration(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return kpis.repeat_rate_by_registration(load_sales_lines(tables), tables.members)


def channel_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.channel_repeat_rate(_sales(spark, root, receipt_extras=("channel",)))


def registration_uplift(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return kpis.registration_uplift(load_sales_lines(tables), tables.members)


# Shares and peaks
def weekday_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return shares.weekday_sales_share(_sales(spark, root))


def peak_weekday(spark: SparkSession, root: str) -> DataFrame:
    return shares.peak_weekday(_sales(spark, root))


def monthly_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return shares.monthly_sales_share(_sales(spark, root))


def channel_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return shares.channel_monthly_share(_sales(spark, root, receipt_extras=("channel",)))


def basket_value_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    return shares.basket_value_by_daypart(_sales(spark, root))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    return shares.peak_month(_sales(spark, root))


def peak_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    return shares.peak_month_per_year(_sales(spark, root))


def category_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return shares.category_sales_share(_sales(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return shares.top_categories(_sales(spark, root), n=1)


def bottom_categories(spark: SparkSession, root: str) -> DataFrame:
    return shares.bottom_categories(_sales(spark, root), n=3)


# Calendar and trends
def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    return trends.calendar_attributes(_sales(spark, root))


def sales_pattern(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_pattern(_sales(spark, root))


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_trend(_sales(spark, root))


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    return trends.seasonality_index(_sales(spark, root))


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_growth(_sales(spark, root), year=2024)


# Reports
def sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_pivot(_sales(spark, root))


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_subtotals(_sales(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return reports.sales_cube(load_sales_lines(tables, receipt_extras=("channel",)), tables.shops)


# Products
def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return products.product_performance(_sales(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products_per_category(_sales(spark, root), n=5)


def abc_product_classes(spark: SparkSession, root: str) -> DataFrame:
    return products.abc_product_classes(_sales(spark, root))


def new_product_launch_sales(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return products.new_product_launch_sales(load_sales_lines(tables), tables.products)


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.return_rate_by_category(_sales(spark, root))


def discount_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.discount_share_by_category(_sales(spark, root, line_extras=("discount_amount",)))


def promo_code_performance(spark: SparkSession, root: str) -> DataFrame:
    return products.promo_code_performance(
        _sales(spark, root, line_extras=("discount_amount", "promo_code"))
    )


# Shops
def shop_performance(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_performance(_sales(spark, root))


def shop_category_performance(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_category_performance(_sales(spark, root))


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return shops.like_for_like_growth(load_sales_lines(tables), tables.shops, year=2024)


def sales_per_floor_area(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return shops.sales_per_floor_area(load_sales_lines(tables), tables.shops)


def void_rate_by_shop(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return shops.void_rate_by_shop(clean_receipts(tables.receipts, tables.shops))


def payment_mix_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return shops.payment_mix_by_shop(_sales(spark, root, receipt_extras=("payment_type",)))


def shop_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return shops.shop_daily_sales(_sales(spark, root))


def month_to_date_sales(spark: SparkSession, root: str) -> DataFrame:
    return shops.month_to_date_sales(_sales(spark, root))


# Customers
def customer_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_category_mix(_sales(spark, root))


def category_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    return customers.category_customer_reach(_sales(spark, root), "2024-01-01", "2025-01-01")


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_performance(_sales(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segments(_sales(spark, root), "2025-01-01 00:00:00")


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return customers.customer_lifetime_summary(load_sales_lines(tables), tables.members)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_sales(spark, root))


def new_vs_returning_sales(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_sales(_sales(spark, root))


def lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return customers.lapsed_customers(load_sales_lines(tables), tables.members, "2025-01-01 00:00:00", 180)


def multi_shop_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.multi_shop_customers(_sales(spark, root))


def top_customers_per_shop(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_per_shop(_sales(spark, root), n=10)


def interpurchase_gap(spark: SparkSession, root: str) -> DataFrame:
    return customers.interpurchase_gap(_sales(spark, root))


# Baskets
def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_size_distribution(_sales(spark, root))


def basket_penetration(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_penetration(_sales(spark, root))


def category_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return baskets.category_pair_affinity(_sales(spark, root))


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_product_sets(_sales(spark, root), min_support=0.002)


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_association_rules(_sales(spark, root), min_support=0.002, min_confidence=0.05)


# Approximate analyses
def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(_sales(spark, root))


def approx_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_rfm_segments(_sales(spark, root), "2025-01-01 00:00:00")


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_sales(spark, root))


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_basket_value_quantiles(_sales(spark, root))


# Members
def member_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return identity.member_identity_groups(PosTables(spark, root).members)


# Models
def customer_cluster_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_cluster_segments(_sales(spark, root), k=5)


def next_year_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.next_year_sales_forecast(_sales(spark, root))


def repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    tables = PosTables(spark, root)
    return models.repeat_purchase_propensity(load_sales_lines(tables), tables.members, "2024-01-01", "2024-07-01")
