"""Pairs of (job, reference SQL) checked against DuckDB on the same tables,
with the key columns that identify a row."""

from tillroll.jobs import analyses as A
from tillroll.jobs import imports as IMP
from tillroll.operators import baskets as B
from tillroll.operators import breakdowns, duplicates, frames, loyalty, returning
from tillroll.operators import kpis, trends
from tillroll.operators import products as P
from tillroll.operators import shops as S
from tillroll.plans import sales_lines as SL

CASES = {
    "sales_line_view": (A.sales_line_view, SL.SALES_LINE_BUILD_SQL, ["receipt_id", "line_no"]),
    "receipt_totals": (A.receipt_totals, kpis.RECEIPT_TOTALS_SQL, ["receipt_id"]),
    "time_frame_filter": (A.time_frame_filter, trends.TIME_FRAME_FILTER_SQL, ["receipt_id", "line_no"]),
    "average_order_value": (A.average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL, None),
    "repeat_purchase_rate": (A.repeat_purchase_rate, kpis.REPEAT_PURCHASE_RATE_SQL, None),
    "kpi_summary": (A.kpi_summary, kpis.KPI_SUMMARY_SQL, ["year"]),
    "aov_by_shop_month": (A.aov_by_shop_month, kpis.AOV_BY_SHOP_MONTH_SQL, ["shop_id", "year_month"]),
    "repeat_rate_by_registration": (
        A.repeat_rate_by_registration,
        kpis.REPEAT_RATE_BY_REGISTRATION_SQL,
        ["year", "member_status"],
    ),
    "channel_repeat_rate": (A.channel_repeat_rate, kpis.CHANNEL_REPEAT_RATE_SQL, ["year", "buyer_group"]),
    "registration_uplift": (A.registration_uplift, kpis.REGISTRATION_UPLIFT_SQL, None),
    "calendar_attributes": (A.calendar_attributes, trends.CALENDAR_ATTRIBUTES_SQL, ["receipt_id", "line_no"]),
    "sales_pattern": (A.sales_pattern, trends.SALES_PATTERN_SQL, ["weekday_no", "hour"]),
    "sales_trend": (A.sales_trend, trends.SALES_TREND_SQL, ["year_month"]),
    "seasonality_index": (A.seasonality_index, trends.SEASONALITY_INDEX_SQL, ["month"]),
    "category_growth": (A.category_growth, trends.CATEGORY_GROWTH_SQL, ["category"]),
    "product_performance": (A.product_performance, P.PRODUCT_PERFORMANCE_SQL, ["product_id"]),
    "top_products_per_category": (
        A.top_products_per_category,
        P.TOP_PRODUCTS_PER_CATEGORY_SQL,
        ["category", "product_id"],
    ),
    "abc_product_classes": (A.abc_product_classes, P.ABC_PRODUCT_CLASSES_SQL, ["product_id"]),
    "new_product_launch_sales": (A.new_product_launch_sales, P.NEW_PRODUCT_LAUNCH_SALES_SQL, ["product_id"]),
    "return_rate_by_category": (A.return_rate_by_category, P.RETURN_RATE_BY_CATEGORY_SQL, ["category"]),
    "discount_share_by_category": (
        A.discount_share_by_category,
        P.DISCOUNT_SHARE_BY_CATEGORY_SQL,
        ["category"],
    ),
    "promo_code_performance": (A.promo_code_performance, P.PROMO_CODE_PERFORMANCE_SQL, ["promo_code"]),
    "shop_performance": (A.shop_performance, S.SHOP_PERFORMANCE_SQL, ["shop_id"]),
    "shop_category_performance": (
        A.shop_category_performance,
        S.SHOP_CATEGORY_PERFORMANCE_SQL,
        ["shop_id", "category"],
    ),
    "like_for_like_growth": (A.like_for_like_growth, S.LIKE_FOR_LIKE_GROWTH_SQL, ["shop_id"]),
    "sales_per_floor_area": (A.sales_per_floor_area, S.SALES_PER_FLOOR_AREA_SQL, ["shop_id", "year"]),
    "void_rate_by_shop": (A.void_rate_by_shop, S.VOID_RATE_BY_SHOP_SQL, ["shop_id", "till_no"]),
    "payment_mix_by_shop": (A.payment_mix_by_shop, S.PAYMENT_MIX_BY_SHOP_SQL, ["shop_id", "payment_type"]),
    "shop_daily_sales": (A.shop_daily_sales, S.SHOP_DAILY_SALES_SQL, ["shop_id", "sale_date"]),
    "month_to_date_sales": (A.month_to_date_sales, S.MONTH_TO_DATE_SALES_SQL, ["shop_id", "sale_date"]),
    "basket_size_distribution": (A.basket_size_distribution, B.BASKET_SIZE_DISTRIBUTION_SQL, ["basket_size"]),
    "basket_penetration": (A.basket_penetration, B.BASKET_PENETRATION_SQL, ["year", "category"]),
    "category_pair_affinity": (
        A.category_pair_affinity,
        B.CATEGORY_PAIR_AFFINITY_SQL,
        ["category_a", "category_b"],
    ),
    "mapped_sales_import": (IMP.mapped_sales_import, IMP.MAPPED_SALES_IMPORT_SQL, None),
}
