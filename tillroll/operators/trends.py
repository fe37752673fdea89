"""Calendar fields, sales patterns, trends, seasonality and growth.

The monthly series has no gaps: months without sales are generated from the
first to the last month of the data and filled with 0, so lags and moving
averages count calendar months, not rows.  A month series is small (twelve
rows a year), so its windows run over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, money_sum, pct, weekday_name, weekday_no, year_month
from tillroll.functions.ranking import with_grand_total, with_rank, with_share
from tillroll.operators.kpis import time_frame_filter
from tillroll.plans.sales_lines import over_sales_lines

__all__ = [
    "calendar_attributes",
    "time_frame_filter",
    "sales_pattern",
    "monthly_series",
    "sales_trend",
    "seasonality_index",
    "category_growth",
]


def calendar_attributes(sales: DataFrame) -> DataFrame:
    """Calendar fields of the wall-clock sale time of every sales line.

    ``sold_at`` is a timestamp without zone, so every field is the shop's
    wall-clock value whatever the session time zone."""
    ts = F.col("sold_at")
    return sales.select(
        "receipt_id",
        "line_no",
        F.to_date(ts).alias("order_date"),
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        year_month(ts).alias("year_month"),
        weekday_no(ts).alias("weekday_no"),
        weekday_name(ts).alias("weekday_name"),
        F.hour(ts).alias("hour"),
        "amount",
    )


def sales_pattern(sales: DataFrame) -> DataFrame:
    """Orders, sales and share of each recurring (weekday, hour) slot."""
    slots = sales.groupBy(
        weekday_no("sold_at").alias("weekday_no"), F.hour("sold_at").alias("hour")
    ).agg(F.count_distinct("receipt_id").alias("orders"), money_sum("amount").alias("sales"))
    return with_share(slots).select("weekday_no", "hour", "orders", "sales", "share_pct")


def monthly_series(sales: DataFrame) -> DataFrame:
    """(month_start, year_month, sales) for every month from the first to the
    last month with sales lines; months without lines have sales 0."""
    month_start = F.trunc(F.to_date("sold_at"), "month")
    monthly = sales.groupBy(month_start.alias("month_start")).agg(money_sum("amount").alias("sales"))
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return (
        calendar.join(monthly, "month_start", "left")
        .select(
            "month_start",
            F.date_format("month_start", "yyyy-MM").alias("year_month"),
            F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
        )
    )


def sales_trend(sales: DataFrame) -> DataFrame:
    """Gap-free monthly sales with month-on-month and year-on-year growth,
    a three-month moving average and the running total."""
    w = Window.orderBy("month_start")
    prev = F.lag("sales", 1).over(w)
    prev_year = F.lag("sales", 12).over(w)
    trailing = Window.orderBy("month_start").rowsBetween(-2, 0)
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        monthly_series(sales)
        .withColumn("_n", F.row_number().over(w))
        .select(
            "year_month",
            "sales",
            pct(F.col("sales") - prev, prev).alias("mom_pct"),
            pct(F.col("sales") - prev_year, prev_year).alias("yoy_pct"),
            F.when(F.col("_n") >= 3, F.avg(F.col("sales").cast("double")).over(trailing)).alias("moving_avg_3m"),
            F.sum("sales").over(running).cast(MONEY).alias("running_sales"),
        )
    )


def seasonality_index(sales: DataFrame) -> DataFrame:
    """Mean sales of each calendar month over the gap-free series, against
    the mean of all months (1.0 = no seasonal effect)."""
    series = monthly_series(sales).withColumn("month", F.month("month_start"))
    return (
        with_grand_total(series, F.avg(F.col("sales").cast("double")), "_overall")
        .groupBy("month", "_overall")
        .agg(F.count(F.lit(1)).alias("months_observed"), F.avg(F.col("sales").cast("double")).alias("avg_sales"))
        .withColumn("seasonal_index", F.try_divide(F.col("avg_sales"), F.col("_overall")))
        .drop("_overall")
    )


def category_growth(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Sales of each category in ``year`` against ``year - 1``, ranked by the
    change (largest gain first)."""
    y = F.year("sold_at")
    framed = time_frame_filter(sales, f"{year - 1}-01-01", f"{year + 1}-01-01")
    grown = framed.groupBy("category").agg(
        F.coalesce(F.sum(F.when(y == year - 1, F.col("amount"))), F.lit(0)).cast(MONEY).alias("prior_sales"),
        F.coalesce(F.sum(F.when(y == year, F.col("amount"))), F.lit(0)).cast(MONEY).alias("sales"),
    )
    return with_rank(
        grown.withColumn("change", (F.col("sales") - F.col("prior_sales")).cast("decimal(23,2)")).withColumn(
            "growth_pct", pct("change", "prior_sales")
        ),
        value="change",
        out="change_rank",
    ).select("category", "prior_sales", "sales", "change", "growth_pct", "change_rank")


CALENDAR_ATTRIBUTES_SQL = over_sales_lines("""
SELECT receipt_id, line_no, sold_at::DATE AS order_date, year(sold_at)::INT AS year,
       quarter(sold_at)::INT AS quarter, month(sold_at)::INT AS month,
       strftime(sold_at, '%Y-%m') AS year_month, isodow(sold_at)::INT AS weekday_no,
       dayname(sold_at) AS weekday_name, hour(sold_at)::INT AS hour, amount
FROM sales_lines
""")

TIME_FRAME_FILTER_SQL = over_sales_lines("""
SELECT * FROM sales_lines
WHERE sold_at >= TIMESTAMP '2023-08-01 00:00:00' AND sold_at < TIMESTAMP '2023-09-01 00:00:00'
""")

SALES_PATTERN_SQL = over_sales_lines("""
SELECT isodow(sold_at)::INT AS weekday_no, hour(sold_at)::INT AS hour,
       count(DISTINCT receipt_id) AS orders, sum(amount) AS sales,
       100.0 * sum(amount)::DOUBLE / (SELECT sum(amount) FROM sales_lines)::DOUBLE AS share_pct
FROM sales_lines GROUP BY ALL
""")

_SERIES_SQL = """
, monthly AS (
  SELECT date_trunc('month', sold_at)::DATE AS month_start, sum(amount) AS sales
  FROM sales_lines GROUP BY ALL),
series AS (
  SELECT c.month_start::DATE AS month_start, coalesce(m.sales, 0) AS sales
  FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
        FROM monthly) c
  LEFT JOIN monthly m ON m.month_start = c.month_start::DATE)
"""

SALES_TREND_SQL = over_sales_lines(_SERIES_SQL + """
SELECT strftime(month_start, '%Y-%m') AS year_month, sales,
       100.0 * (sales - lag(sales, 1) OVER w)::DOUBLE / nullif(lag(sales, 1) OVER w, 0)::DOUBLE AS mom_pct,
       100.0 * (sales - lag(sales, 12) OVER w)::DOUBLE / nullif(lag(sales, 12) OVER w, 0)::DOUBLE AS yoy_pct,
       CASE WHEN row_number() OVER w >= 3
            THEN avg(sales::DOUBLE) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS moving_avg_3m,
       sum(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
FROM series WINDOW w AS (ORDER BY month_start)
""")

SEASONALITY_INDEX_SQL = over_sales_lines(_SERIES_SQL + """
SELECT month(month_start)::INT AS month, count(*) AS months_observed, avg(sales::DOUBLE) AS avg_sales,
       avg(sales::DOUBLE) / nullif((SELECT avg(sales::DOUBLE) FROM series), 0) AS seasonal_index
FROM series GROUP BY ALL
""")

CATEGORY_GROWTH_SQL = over_sales_lines("""
, g AS (
  SELECT category,
         coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2023), 0) AS prior_sales,
         coalesce(sum(amount) FILTER (WHERE year(sold_at) = 2024), 0) AS sales
  FROM sales_lines WHERE year(sold_at) IN (2023, 2024) GROUP BY category)
SELECT category, prior_sales, sales, sales - prior_sales AS change,
       100.0 * (sales - prior_sales)::DOUBLE / nullif(prior_sales, 0)::DOUBLE AS growth_pct,
       rank() OVER (ORDER BY sales - prior_sales DESC)::INT AS change_rank
FROM g
""")
