"""Reward points and customer feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import pct, ratio, year_month
from tillroll.plans.sales_lines import over_sales_lines


def member_reward_redemptions(entries: DataFrame) -> DataFrame:
    """Points each member earned and redeemed per month, and the balance left
    at its end.  Redelivered entries count once; corrections net off."""
    kind = F.lower(F.trim("kind"))
    once = entries.dropDuplicates(["entry_id"]).withColumn("kind", kind).where(F.col("kind").isin("earn", "redeem"))

    def points(of: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == of, F.col("points"))), F.lit(0)).alias(f"{of}ed")

    monthly = once.groupBy("customer_id", year_month("booked_at").alias("year_month")).agg(
        points("earn"),
        points("redeem"),
        F.count_if((F.col("kind") == "redeem") & (F.col("points") > 0)).alias("redemptions"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum(F.col("earned") - F.col("redeemed")).over(so_far))


def feedback_terms(feedback: DataFrame) -> DataFrame:
    """Words of three letters or more in scored comments, with the number of
    answers that use them and the scores given there."""
    answers = feedback.dropDuplicates(["feedback_id"]).where(F.col("score").between(1, 5) & F.col("comment").isNotNull())
    words = F.array_distinct(F.transform(F.split("comment", r"[^\p{L}]+"), F.lower))
    return (
        answers.select("score", F.explode(words).alias("word"))
        .where(F.length("word") >= 3)
        .groupBy("word")
        .agg(
            F.count("*").alias("answers"),
            F.avg("score").alias("mean_score"),
            pct(F.count_if(F.col("score") <= 2), F.count("*")).alias("low_pct"),
        )
    )


def feedback_scorecard(sales: DataFrame, feedback: DataFrame) -> DataFrame:
    """How many purchases of each shop and month got feedback, and how good it is.

    Redelivered answers count once.  Answers about no known purchase are in a
    row of their own, without shop and month.
    """
    score = F.when(F.col("score").between(1, 5), F.col("score"))
    about = feedback.dropDuplicates(["feedback_id"]).groupBy("receipt_id").agg(
        F.count("*").alias("answers"), F.count(score).alias("scored"), F.sum(score).alias("points"), F.count_if(score <= 2).alias("low")
    )
    receipts = sales.select("receipt_id", "shop_id", year_month("sold_at").alias("year_month")).distinct()
    sums = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("answers", "scored", "points", "low")}
    monthly = (
        receipts.join(about, "receipt_id", "full")
        .groupBy("shop_id", "year_month")
        .agg(
            F.count("shop_id").alias("orders"),
            F.count_if(F.col("shop_id").isNotNull() & F.col("answers").isNotNull()).alias("orders_answered"),
            *(total.alias(name) for name, total in sums.items()),
        )
    )
    return monthly.select(
        "shop_id",
        "year_month",
        "orders",
        "orders_answered",
        pct("orders_answered", "orders").alias("answered_pct"),
        "answers",
        "scored",
        ratio("points", "scored").alias("mean_score"),
        pct("low", "scored").alias("low_pct"),
    )


FEEDBACK_SCORECARD_SQL = over_sales_lines("""
, r AS (SELECT DISTINCT receipt_id, shop_id, strftime(sold_at, '%Y-%m') AS year_month FROM sales_lines),
a AS (SELECT DISTINCT feedback_id, receipt_id, CASE WHEN score BETWEEN 1 AND 5 THEN score END AS score FROM feedback)
SELECT shop_id, year_month, count(DISTINCT r.receipt_id) AS orders,
       count(DISTINCT CASE WHEN feedback_id IS NOT NULL THEN r.receipt_id END) AS orders_answered,
       100.0 * orders_answered / nullif(orders, 0) AS answered_pct, count(feedback_id) AS answers,
       count(score) AS scored, avg(score) AS mean_score,
       100.0 * count(*) FILTER (WHERE score <= 2) / nullif(count(score), 0) AS low_pct
FROM r FULL JOIN a ON a.receipt_id = r.receipt_id GROUP BY ALL
""")
