"""Aggregates that count orders and customers together.

Counting distinct receipts and distinct customers in one aggregation makes
Spark expand every sale line once per distinct column.  A receipt has one
customer, so the lines are first reduced to one row per group and receipt;
orders are then a plain count and customers the only distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_orders_and_customers(
    sales: DataFrame, by: list[str], line_sums: dict[str, Column]
) -> DataFrame:
    """Per ``by`` group: each ``line_sums`` entry (name -> an additive
    aggregate over lines, such as a sum or a count), ``orders`` (distinct
    receipts) and ``customers`` (distinct non-null customers)."""
    per_receipt = sales.groupBy(*by, "receipt_id", "customer_id").agg(
        *[agg.alias(name) for name, agg in line_sums.items()]
    )
    return per_receipt.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in line_sums],
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
