"""Importing the delivery of another chain."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.tables import read_table_at, write_table
from tillroll.session import checkpoint_root, work_dir
from tillroll.sources.mapping import LINE_TYPES, mapped_sales_lines

#: A chain whose orders carry the price before discount, as floating-point numbers.
ORDER_SYSTEM = {
    "lines": {
        "table": "lineitem",
        "columns": {
            "receipt_id": "l_orderkey",
            "line_no": "l_linenumber",
            "shop_id": "l_suppkey",
            "product_id": "l_partkey",
            "quantity": "l_quantity",
            "amount": "cast(l_extendedprice as decimal(12,2)) * (1 - cast(l_discount as decimal(4,2)))",
        },
    },
    "receipts": {
        "table": "orders",
        "columns": {"receipt_id": "o_orderkey", "sold_at": "o_orderdate", "customer_id": "o_custkey"},
    },
    "products": {"table": "part", "columns": {"product_id": "p_partkey", "category": "p_type"}},
    "members": {"table": "customer", "columns": {"customer_id": "c_custkey", "segment": "c_mktsegment"}},
}


def mapped_sales_import(spark: SparkSession, root: str, mapping=ORDER_SYSTEM, fmt: str = "parquet") -> DataFrame:
    """Write the sales lines of a delivery and, apart from them, its invalid lines with the reason."""
    checkpoint_root(spark)
    out = work_dir(spark, "mapped_sales_import", fresh=True)
    checked = mapped_sales_lines(spark, root, mapping, fmt).checkpoint()
    write_table(checked.where("reject_reason IS NOT NULL"), os.path.join(out, "quarantine"))
    write_table(checked.where("reject_reason IS NULL").drop("reject_reason"), os.path.join(out, "sales_lines"))
    return read_table_at(spark, os.path.join(out, "sales_lines"), columns=list(LINE_TYPES))


MAPPED_SALES_IMPORT_SQL = """
SELECT l_orderkey AS receipt_id, l_linenumber AS line_no, o_orderdate AS sold_at, l_suppkey AS shop_id,
       o_custkey AS customer_id, coalesce(lower(trim(c_mktsegment)), 'unknown') AS segment, l_partkey AS product_id,
       coalesce(lower(trim(p_type)), 'unknown') AS category, l_quantity::BIGINT AS quantity,
       l_extendedprice::DECIMAL(12,2) * (1 - l_discount::DECIMAL(4,2)) AS amount
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN part ON p_partkey = l_partkey
WHERE o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
"""
