"""Another chain's delivery, read through a column mapping given as data.

A mapping says, for each part of a delivery, which table holds it and which
SQL expression over that table's columns gives each field:

    {"lines": {"table": "positions", "columns": {"receipt_id": "bon", "amount": "price * (1 - discount)", ...}},
     "receipts": {"table": "bons", "columns": {"receipt_id": "id", "sold_at": "closed_at", ...}},
     "products": {...}, "members": {...}}

It can be kept as a JSON file beside the job.  ``shop_id`` may come from the
lines or the receipts.  A CSV delivery also needs a ``schema`` (DDL) for each
part, as column types are not guessed.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_label
from tillroll.functions.joins import left_lookup
from tillroll.sources.readers import table_path

#: Fields of each part; those of sales lines come in the order of the written table.
PARTS = {
    "lines": {"receipt_id", "line_no", "shop_id", "product_id", "quantity", "amount"},
    "receipts": {"receipt_id", "sold_at", "shop_id", "customer_id"},
    "products": {"product_id", "category"},
    "members": {"customer_id", "segment"},
}
LINE_TYPES = {
    "receipt_id": "bigint",
    "line_no": "int",
    "sold_at": "timestamp_ntz",
    "shop_id": "bigint",
    "customer_id": "bigint",
    "segment": "string",
    "product_id": "bigint",
    "category": "string",
    "quantity": "bigint",
    "amount": "decimal(18,4)",
}

Part = Mapping[str, Any]


def read_part(spark: SparkSession, root: str, name: str, part: Part, fmt: str = "parquet") -> DataFrame:
    """One part of a delivery with the library's column names and types."""
    columns = part["columns"]
    if unknown := set(columns) - PARTS[name]:
        raise ValueError(f"{name} has no {sorted(unknown)}; its columns are {sorted(PARTS[name])}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        if "schema" not in part:
            raise ValueError(f"the CSV table {part['table']} needs a schema")
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    if "schema" in part:
        reader = reader.schema(part["schema"])
    rows = reader.load(table_path(spark, root, part["table"], fmt))
    return rows.select(*(F.expr(text).cast(LINE_TYPES[field]).alias(field) for field, text in columns.items()))


def mapped_sales_lines(spark: SparkSession, root: str, mapping: Mapping[str, Part], fmt: str = "parquet") -> DataFrame:
    """The delivery's sales lines with a ``reject_reason``, NULL for valid ones.

    A line is invalid without its receipt, sale time or amount.  Repeated lines
    are kept.  Products and members that are missing have ``unknown`` labels.
    """
    lines, receipts, products, members = (read_part(spark, root, name, mapping[name], fmt) for name in PARTS)
    segments = members.select("customer_id", clean_label("segment").alias("segment"))
    known = left_lookup(receipts.withColumn("_found", F.lit(True)), segments, "customer_id", spread_by="receipt_id")
    categories = products.select("product_id", clean_label("category").alias("category"))
    joined = left_lookup(lines.join(known, "receipt_id", "left"), categories, "product_id", spread_by="receipt_id")
    reason = (
        F.when(F.col("_found").isNull(), "orphan").when(F.col("sold_at").isNull(), "null_sold_at").when(F.col("amount").isNull(), "missing_amount")
    )
    unknown = {label: F.coalesce(label, F.lit("unknown")) for label in ("segment", "category")}
    return joined.withColumns(unknown | {"reject_reason": reason}).select(*LINE_TYPES, "reject_reason")
