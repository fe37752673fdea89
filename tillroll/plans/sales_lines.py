"""The analysis-ready sales lines.

One row per cleaned line of a completed receipt, with the receipt's sale
time, shop and customer, the product's category and the customer's segment.
Every analysis reads this frame:

    receipt_id, line_no, sold_at, shop_id, customer_id, segment,
    product_id, category, quantity, amount

sales = sum(amount), orders = distinct receipt_id, customers = distinct
non-null customer_id, units = sum(quantity).  Returns carry negative amounts
and net off.

Plan shape: the receipt states are joined to members at receipt level (three
times fewer rows than lines), then the lines are shuffled once on
``receipt_id`` for the join with the receipts and deduplicated in place.
The output stays partitioned by ``receipt_id``, so receipt-level rollups on
top need no further shuffle.  ``products`` is a fixed-size dimension that
Catalyst broadcasts by size; ``members`` grows with the business, so its
join is shuffled when large, with anonymous receipts salted.

Sorting, deduplication and receipt-level rollups all hold their rows in one
task's memory at the same time, several times the size of the compressed
shuffle data by which Spark sizes its tasks.  For large tables the join is
therefore dealt to a number of tasks that grows with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.columns import clean_label
from tillroll.functions.joins import left_lookup
from tillroll.plans.ingest import clean_receipts
from tillroll.sources.readers import PosTables, table_bytes

SALES_COLUMNS = [
    "receipt_id",
    "line_no",
    "sold_at",
    "shop_id",
    "customer_id",
    "segment",
    "product_id",
    "category",
    "quantity",
    "amount",
]


# Schema of the written sales-line table: the sales columns plus the
# partition column ``sale_month`` ('yyyy-MM').
SALES_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("shop_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("segment", StringType()),
        StructField("product_id", LongType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("sale_month", StringType()),
    ]
)


#: Bytes of raw line files (about 400,000 lines in Parquet) for each task of the join.
TASK_BYTES = 8_000_000
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def join_tasks(tables: PosTables) -> int | None:
    """Tasks to join the lines in, or None to leave it to Spark, as for small tables.

    The other shuffles of a large delivery start with at least twice as many
    partitions, as a report's groups may grow with the lines.  Adaptive
    execution merges those that turn out small.  The setting stays in the session."""
    spark = tables.spark
    tasks = -(-table_bytes(spark, tables.root, "receipt_lines", tables.fmt) // TASK_BYTES)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    if 2 * tasks > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(2 * tasks))
    return tasks


def product_categories(products: DataFrame) -> DataFrame:
    """product_id -> cleaned category."""
    return products.select("product_id", clean_label("category").alias("category"))


def member_segments(members: DataFrame) -> DataFrame:
    """customer_id -> cleaned segment."""
    return members.select("customer_id", clean_label("segment").alias("segment"))


def sales_lines_from_clean(
    receipts: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    members: DataFrame,
    receipt_extras: tuple[str, ...] = (),
    line_extras: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sales lines from cleaned receipts and lines.

    The lines may still hold exact copies (raw lines); they are dropped with
    ``distinct`` after the join, where the rows are already clustered by
    ``receipt_id``.  ``tasks`` sets the number of tasks of that join.
    """
    completed = receipts.filter(F.col("status") == "completed").select(
        "receipt_id", "sold_at", "shop_id", "customer_id", *receipt_extras
    )
    with_segment = left_lookup(
        completed, member_segments(members), "customer_id", spread_by="receipt_id"
    ).withColumn("segment", F.coalesce("segment", F.lit("unknown")))
    valued = lines.filter(F.col("net_amount").isNotNull()).select(
        "receipt_id",
        "line_no",
        "product_id",
        "quantity",
        F.col("net_amount").alias("amount"),
        *line_extras,
    )
    if tasks:
        # An inner join drops missing keys; they would all go to one task.
        valued, with_segment = (
            df.filter(F.col("receipt_id").isNotNull()).repartition(tasks, "receipt_id") for df in (valued, with_segment)
        )
    sold = valued.join(with_segment, "receipt_id").distinct()
    return (
        left_lookup(sold, product_categories(products), "product_id", spread_by="receipt_id")
        .withColumn("category", F.coalesce("category", F.lit("unknown")))
        .select(*SALES_COLUMNS, *receipt_extras, *line_extras)
    )


def build_sales_lines(
    receipts: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    members: DataFrame,
    shops: DataFrame,
    receipt_extras: tuple[str, ...] = (),
    line_extras: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sales lines straight from the raw tables (ingest rules applied).

    ``receipt_extras`` and ``line_extras`` carry further columns of the
    cleaned receipt (e.g. ``payment_type``, ``channel``) or line (e.g.
    ``discount_amount``, ``promo_code``) along, which saves a second join of
    the lines for analyses that need them.
    """
    return sales_lines_from_clean(
        clean_receipts(receipts, shops), lines, products, members, receipt_extras, line_extras, tasks
    )


def load_sales_lines(
    tables: PosTables,
    receipt_extras: tuple[str, ...] = (),
    line_extras: tuple[str, ...] = (),
) -> DataFrame:
    """Sales lines of a delivery folder, built lazily from its raw tables."""
    return build_sales_lines(
        tables.receipts,
        tables.receipt_lines,
        tables.products,
        tables.members,
        tables.shops,
        receipt_extras,
        line_extras,
        join_tasks(tables),
    )


# The same rules in SQL, as common table expressions over the raw tables
# (receipts, receipt_lines, products, members, shops).  Queries written on
# top of ``sales_lines`` are the reference SQL of the analyses.
SALES_LINES_SQL = """
receipt_states AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY receipt_id
      ORDER BY received_at DESC, (lower(trim(status)) = 'voided') DESC) AS pick
    FROM receipts r)
  WHERE pick = 1),
clean_receipts AS (
  SELECT receipt_id, shop_id, till_no, cashier_code, sold_at, received_at, customer_id,
         channel, lower(trim(payment_type)) AS payment_type, lower(trim(status)) AS status,
         header_total
  FROM receipt_states
  WHERE sold_at IS NOT NULL AND sold_at <= received_at
    AND shop_id IN (SELECT shop_id FROM shops)),
clean_lines AS (
  SELECT DISTINCT * FROM receipt_lines
  WHERE net_amount IS NOT NULL
    AND receipt_id IN (SELECT receipt_id FROM clean_receipts)),
sales_lines_wide AS (
  SELECT l.receipt_id, l.line_no, r.sold_at, r.shop_id, r.customer_id,
         coalesce(lower(trim(m.segment)), 'unknown') AS segment, l.product_id,
         coalesce(lower(trim(p.category)), 'unknown') AS category, l.quantity,
         l.net_amount AS amount, r.payment_type, r.channel, l.discount_amount, l.promo_code
  FROM clean_lines l
  JOIN clean_receipts r ON r.receipt_id = l.receipt_id AND r.status = 'completed'
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN members m ON m.customer_id = r.customer_id),
sales_lines AS (
  SELECT receipt_id, line_no, sold_at, shop_id, customer_id, segment, product_id,
         category, quantity, amount
  FROM sales_lines_wide)
"""


def over_sales_lines(select_sql: str) -> str:
    """Reference SQL: ``select_sql`` run over the sales-line CTEs.

    ``select_sql`` is either a SELECT or, starting with a comma, more common
    table expressions followed by a SELECT."""
    return "WITH " + SALES_LINES_SQL.strip() + "\n" + select_sql.strip()


SALES_LINE_BUILD_SQL = over_sales_lines("SELECT * FROM sales_lines")
