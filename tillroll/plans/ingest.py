"""Receipt and sale-line ingest.

Receipts arrive more than once: exact copies, and post-voids (a completed
receipt sent again later as voided).  A receipt's state is its row with the
latest ``received_at``; on a tie there, a voided row wins.  The state must be
valid to enter the cleaned table; invalid states go to quarantine with a
reason.  Sale lines arrive with exact copies and a few orphans.

Plan shape: the state is picked with ``row_number() == 1`` over a window
partitioned by ``receipt_id``.  Spark turns that filter into a partial
window-group limit before the shuffle, so copies are dropped map-side, and
the result stays hash-partitioned on ``receipt_id`` for the join with the
lines.  ``shops`` is a small fixed dimension and is joined as a lookup that
Catalyst broadcasts by its size statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECEIPT_COLUMNS = [
    "receipt_id",
    "shop_id",
    "till_no",
    "cashier_code",
    "sold_at",
    "received_at",
    "customer_id",
    "channel",
    "payment_type",
    "status",
    "header_total",
]

LINE_COLUMNS = [
    "receipt_id",
    "line_no",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "net_amount",
    "promo_code",
    "scanned_at",
]


def normalise_receipts(receipts: DataFrame) -> DataFrame:
    """Trim and lower-case ``status`` and ``payment_type`` (NULL stays NULL)."""
    return receipts.withColumn("status", F.lower(F.trim("status"))).withColumn(
        "payment_type", F.lower(F.trim("payment_type"))
    )


def latest_receipt_states(receipts: DataFrame) -> DataFrame:
    """One row per ``receipt_id``: the row with the latest ``received_at``,
    a voided row winning a tie.  Rows equal on (receipt_id, received_at,
    status) are copies, so the pick does not depend on row order."""
    rows = normalise_receipts(receipts)
    w = Window.partitionBy("receipt_id").orderBy(
        F.col("received_at").desc(), (F.col("status") == "voided").desc()
    )
    return (
        rows.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def receipt_reject_reason(shop_known: str = "_shop_known"):
    """Why a receipt state is invalid, or NULL when it is valid."""
    return (
        F.when(F.col("sold_at").isNull(), F.lit("null_sold_at"))
        .when(F.col("sold_at") > F.col("received_at"), F.lit("sold_after_received"))
        .when(F.col(shop_known).isNull(), F.lit("unknown_shop"))
    )


def checked_receipts(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Latest receipt states with a ``reject_reason`` column (NULL = valid)."""
    known = shops.select("shop_id", F.lit(True).alias("_shop_known"))
    states = latest_receipt_states(receipts)
    return (
        states.join(known, "shop_id", "left")
        .withColumn("reject_reason", receipt_reject_reason())
        .select(*RECEIPT_COLUMNS, "reject_reason")
    )


def clean_receipts(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """The cleaned receipts table: one valid state per receipt."""
    return (
        checked_receipts(receipts, shops)
        .filter(F.col("reject_reason").isNull())
        .select(*RECEIPT_COLUMNS)
    )


def receipt_quarantine(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Invalid receipt states with their ``reject_reason``."""
    return checked_receipts(receipts, shops).filter(F.col("reject_reason").isNotNull())


def checked_lines(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct sale lines with a ``reject_reason`` (NULL = valid).

    A line is valid when its receipt is a cleaned receipt (voided ones
    included) and it has a net amount.  The lines are joined to the receipt
    keys first and deduplicated after: the join leaves them partitioned by
    ``receipt_id``, which already clusters (receipt_id, line_no), so the
    deduplication needs no second shuffle of the largest table.
    """
    keys = clean.select("receipt_id", F.lit(True).alias("_receipt_known"))
    reason = F.when(F.col("_receipt_known").isNull(), F.lit("orphan")).when(
        F.col("net_amount").isNull(), F.lit("missing_amount")
    )
    return (
        lines.join(keys, "receipt_id", "left")
        .withColumn("reject_reason", reason)
        .select(*LINE_COLUMNS, "reject_reason")
        .distinct()
    )


def clean_lines(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """The cleaned lines table: distinct valid lines."""
    return (
        checked_lines(lines, clean)
        .filter(F.col("reject_reason").isNull())
        .select(*LINE_COLUMNS)
    )


def line_quarantine(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct invalid lines with their ``reject_reason``."""
    return checked_lines(lines, clean).filter(F.col("reject_reason").isNotNull())
