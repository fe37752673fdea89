"""Declared schemas of the raw tables as the tills, web shop and member system
deliver them.  Reading with a declared schema (never inferring) keeps types
stable across deliveries and lets CSV files be read the same way as Parquet.

Times are wall-clock shop times without a zone (timestamp_ntz); money is
decimal with two places.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TS = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOPS = _schema(
    ("shop_id", BIGINT),
    ("shop_code", STRING),
    ("shop_name", STRING),
    ("city", STRING),
    ("region_name", STRING),
    ("format", STRING),
    ("opened_on", DATE),
    ("closed_on", DATE),
    ("floor_area_m2", INT),
)

PRODUCTS = _schema(
    ("product_id", BIGINT),
    ("sku", STRING),
    ("product_name", STRING),
    ("category", STRING),
    ("brand", STRING),
    ("list_price", DecimalType(10, 2)),
    ("launched_on", DATE),
    ("tags", ArrayType(STRING)),
)

MEMBERS = _schema(
    ("customer_id", BIGINT),
    ("member_no", STRING),
    ("full_name", STRING),
    ("email", STRING),
    ("segment", STRING),
    ("home_shop_id", BIGINT),
    ("registered_at", TS),
    ("birth_year", INT),
    ("created_at", TS),
)

MEMBER_UPDATES = _schema(
    ("change_id", BIGINT),
    ("customer_id", BIGINT),
    ("op", STRING),
    ("changed_at", TS),
    ("segment", STRING),
    ("email", STRING),
    ("home_shop_id", BIGINT),
    ("registered_at", TS),
)

RECEIPTS = _schema(
    ("receipt_id", BIGINT),
    ("shop_id", BIGINT),
    ("till_no", INT),
    ("cashier_code", STRING),
    ("sold_at", TS),
    ("received_at", TS),
    ("customer_id", BIGINT),
    ("channel", STRING),
    ("payment_type", STRING),
    ("status", STRING),
    ("header_total", DecimalType(12, 2)),
)

RECEIPT_LINES = _schema(
    ("receipt_id", BIGINT),
    ("line_no", INT),
    ("product_id", BIGINT),
    ("quantity", INT),
    ("unit_price", DecimalType(10, 2)),
    ("discount_amount", DecimalType(10, 2)),
    ("net_amount", DecimalType(12, 2)),
    ("promo_code", STRING),
    ("scanned_at", TS),
)

PRODUCT_COSTS = _schema(
    ("product_id", BIGINT),
    ("valid_from", DATE),
    ("unit_cost", DecimalType(10, 2)),
)

REWARD_ENTRIES = _schema(
    ("entry_id", BIGINT),
    ("customer_id", BIGINT),
    ("receipt_id", BIGINT),
    ("kind", STRING),
    ("points", INT),
    ("booked_at", TS),
)

STOCK_LEVELS = _schema(
    ("level_id", BIGINT),
    ("shop_id", BIGINT),
    ("product_id", BIGINT),
    ("stock_date", DATE),
    ("on_hand", INT),
)

FEEDBACK = _schema(
    ("feedback_id", BIGINT),
    ("receipt_id", BIGINT),
    ("customer_id", BIGINT),
    ("given_at", TS),
    ("score", INT),
    ("comment", STRING),
)

SCHEMAS: dict[str, StructType] = {
    "shops": SHOPS,
    "products": PRODUCTS,
    "members": MEMBERS,
    "member_updates": MEMBER_UPDATES,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "product_costs": PRODUCT_COSTS,
    "reward_entries": REWARD_ENTRIES,
    "stock_levels": STOCK_LEVELS,
    "feedback": FEEDBACK,
}
