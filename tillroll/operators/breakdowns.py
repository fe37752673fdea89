"""Sales broken down by any lists of fields, with subtotals, in one pass.

The lines are first reduced to one row for each combination of the fields used
and receipt.  Each such row then goes once to every level of every breakdown,
where orders and customers are counted anew, as one receipt or customer can
stand in several groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, pct
from tillroll.functions.grains import with_orders_and_customers
from tillroll.plans.sales_lines import over_sales_lines

#: Fields to group by, as expressions over the sales lines with their shop, channel and payment type.
FIELDS = {
    "region_name": "region_name",
    "format": "format",
    "channel": "channel",
    "payment_type": "coalesce(payment_type, 'unknown')",
    "segment": "segment",
    "category": "category",
    "year": "year(sold_at)",
    "month": "month(sold_at)",
    "weekday_no": "weekday(sold_at) + 1",
    "hour": "hour(sold_at)",
}
SEASON_REACH_AND_WEB = {
    "season": ["month", "weekday_no"],
    "reach": ["region_name", "segment", "category"],
    "web": ["channel", "year", "category"],
}


def breakdown_pack(sales: DataFrame, shops: DataFrame, breakdowns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Sales, orders and customers of each named list of fields, of the list without its last field, and so on.

    ``sales`` must carry ``channel`` and ``payment_type``.  ``share_pct`` and
    ``reach_pct`` compare with the group one field shorter.  Values are given
    as text, with NULL for a missing one.
    """
    used = sorted({field for fields in breakdowns.values() for field in fields})
    if unknown := set(used) - FIELDS.keys():
        raise ValueError(f"unknown fields {sorted(unknown)}; there are {sorted(FIELDS)}")
    located = sales.join(shops.select("shop_id", "region_name", "format"), "shop_id")
    valued = located.select(*(F.expr(FIELDS[f]).cast("string").alias(f) for f in used), "receipt_id", "customer_id", "amount")
    reduced = valued.groupBy(*used, "receipt_id", "customer_id").agg(F.sum("amount").alias("amount"))
    levels = [
        F.struct(F.lit(name).alias("breakdown"), F.array(*fields[:n]).cast("array<string>").alias("group_values"))
        for name, fields in breakdowns.items()
        for n in range(len(fields) + 1)
    ]
    spread = reduced.select("receipt_id", "customer_id", "amount", F.explode(F.array(*levels)).alias("level"))
    key = ["breakdown", "group_values"]
    groups = with_orders_and_customers(
        spread.select("level.*", "receipt_id", "customer_id", "amount"), key, {"sales": F.sum("amount")}
    )
    # Each group goes to the window of the group above it and heads a window of its own,
    # so the groups are computed once.
    shorter = F.slice("group_values", F.lit(1), F.greatest(F.size("group_values") - 1, F.lit(0)))
    above = F.when(F.size("group_values") > 0, shorter)
    places = F.array(
        F.struct(above.alias("under"), F.lit(False).alias("head")),
        F.struct(F.col("group_values").alias("under"), F.lit(True).alias("head")),
    )
    family = Window.partitionBy("breakdown", "under")
    return (
        groups.select("*", F.inline(places))
        .withColumn("_sales", F.max(F.when(F.col("head"), F.col("sales"))).over(family))
        .withColumn("_customers", F.max(F.when(F.col("head"), F.col("customers"))).over(family))
        .where(~F.col("head"))
        .select(
            *key,
            F.col("sales").cast(MONEY).alias("sales"),
            "orders",
            "customers",
            pct("sales", "_sales").alias("share_pct"),
            pct("customers", "_customers").alias("reach_pct"),
        )
    )


def _level_sql(name: str, values: list[str]) -> str:
    groups = f"[{', '.join(f'({v})::VARCHAR' for v in values)}]::VARCHAR[]"
    above = f"[{', '.join(f'({v})::VARCHAR' for v in values[:-1])}]::VARCHAR[]" if values else "NULL::VARCHAR[]"
    return (
        f"SELECT '{name}' AS breakdown, {groups} AS group_values, {above} AS above, sum(amount) AS sales, "
        "count(DISTINCT receipt_id) AS orders, count(DISTINCT customer_id) AS customers FROM w GROUP BY ALL"
    )


_VALUES_SQL = {"year": "year(sold_at)", "month": "month(sold_at)", "weekday_no": "isodow(sold_at)"}
BREAKDOWN_PACK_SQL = over_sales_lines(f"""
, w AS (SELECT l.*, s.region_name FROM sales_lines_wide l JOIN shops s USING (shop_id)),
g AS ({" UNION ALL ".join(
    _level_sql(name, [_VALUES_SQL.get(f, f) for f in fields[:n]])
    for name, fields in SEASON_REACH_AND_WEB.items()
    for n in range(len(fields) + 1)
)})
SELECT g.breakdown, g.group_values, g.sales, g.orders, g.customers,
       100 * g.sales::DOUBLE / nullif(p.sales, 0) AS share_pct,
       100 * g.customers::DOUBLE / nullif(p.customers, 0) AS reach_pct
FROM g LEFT JOIN g p ON p.breakdown = g.breakdown AND p.group_values = g.above
""")
