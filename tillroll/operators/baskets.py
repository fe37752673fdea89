"""Basket analyses: basket sizes, category penetration, category pair
affinity, frequent product sets and association rules.

A basket is a receipt.  Baskets are built per receipt from sales lines that
arrive partitioned by ``receipt_id``, so building them needs no shuffle, and
a basket is bounded by the size of one receipt.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, pct, ratio
from tillroll.functions.ranking import with_grand_total
from tillroll.functions.ranking import with_share
from tillroll.plans.sales_lines import over_sales_lines


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Receipts per number of distinct products, with their average value
    and share of all receipts."""
    per_receipt = sales.groupBy("receipt_id").agg(
        F.count_distinct("product_id").alias("basket_size"), F.sum("amount").alias("value")
    )
    sizes = per_receipt.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("receipts"), F.avg(F.col("value").cast("double")).alias("avg_value")
    )
    return with_share(sizes, "receipts")


def basket_penetration(sales: DataFrame) -> DataFrame:
    """Share of each year's receipts containing each category."""
    y = sales.withColumn("year", F.year("sold_at"))
    with_cat = y.groupBy("year", "category").agg(F.count_distinct("receipt_id").alias("receipts_with"))
    per_year = y.groupBy("year").agg(F.count_distinct("receipt_id").alias("year_receipts"))
    return with_cat.join(per_year, "year").withColumn(
        "penetration_pct", pct("receipts_with", "year_receipts")
    )


def category_baskets(sales: DataFrame) -> DataFrame:
    """(receipt_id, categories): the set of categories of each receipt's
    lines with a positive quantity."""
    return (
        sales.filter(F.col("quantity") > 0)
        .groupBy("receipt_id")
        .agg(F.array_distinct(F.collect_list("category")).alias("categories"))
    )


def category_pair_affinity(sales: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of categories
    bought on the same receipt.

    Receipts are first counted per set of categories.  Far fewer sets than
    receipts occur, and only the sets are taken apart into pairs."""
    sets = (
        category_baskets(sales)
        .groupBy(F.array_sort("categories").alias("categories"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    single = sets.select(F.explode("categories").alias("category"), "receipts").groupBy("category")
    single = single.agg(F.sum("receipts").alias("receipts"))
    pairs = (
        sets.select("categories", "receipts", F.explode("categories").alias("category_a"))
        .select("category_a", "receipts", F.explode("categories").alias("category_b"))
        .where("category_a <> category_b")
        .groupBy("category_a", "category_b")
        .agg(F.sum("receipts").alias("pair_receipts"))
    )
    with_a = pairs.join(single.toDF("category_a", "a_receipts"), "category_a")
    with_both = with_a.join(single.toDF("category_b", "b_receipts"), "category_b")
    return with_grand_total(with_both, F.sum("receipts"), "n", source=sets).select(
        "category_a",
        "category_b",
        "pair_receipts",
        ratio("pair_receipts", "n").alias("support"),
        ratio("pair_receipts", "a_receipts").alias("confidence"),
        F.try_divide(ratio("pair_receipts", "a_receipts"), ratio("b_receipts", "n")).alias("lift"),
    )


def product_baskets(sales: DataFrame) -> DataFrame:
    """(receipt_id, items): distinct products of each receipt's lines with a
    positive quantity; receipts without such products are left out."""
    return (
        sales.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .groupBy("receipt_id")
        .agg(F.array_distinct(F.collect_list("product_id")).alias("items"))
    )


def _fp_model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_product_sets(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every product set bought together on at least ``min_support`` of the
    receipts with products, of any size (parallel FP-growth)."""
    baskets = product_baskets(sales)
    n = baskets.select(F.count(F.lit(1))).scalar()
    sets = _fp_model(baskets, min_support, 1.0).freqItemsets
    return sets.select(
        F.array_sort("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("receipts"),
        ratio(F.col("freq"), n).alias("support"),
    )


def product_association_rules(
    sales: DataFrame, min_support: float = 0.002, min_confidence: float = 0.05
) -> DataFrame:
    """Rules 'these products -> that product' from the frequent sets, with
    support, confidence and lift, keeping confidence >= ``min_confidence``."""
    baskets = product_baskets(sales)
    rules = _fp_model(baskets, min_support, min_confidence).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


BASKET_SIZE_DISTRIBUTION_SQL = over_sales_lines("""
, r AS (SELECT receipt_id, count(DISTINCT product_id) AS basket_size, sum(amount) AS value
        FROM sales_lines GROUP BY ALL)
SELECT basket_size, count(*) AS receipts, avg(value::DOUBLE) AS avg_value,
       100.0 * count(*) / (SELECT count(*) FROM r) AS share_pct
FROM r GROUP BY ALL
""")

BASKET_PENETRATION_SQL = over_sales_lines("""
, c AS (SELECT year(sold_at)::INT AS year, category, count(DISTINCT receipt_id) AS receipts_with
        FROM sales_lines GROUP BY ALL),
y AS (SELECT year(sold_at)::INT AS year, count(DISTINCT receipt_id) AS year_receipts FROM sales_lines GROUP BY ALL)
SELECT c.year, c.category, c.receipts_with, y.year_receipts,
       100.0 * c.receipts_with / y.year_receipts AS penetration_pct
FROM c JOIN y USING (year)
""")

CATEGORY_PAIR_AFFINITY_SQL = over_sales_lines("""
, b AS (SELECT DISTINCT receipt_id, category FROM sales_lines WHERE quantity > 0),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM b),
c AS (SELECT category, count(*) AS k FROM b GROUP BY ALL),
p AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS pair_receipts
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.category <> y.category GROUP BY ALL)
SELECT p.category_a, p.category_b, p.pair_receipts, p.pair_receipts / n.n AS support,
       p.pair_receipts / ca.k AS confidence, (p.pair_receipts / ca.k) / (cb.k / n.n) AS lift
FROM p, n, c ca, c cb WHERE ca.category = p.category_a AND cb.category = p.category_b
""")
