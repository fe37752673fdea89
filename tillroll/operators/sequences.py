"""Products that customers buy one after another over their visits."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

#: More sets than any customer has visits; sequences may be of any length.
ANY_LENGTH = 2**31 - 1


def purchase_sequences(sales: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of product sets that at least ``min_support`` of the customers bought in order.

    A visit is a receipt; returns and lines without a product do not count.
    Products that too few customers bought are left out before visits are put
    together, as no frequent sequence holds one.  That keeps even a very
    frequent buyer's visits small.
    """
    checkpoint_root(sales.sparkSession)
    bought = sales.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0")
    bought = bought.select("customer_id", "sold_at", "receipt_id", "product_id").distinct().checkpoint()
    customers = bought.select("customer_id").distinct().count()
    buyers = bought.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("n"))
    common = buyers.where(F.col("n") / max(customers, 1) >= min_support).select("product_id")
    visits = bought.join(common, "product_id").groupBy("customer_id", "sold_at", "receipt_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("items")
    )
    ordered = F.sort_array(F.collect_list(F.struct("sold_at", "receipt_id", "items")))
    histories = visits.groupBy("customer_id").agg(ordered["items"].alias("sequence")).select("sequence").checkpoint()
    held = histories.count()
    if not held:
        return sales.sparkSession.createDataFrame([], "sequence array<array<bigint>>, customers bigint, support double")
    # The share among the customers left, and a little less, as the exact test follows.
    share = min(1.0, min_support * customers / held) * (1 - 1e-9)
    found = PrefixSpan(minSupport=share, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    support = F.col("freq") / F.lit(customers)
    return found.select(F.transform("sequence", lambda items: F.sort_array(items)).alias("sequence"), F.col("freq").alias("customers"), support.alias("support")).where(F.col("support") >= min_support)
