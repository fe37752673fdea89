"""Products that are probably listed twice under slightly different names.

Names are compared by their parts of three characters, the rarest first.  Two
names that share enough parts have the first of these near the beginning of both
lists, as what follows it must hold the rest.  So names meet through one of
their rare parts, and those that cannot share enough after it are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 3
#: Keeps rounding from shortening the list of rare parts.
SLACK = 1e-9


def name_parts(name: F.Column) -> F.Column:
    """Distinct strings of three consecutive characters; a shorter name is its own only part."""
    size = F.length(name)
    starts = F.sequence(F.lit(1), F.greatest(size - (PART - 1), F.lit(1)))
    return F.when(size > 0, F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PART)))))


def duplicate_products(products: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of products whose names share at least ``min_similarity`` of their parts.

    Names are lower-cased, and each run of white space counts as one blank.
    """
    name = F.trim(F.regexp_replace(F.lower("product_name"), r"(?U)\s+", " "))
    named = products.select("product_id", name.alias("name")).where("name <> ''")
    # Each name is compared once, however many products have it.
    split = named.groupBy("name").agg(F.min("product_id").alias("id")).withColumn("parts", name_parts(F.col("name")))
    parts = split.select("id", F.explode("parts").alias("part"))
    counts = parts.groupBy("part").agg(F.count("*").alias("names"))
    ranked = parts.join(counts, "part").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("names", "part")))["part"].alias("parts"))
    placed = ranked.select("id", F.size("parts").alias("size"), F.posexplode("parts").alias("place", "part"))
    # With n and m parts, this share of n + m must be common for the similarity.
    share = min_similarity / (1 + min_similarity)
    placed = placed.withColumn("left", F.col("size") - F.col("place")).where(F.col("left") >= F.col("size") * min_similarity - SLACK)
    a, b = placed.alias("a"), placed.alias("b")
    enough = F.least("a.left", "b.left") >= (F.col("a.size") + F.col("b.size")) * share - SLACK
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.id") < F.col("b.id")) & enough)
    pairs = pairs.select(F.col("a.id").alias("id"), F.col("b.id").alias("other_id")).distinct()
    both = F.size(F.array_intersect("parts", "other_parts"))
    close = (
        pairs.join(split, "id")
        .join(split.select(F.col("id").alias("other_id"), F.col("name").alias("other"), F.col("parts").alias("other_parts")), "other_id")
        .select("name", "other", (both / (F.size("parts") + F.size("other_parts") - both)).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    same = split.select("name", F.col("name").alias("other"), F.lit(1.0).alias("similarity"))
    others = named.select(F.col("product_id").alias("_id"), F.col("name").alias("other"))
    found = close.unionByName(same).join(named, "name").join(others, "other")
    return found.where("name <> other AND product_id <> _id OR product_id < _id").select(
        F.least("product_id", "_id").alias("product_id"), F.greatest("product_id", "_id").alias("other_id"), "similarity"
    )


DUPLICATE_PRODUCTS_SQL = r"""
WITH n AS (
  SELECT product_id, trim(regexp_replace(lower(product_name), '[\s\p{Z}\x0B\x85]+', ' ', 'g')) AS name FROM products),
p AS (
  SELECT DISTINCT product_id, substring(name, i, 3) AS part
  FROM (SELECT *, unnest(generate_series(1, greatest(length(name) - 2, 1))) AS i FROM n WHERE name <> '')),
c AS (SELECT product_id, count(*) AS parts FROM p GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS n_both
  FROM p a JOIN p b ON a.part = b.part AND a.product_id < b.product_id GROUP BY ALL)
SELECT pairs.product_id, other_id, n_both::DOUBLE / (x.parts + y.parts - n_both) AS similarity
FROM pairs JOIN c x ON x.product_id = pairs.product_id JOIN c y ON y.product_id = other_id
WHERE similarity >= 0.6
"""
