"""Member identity groups: member records that belong to one person.

Two members are linked when their trimmed, lower-cased e-mails are equal,
or when their trimmed, lower-cased names are equal and their birth years are
known and equal.  Groups are the connected components of these links.

Links are never built as all pairs of a key group: each member is linked to
the smallest customer_id sharing its key (a star per key), which keeps the
edge count linear in the members even for a very common e-mail.  Components
are then found by iterative min-label propagation with pointer jumping; each
round is checkpointed to the shared checkpoint folder, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def identity_keys(members: DataFrame) -> DataFrame:
    """(customer_id, key) for every linking key of every member."""
    email = F.lower(F.trim("email"))
    name = F.lower(F.trim("full_name"))
    by_email = members.filter(email.isNotNull()).select("customer_id", F.concat(F.lit("e:"), email).alias("key"))
    by_person = members.filter(name.isNotNull() & F.col("birth_year").isNotNull()).select(
        "customer_id", F.concat(F.lit("n:"), name, F.lit("|"), F.col("birth_year").cast("string")).alias("key")
    )
    return by_email.unionByName(by_person)


def star_edges(members: DataFrame) -> DataFrame:
    """Undirected links (src, dst) from each member to the smallest
    customer_id sharing one of its keys."""
    keys = identity_keys(members)
    hubs = keys.groupBy("key").agg(F.min("customer_id").alias("hub"))
    one_way = keys.join(hubs, "key").filter(F.col("customer_id") != F.col("hub")).select(
        F.col("customer_id").alias("src"), F.col("hub").alias("dst")
    )
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) with component = smallest id reachable from id.

    Each round takes the smallest label over a node's neighbours, then jumps
    each label to its own label.  Rounds repeat until no label changes;
    labels only ever decrease, so this always ends.  With ``max_rounds`` set,
    a graph that needs more rounds raises an error instead of returning
    groups that are not yet complete."""
    spark = nodes.sparkSession
    checkpoint_root(spark)
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).checkpoint()
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"identity groups did not settle within {max_rounds} rounds")
        rounds += 1
        offered = edges.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "label"
        )
        hooked = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "component")


def member_identity_groups(members: DataFrame) -> DataFrame:
    """Per member: group_id (smallest customer_id of its group) and
    group_size."""
    nodes = members.select(F.col("customer_id").alias("id")).distinct()
    comps = connected_components(nodes, star_edges(members))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
