"""Sharding by a weighted hash tree of regions, racks and shards.

A row walks down the tree.  At every level each child draws a number from a
hash of the row's key and the child's name, divided by the child's weight, and
the smallest draw wins.  Weights add up towards the root, so shards fill in
proportion to their weights, and a changed weight moves rows only into or out
of the subtree whose weight changed.  :func:`grow` puts a new shard into a
region of its own, so the only rows that move are those that go to it.

Only ``doc_id`` and the tree decide a row's shard.  Rows without a ``doc_id``
share one shard; repeated rows share a shard too, each with its own slot.  An
empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together; a shard is as many such buckets as it needs.
ROWS_PER_BUCKET = 10_000


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> tuple[Shard, ...]:
    """Shards 0 to ``shards - 1`` of equal weight, filled rack by rack."""
    return tuple(
        Shard(f"region{n // (racks * per_rack)}", f"rack{n // per_rack % racks}", n)
        for n in range(shards)
    )


def grow(tree: Sequence[Shard], weight: float = 1.0) -> tuple[Shard, ...]:
    """The tree with one more shard, in a new region."""
    number = max((s.number for s in tree), default=-1) + 1
    taken = {s.region for s in tree}
    region = next(r for r in (f"region{number + i}" for i in range(len(taken) + 1)) if r not in taken)
    return (*tree, Shard(region, "rack0", number, weight))


def _level(nodes: dict[str, dict[str, float]]) -> Column:
    """Map of each node's name to its children with their weights."""
    return F.create_map(
        *(
            part
            for name, children in nodes.items()
            for part in (
                F.lit(name),
                F.array(*(F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in children.items())),
            )
        )
    )


def _pick(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw for this key."""

    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def with_shard(df: DataFrame, tree: Sequence[Shard], key: str, name: str) -> DataFrame:
    """``df`` with the shard number of each row in column ``name``."""
    regions: dict[str, dict[str, float]] = {"": {}}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[str, float]] = {}
    for s in tree:
        rack, leaf = f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"
        regions[""][s.region] = regions[""].get(s.region, 0.0) + s.weight
        racks.setdefault(s.region, {})[rack] = racks.get(s.region, {}).get(rack, 0.0) + s.weight
        leaves.setdefault(rack, {})[leaf] = s.weight
    node = F.lit("")
    for level in (regions, racks, leaves):
        df = df.withColumn(name, _pick(F.col(key), F.element_at(_level(level), node)))
        node = F.col(name)
    return df.withColumn(name, F.substring_index(name, "/", -1).cast("int"))


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> DataFrame:
    """Write ``doc_id``, ``text`` and ``slot`` into one folder per shard and read them back.

    Slots count from 0 without gaps in each shard.  They are given out in hash
    buckets of about ``ROWS_PER_BUCKET`` rows, which start where the buckets
    before them end, so no task holds a whole shard.
    """
    rows = docs.select("doc_id", "text")
    buckets = rows.count() // (ROWS_PER_BUCKET * max(1, len(tree))) + 1
    spread = F.coalesce(F.col("doc_id"), F.crc32("text"), F.lit(0))
    placed = with_shard(rows, tree, "doc_id", "shard").withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit("bucket"), spread), F.lit(buckets))
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id")
    (
        placed.join(starts, ["shard", "bucket"])
        .select(
            "doc_id",
            "text",
            "shard",
            (F.col("start") + F.row_number().over(within) - 1).alias("slot"),
        )
        .write.partitionBy("shard")
        .parquet(path)
    )
    return docs.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
