"""Join helpers for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Left join a dimension ``right`` (unique on ``key``) onto ``left``.

    A NULL key never matches, but in a shuffled join all NULL-key rows hash to
    one partition; anonymous sales make that a hot key.  With ``spread_by``,
    NULL-key rows get a salt in 1..buckets taken from that column, so they
    spread over many partitions, while rows with a key keep salt 0, the only
    salt the dimension side carries.  When Catalyst broadcasts the dimension
    the salt costs nothing.
    """
    if spread_by is None:
        return left.join(right, key, "left")
    salt = (
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(buckets)) + 1)
        .otherwise(F.lit(0))
        .cast("long")
    )
    salted_left = left.withColumn("_salt", salt)
    # The dimension's salt is derived from its key (always 0 for a non-null
    # key) rather than a literal, so the optimizer keeps it as a join key.
    salted_right = right.withColumn("_salt", F.coalesce(F.col(key) * 0, F.lit(0)).cast("long"))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")


# Most rows a join side may hold to be broadcast by the helper below.  A
# broadcast copy goes to every executor, so the bound is on rows, checked
# before the plan is built, not on what the data happens to hold today.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(df marked for broadcast, True)`` when ``df`` holds at most
    ``max_rows`` rows, else ``(df, False)`` so the join shuffles both sides
    (adaptive execution then splits skewed partitions).

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large side; pass a frame that is cheap to read again (a dimension table
    or a checkpointed result)."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)
