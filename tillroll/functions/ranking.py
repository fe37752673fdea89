"""Share-of-total and rank helpers.

Shares divide by a grand total taken in the same plan: a global aggregate of
the result (exactly one row) is broadcast and joined on, so the shuffle that
builds the result is computed once and read again for the total, where a
scalar subquery would run everything beneath the result a second time.  No
single-partition window runs over rows whose count grows with the data.  Ranks over a whole result use a window without partitioning, so they
are only applied to already aggregated, small results (weekdays, months,
categories, shops).  A running total over rows whose count grows with the
data (products, customers) uses ``running_total_desc``, which splits the
order into value bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import pct

# Number of value bands a running total is split into, and the sketch
# accuracy used to find the cut points between them.
RUNNING_BANDS = 64
BAND_ACCURACY = 10_000


def with_grand_total(
    df: DataFrame, total: Column, name: str, source: DataFrame | None = None
) -> DataFrame:
    """Add column ``name`` holding ``total``, an aggregate over all rows of
    ``source`` (by default ``df`` itself).

    The aggregate has no grouping, so it is exactly one row whatever the size
    of the data; broadcasting it is safe and the join keeps one output row per
    row of ``df``."""
    one_row = (df if source is None else source).agg(total.alias(name))
    return df.crossJoin(F.broadcast(one_row))


def with_share(df: DataFrame, value: str = "sales", out: str = "share_pct") -> DataFrame:
    """Add ``out`` = 100 * value / sum(value) over all rows of ``df``."""
    return (
        with_grand_total(df, F.sum(value), "_total")
        .withColumn(out, pct(F.col(value), F.col("_total")))
        .drop("_total")
    )


def dense_share(df: DataFrame, value: str, by: list[str], out: str) -> DataFrame:
    """Add ``out`` = 100 * value / sum(value) within each ``by`` group."""
    w = Window.partitionBy(*by)
    return df.withColumn(out, pct(F.col(value), F.sum(value).over(w)))


def with_rank(
    df: DataFrame,
    value: str = "sales",
    out: str = "sales_rank",
    by: list[str] | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Add ``out`` = rank() by ``value``; ties share a rank, gaps follow."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*(by or [])).orderBy(order)
    return df.withColumn(out, F.rank().over(w))


def running_total_desc(
    df: DataFrame,
    value: str,
    tiebreak: str,
    out: str,
    bands: int = RUNNING_BANDS,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over every row that sorts at or before
    the row, sorting by ``value`` descending and then ``tiebreak`` ascending.

    The sort is never gathered in one task.  Approximate quantiles of
    ``value`` cut the rows into at most ``bands`` value bands; a band is the
    number of cut points above the row's value, so equal values share a band
    and bands follow the sort order.  Each band's running total is a window
    partitioned by band, and the band's starting offset comes from a table of
    band totals of at most ``bands`` rows, which is broadcast.  The cut points
    (at most ``bands - 1`` values from one aggregate row) enter the plan as
    literals, so every use of them, and any recomputation after a lost
    executor, sees the same bands.
    """
    if bands < 1:
        raise ValueError("bands must be at least 1")
    cuts = []
    if bands > 1:
        cut_at = [i / bands for i in range(1, bands)]
        row = df.select(F.percentile_approx(value, cut_at, BAND_ACCURACY)).first()
        cuts = sorted(set(row[0] or []))
    band = F.lit(0)
    for cut in cuts:
        band = band + F.when(F.col(value) < F.lit(cut), 1).otherwise(0)
    banded = df.withColumn("_band", band)
    totals = banded.groupBy("_band").agg(F.sum(value).alias("_band_total"))
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_band", F.coalesce(F.sum("_band_total").over(before), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy("_band")
        .orderBy(F.col(value).desc(), F.col(tiebreak).asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded.join(F.broadcast(offsets), "_band")
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_band", "_offset")
    )
