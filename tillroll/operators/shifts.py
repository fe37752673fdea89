"""Lasting shifts in a shop's share of the chain's sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS = 8
PENALTY = 3


def stretches(series: np.ndarray, least: int = LEAST_WEEKS) -> list[tuple[int, int]]:
    """The series cut where its level changes, as (start, end) of each stretch.

    Dynamic programming over the end of the last stretch finds the cuts with the
    smallest sum of squared differences from the stretches' means and a penalty
    for each cut, which grows with the noise from week to week.  On a tie
    there are fewer cuts, then earlier ones.
    """
    n = len(series)
    if n < 2 * least:
        return [(0, n)]
    penalty = PENALTY * np.log(n) * np.mean(np.diff(series) ** 2) / 2
    level = series - series.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (level, level**2))
    # Differences below rounding error are ties.
    same = 1e-12 * max(squares[-1], 1e-300)
    best: list[tuple[float, int, tuple[int, ...]] | None] = [None] * (n + 1)
    best[0] = (0.0, 0, ())
    for end in range(least, n + 1):
        for start in range(end - least + 1):
            if (before := best[start]) is None:
                continue
            spread = max(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start), 0.0)
            cuts = (*before[2], start) if start else ()
            found = (before[0] + spread + penalty * (start > 0), len(cuts), cuts)
            now = best[end]
            if now is None or found[0] < now[0] - same or (found[0] <= now[0] + same and found[1:] < now[1:]):
                best[end] = found
    cuts = best[n][2]
    return list(zip((0, *cuts), (*cuts, n), strict=True))


def shop_sales_shifts(sales: DataFrame) -> DataFrame:
    """Stretches of weeks in which a shop's share of the chain's sales kept its level.

    One row for each stretch with its first and last Monday, the mean share and
    its ``shift`` from the stretch before.  As shares are compared, seasons that
    all shops have in common cause no shift.
    """
    week = F.trunc(F.to_date("sold_at"), "week")
    weekly = sales.groupBy("shop_id", week.alias("week")).agg(F.sum("amount").alias("sales"))
    # Weeks and shops only from here on.
    chain = weekly.groupBy("week").agg(F.sum("sales").alias("chain"))
    spans = weekly.groupBy("shop_id").agg(F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    share = F.when(F.col("chain") > 0, F.lit(100.0) * F.coalesce("sales", F.lit(0)).cast("double") / F.col("chain").cast("double"))
    series = spans.join(weekly, ["shop_id", "week"], "left").join(chain, "week", "left")

    def shop_stretches(shop: pd.DataFrame) -> pd.DataFrame:
        shop = shop.sort_values("week")
        shares, weeks = shop["share"].to_numpy(), shop["week"].to_numpy()
        found = stretches(shares)
        means = pd.Series([shares[a:b].mean() for a, b in found])
        return pd.DataFrame(
            {
                "shop_id": shop["shop_id"].iloc[0],
                "from_week": [weeks[a] for a, _ in found],
                "to_week": [weeks[b - 1] for _, b in found],
                "mean_share_pct": means,
                "shift": means.diff().astype(object).where(means.diff().notna(), None),
            }
        )

    rows = series.select("shop_id", "week", F.coalesce(share, F.lit(0.0)).alias("share"))
    return rows.groupBy("shop_id").applyInPandas(
        shop_stretches, "shop_id bigint, from_week date, to_week date, mean_share_pct double, shift double"
    )
