"""Shared column expressions used by every operator."""

from tillroll.functions.columns import (
    MONEY,
    clean_label,
    money_sum,
    pct,
    ratio,
    year_month,
    weekday_no,
    weekday_name,
)
from tillroll.functions.ranking import dense_share, with_rank, with_share

__all__ = [
    "MONEY",
    "clean_label",
    "money_sum",
    "pct",
    "ratio",
    "year_month",
    "weekday_no",
    "weekday_name",
    "dense_share",
    "with_rank",
    "with_share",
]
