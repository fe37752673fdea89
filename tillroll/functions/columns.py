"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money totals are decimal(22,2): the sum of a decimal(12,2) amount.
MONEY = "decimal(22,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: str | Column, unknown: str = "unknown") -> Column:
    """Trimmed, lower-cased label; a missing value becomes ``unknown``."""
    return F.coalesce(F.lower(F.trim(_col(c))), F.lit(unknown))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, kept at two decimal places."""
    return F.sum(_col(c)).cast(MONEY)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a wall-clock timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def weekday_no(ts: str | Column) -> Column:
    """Day of week, Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. 'Wednesday'."""
    return F.date_format(_col(ts), "EEEE")


EPOCH = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000


def wall_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp
    (timestamp_ntz), independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))
