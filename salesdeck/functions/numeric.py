"""Exact sums and half-even rounding, as the reports publish them.

Money stays decimal from the line to the report; Spark's ``round`` is half-up, so
reports use ``bround``. Ratios are computed from the unrounded decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_MONEY = T.DecimalType(38, 2)

# Operand types for ratios: narrow enough that Spark keeps 14 or more decimal places
# in the quotient, so the final half-even rounding sees the exact value.
RATIO_NUMERATOR = T.DecimalType(28, 8)
RATIO_DENOMINATOR = T.DecimalType(28, 4)


def total(c: Column | str) -> Column:
    """Sum that skips nulls and is 0, not null, when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0))


def money(c: Column | str) -> Column:
    """A money value rounded half-even to 2 places, as decimal(38,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, 2).cast(REPORT_MONEY)


def quotient(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``scale`` x numerator / denominator rounded half-even to ``places``; null on a zero divisor."""
    num = numerator.cast(RATIO_NUMERATOR)
    if scale != 1:
        num = (num * F.lit(scale)).cast(RATIO_NUMERATOR)
    q = F.try_divide(num, denominator.cast(RATIO_DENOMINATOR))
    return F.bround(q, places).cast("double")


def ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """As ``quotient``, but 0.0 when the divisor is zero or missing."""
    return F.coalesce(quotient(numerator, denominator, places, scale), F.lit(0.0))
