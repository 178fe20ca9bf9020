"""The spreadsheet form of the reports: conditional sums, distinct counts and means by key.

Business users audit the reports against SUMIFS / COUNTUNIQUEIFS / AVERAGEIFS
formulas; these functions state each such formula as one filtered ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions import is_blank, money, ratio, total
from salesdeck.operators.reports import order_rollup

AGGREGATES = {
    "sum": lambda c: total(c),
    "count_distinct": lambda c: F.count_distinct(c),
    "mean": lambda c: F.avg(c),
}

POPULATIONS = {
    "counted": lambda: F.col("is_counted"),
    "sales": lambda: F.col("is_counted") & F.col("is_sale"),
    "all": lambda: F.lit(True),
}


def metric_by_key(
    master: DataFrame,
    keys: Sequence[str],
    measure: str,
    how: str = "sum",
    where: str | Column = "counted",
    name: str = "value",
) -> DataFrame:
    """``how`` of ``measure`` per distinct non-null ``keys`` over the ``where`` lines.

    ``how`` is ``sum`` (exact, 0 when all null), ``count_distinct`` (non-null values)
    or ``mean``; ``where`` names a population (counted, sales, all) or is a condition.
    Rows with a null key are left out, as a spreadsheet lookup would miss them.
    """
    cond = POPULATIONS[where]() if isinstance(where, str) else where
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return master.where(cond).groupBy(*keys).agg(AGGREGATES[how](F.col(measure)).alias(name))


def gmv_by_month_sheet(master: DataFrame) -> DataFrame:
    """Gross GMV per month from counted sale lines."""
    sums = metric_by_key(master, ["year_month"], "line_gmv", "sum", "sales", "gmv")
    return sums.select("year_month", money("gmv").alias("gmv"))


def gmv_by_sku(master: DataFrame) -> DataFrame:
    """Gross GMV per product code alone, across titles and categories."""
    sums = metric_by_key(master, ["sku"], "line_gmv", "sum", "sales", "gmv")
    return sums.select("sku", money("gmv").alias("gmv"))


def margin_by_channel_id(master: DataFrame) -> DataFrame:
    """Contribution margin per channel id over counted lines, unknown channels included."""
    sums = metric_by_key(master, ["channel_id"], "line_contribution_margin", "sum", "counted", "cm")
    return sums.select("channel_id", money("cm").alias("contribution_margin"))


def mean_order_gmv_by_promo(master: DataFrame) -> DataFrame:
    """Mean order GMV of promoted and unpromoted orders, 2 places half-even.

    The mean is taken as exact sum over count so that it equals the promotion
    report's average order value to the cent.
    """
    orders = order_rollup(master).withColumn("is_promo", ~is_blank(F.col("promo_label")))
    sums = orders.groupBy("is_promo").agg(total("gmv").alias("_gmv"), F.count(F.lit(1)).alias("_n"))
    return sums.select(
        "is_promo", ratio(F.col("_gmv"), F.col("_n"), 2).alias("mean_gmv")
    )


def customers_by_month_channel(master: DataFrame) -> DataFrame:
    """Distinct counted customers per month and channel id (a COUNTUNIQUEIFS grid)."""
    return metric_by_key(
        master, ["year_month", "channel_id"], "customer_id", "count_distinct", "counted", "customers"
    )
