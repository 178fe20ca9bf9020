"""Returned goods: return rates per product, and returns that their reversals do not net out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions import ratio, total


def _units(status: str) -> Column:
    return total(F.when(F.col("status") == status, F.col("quantity"))).cast("bigint")


def return_rate_by_product(master: DataFrame) -> DataFrame:
    """Share of sold units that came back, per product title, over counted lines.

    A return counts once, reversed or not; ``reversed_units`` tells how much was reversed.
    """
    titled = master.where("is_counted and sku is not null and item_name is not null and category is not null")
    sums = titled.groupBy("sku", "item_name", "category").agg(
        total(F.when(F.col("is_sale"), F.col("quantity"))).cast("bigint").alias("units"),
        _units("returned").alias("returned_units"),
        (-_units("reversal")).alias("reversed_units"),
    )
    return sums.withColumn("return_rate_pct", ratio(F.col("returned_units"), F.col("units"), 1, 100))


def reconcile_returns(clean: DataFrame) -> DataFrame:
    """Orders and products whose returned and reversed lines do not cancel out in units or money.

    Positive units are returns never reversed, negative ones reversals without a return;
    0 units with an amount are reversals at another price.
    """
    lines = clean.where(F.col("is_counted") & F.col("status").isin("returned", "reversal"))
    sums = lines.groupBy("order_id", "sku").agg(
        _units("returned").alias("returned_units"),
        (-_units("reversal")).alias("reversed_units"),
        total("line_gmv").cast("decimal(38,4)").alias("open_gmv"),
    )
    open_units = F.col("returned_units") - F.col("reversed_units")
    return sums.select("order_id", "sku", "returned_units", "reversed_units", open_units.alias("open_units"), "open_gmv").where(
        "open_units != 0 or open_gmv != 0"
    )
