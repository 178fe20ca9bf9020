"""Low-memory distinct counts with HyperLogLog sketches.

An exact distinct count keeps every order id of a group until the final merge; a
sketch keeps a fixed few kilobytes per group whatever the volume, and partial
sketches merge on the map side. With ``LG_K`` = 16 (65,536 buckets, about 32 KB per
group) the relative standard error is about 0.4%, so the 2% bound holds at five
standard deviations. The sketches are Spark's built-in ``hll_sketch_agg``; they can
also be stored and merged later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions import total

LG_K = 16


def _approx(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), LG_K)).cast("double")


def _aov(gmv: F.Column, orders: F.Column) -> F.Column:
    return F.coalesce(F.bround(F.try_divide(gmv.cast("double"), orders), 2), F.lit(0.0))


def approx_kpi_distinct_counts(master: DataFrame) -> DataFrame:
    """Approximate KPI orders and customers, with exact gross GMV over approximate orders."""
    counted = master.where(F.col("is_counted"))
    sums = counted.agg(
        _approx("order_id").alias("orders"),
        _approx("customer_id").alias("unique_customers"),
        total(F.when(F.col("is_sale"), F.col("line_gmv"))).alias("_gmv"),
    )
    return sums.select("orders", "unique_customers", _aov(F.col("_gmv"), F.col("orders")).alias("aov"))


def approx_monthly_orders(master: DataFrame) -> DataFrame:
    """Approximate distinct counted orders for each month that has a sales line."""
    counted = master.where(F.col("is_counted") & F.col("year_month").isNotNull())
    sums = counted.groupBy("year_month").agg(
        _approx("order_id").alias("orders"), F.count_if(F.col("is_sale")).alias("_sale_lines")
    )
    return sums.where("_sale_lines > 0").select("year_month", "orders")


def approx_channel_orders(master: DataFrame) -> DataFrame:
    """Approximate distinct orders and order value per known channel listing."""
    keys = ["channel_id", "channel_name", "is_own_store_bool"]
    counted = master.where(F.col("is_counted") & F.col("channel_name").isNotNull())
    sums = counted.groupBy(*keys).agg(_approx("order_id").alias("orders"), total("line_gmv").alias("_gmv"))
    return sums.select(*keys, "orders", _aov(F.col("_gmv"), F.col("orders")).alias("aov"))
