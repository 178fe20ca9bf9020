"""What orders hold: products bought together, and typical order values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.reports import order_rollup

# Quantiles read from these sketches are off by less than half a percent of the rows.
SKETCH_SIZE = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def products_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with their lift.

    A product that fewer orders hold can't be in such a pair and is left out before pairs are
    made, so rarely sold products cost nothing. ``lift`` above 1 means that the two are bought
    together more often than by chance. ``sales`` are sales lines and are read more than once.
    """
    held = sales.where("order_id is not null").select("order_id", "sku").distinct()
    per_product = held.groupBy("sku").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    frequent = held.join(per_product, "sku")
    a, b = (frequent.select("order_id", F.col("sku").alias(f"sku_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together"))
    everything = sales.agg(F.count_distinct("order_id").alias("n")).scalar()
    lift = F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.where(F.col("orders_together") >= min_orders).select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_value_quantiles(master: DataFrame) -> DataFrame:
    """Orders and approximate quantiles of their value per channel, for every month and year.

    An order belongs to the channel and month of its first exported sales line. Months are
    sketched once and their sketches merged to years, so the orders are read only once.
    """
    first = F.min(F.struct("export_row", "channel_id", "year_month")).alias("first")
    orders = order_rollup(master, first).select("first.channel_id", F.col("first.year_month").alias("period"), F.col("gmv").cast("double").alias("gmv"))
    placed = orders.where("channel_id is not null and period is not null")
    months = placed.groupBy("channel_id", "period").agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("gmv", SKETCH_SIZE).alias("sketch")
    )
    years = months.groupBy("channel_id", F.substring("period", 1, 4).alias("period")).agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )

    def quantile(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(share))

    return months.unionByName(years).select("channel_id", "period", "orders", *[quantile(p).alias(name) for name, p in QUANTILES.items()])
