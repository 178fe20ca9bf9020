"""Selling prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_changes(clean: DataFrame) -> DataFrame:
    """Sales whose price differs from the sale before, per product code and channel.

    Sales follow each other by line time, then export row; a line without a usable price or time is
    no sale here. The line before is first looked for within the day. Only the first sale of a day
    takes the last one of an earlier day, so a product with very many sales is split by days and no
    task holds more than one of its days, or one row for each.
    """
    sales = clean.where("is_counted and is_sale and channel_id is not null and created_ts is not null and unit_price_num > 0").select(
        "order_item_id", "sku", "channel_id", "created_ts", "export_row", "date", F.col("unit_price_num").alias("price")
    )
    day, sale = ["sku", "channel_id", "date"], F.struct("created_ts", "export_row", "order_item_id", "price")
    within = sales.withColumn("before", F.lag(sale).over(Window.partitionBy(*day).orderBy("created_ts", "export_row")))
    last = sales.groupBy(*day).agg(F.max(sale).alias("last"))
    earlier = last.select(*day, F.lag("last").over(Window.partitionBy("sku", "channel_id").orderBy("date")).alias("earlier"))
    found = within.join(earlier, day).withColumn("before", F.coalesce("before", "earlier")).where("price != before.price")
    previous = F.col("before.price")
    change = (F.col("price") - previous).cast("double") * 100 / previous.cast("double")
    return found.select(
        "order_item_id", "sku", "channel_id", "created_ts", F.col("before.order_item_id").alias("previous_item_id"),
        previous.alias("previous_price"), "price", change.alias("change_pct"),
    )
