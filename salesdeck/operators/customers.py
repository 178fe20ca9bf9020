"""Customers who come back: repeat orders per channel and monthly retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions import ratio


def repeat_customer_rate(master: DataFrame) -> DataFrame:
    """Customers of counted lines, and those with two or more orders, for the shop and per channel.

    A channel's row looks at that channel's lines only. The first and last order id of a
    customer tell whether there are two, so no set of orders is ever built.
    """
    counted = master.where(F.col("is_counted") & F.col("customer_id").isNotNull())
    per_channel = counted.groupBy("customer_id", "channel_id").agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
    per_shop = per_channel.groupBy("customer_id").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    measures = F.count("*").alias("customers"), F.count_if(F.col("low") < F.col("high")).alias("repeat_customers")
    shop = per_shop.agg(*measures).select(F.lit("shop").alias("level"), F.lit("").alias("channel_id"), "*")
    channels = per_channel.where("channel_id is not null").groupBy("channel_id").agg(*measures).select(F.lit("channel").alias("level"), "*")
    both = shop.unionByName(channels)
    return both.withColumn("repeat_rate_pct", ratio(F.col("repeat_customers"), F.col("customers"), 1, 100))


def _month_number(year_month: Column) -> Column:
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int")


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month.

    ``sales`` are sales lines. A customer has at most one row per month before the window,
    so a customer with very many orders makes no large group.
    """
    bought = sales.where("customer_id is not null and year_month is not null").select("customer_id", "year_month").distinct()
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    months = bought.withColumn("cohort_month", first).groupBy("cohort_month", "year_month").agg(F.count("*").alias("customers"))
    later = (_month_number(F.col("year_month")) - _month_number(F.col("cohort_month"))).alias("months_later")
    size = F.max(F.when(F.col("year_month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    sized = months.select("cohort_month", later, size.alias("cohort_size"), "customers")
    return sized.withColumn("retention_pct", ratio(F.col("customers"), F.col("cohort_size"), 1, 100))


def customer_channel_moves(clean: DataFrame) -> DataFrame:
    """On which channel customers place their next order, staying on one included.

    An order counts once, with the customer, channel and time of its earliest sales line. A customer
    with very many orders is split by months: only the first order of a month looks at an earlier one.
    """
    lines = clean.where("is_counted and is_sale and customer_id is not null and channel_id is not null and created_ts is not null")
    first = F.min(F.struct("created_ts", "export_row", "customer_id", "channel_id", "year_month"))
    purchases = lines.groupBy("order_id").agg(first.alias("p")).select("p.*")
    month, purchase = ["customer_id", "year_month"], F.struct("created_ts", "export_row", "channel_id")
    within = purchases.withColumn("before", F.lag(purchase).over(Window.partitionBy(*month).orderBy("created_ts", "export_row")))
    last = purchases.groupBy(*month).agg(F.max(purchase).alias("last"))
    earlier = last.select(*month, F.lag("last").over(Window.partitionBy("customer_id").orderBy("year_month")).alias("earlier"))
    came_from = F.coalesce("before.channel_id", "earlier.channel_id")
    moves = within.join(earlier, month).select(came_from.alias("from_channel"), F.col("channel_id").alias("to_channel"), "customer_id")
    per_customer = moves.where("from_channel is not null").groupBy("from_channel", "to_channel", "customer_id").agg(F.count("*").alias("n"))
    sums = per_customer.groupBy("from_channel", "to_channel").agg(F.sum("n").alias("moves"), F.count("*").alias("customers"))
    leaving = F.sum("moves").over(Window.partitionBy("from_channel"))
    return sums.withColumn("share_pct", F.col("moves") * F.lit(100.0) / leaving)
