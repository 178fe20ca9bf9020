"""What campaigns and vouchers bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions import money, ratio, strip_white_space, total
from salesdeck.functions.numeric import quotient
from salesdeck.operators.reports import order_rollup


def campaign_scorecard(master: DataFrame) -> DataFrame:
    """Orders, value and margin per campaign label, and the lift in order value over unlabelled orders.

    Labels are stripped of white space; orders without a usable one have the empty label.
    """
    orders = order_rollup(master, total("line_contribution_margin").alias("margin"))
    label = F.coalesce(strip_white_space(F.col("promo_label")), F.lit(""))
    sums = orders.groupBy(label.alias("label")).agg(
        F.count("*").alias("orders"), total("units").cast("bigint").alias("units"), total("gmv").alias("gmv"), total("margin").alias("margin"),
    )
    mean = (F.col("gmv").cast("decimal(28,8)") / F.col("orders").cast("decimal(28,4)")).cast("decimal(28,8)")
    base = sums.where("label = ''").select(mean.alias("mean")).scalar()
    return sums.select(
        "label", "orders", "units", money("gmv").alias("gmv"), money("margin").alias("contribution_margin"),
        ratio(F.col("gmv"), F.col("orders"), 2).alias("aov"),
        ratio(F.col("margin"), F.col("gmv"), 1, 100).alias("margin_pct"),
        quotient(mean - base, base, 1, 100).alias("aov_lift_pct"),
    )


def voucher_performance(flagged_vouchers: DataFrame, orders: DataFrame, master: DataFrame) -> DataFrame:
    """Redemptions of every voucher, and the sales and margin of the orders it was chosen for.

    An order with several redemptions belongs to the voucher that its master lines carry.
    """
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    used = flagged_vouchers.join(known, "order_id", "left").groupBy("voucher_id").agg(
        F.count("*").alias("redemptions"), F.count_if("orphan_voucher").alias("orphan_redemptions"),
        F.count_if(F.col("known").isNull()).alias("unknown_redemptions"),
    )
    sold = master.where("is_counted and voucher_id is not null").groupBy("voucher_id").agg(
        F.count_distinct(F.when(F.col("is_sale"), F.col("order_id"))).alias("orders"),
        F.sum(F.when(F.col("is_sale"), F.col("line_gmv"))).alias("gmv"), F.sum("line_contribution_margin").alias("margin"),
    )
    zero = F.lit(0)
    return used.join(sold, "voucher_id", "left").select(
        "voucher_id", "redemptions", "orphan_redemptions", "unknown_redemptions", F.coalesce("orders", zero).cast("bigint").alias("orders"),
        money(F.coalesce("gmv", zero)).alias("gmv"), money(F.coalesce("margin", zero)).alias("contribution_margin"),
    )
