"""Voucher redemptions: orphan flags and the one voucher each order carries.

Both vouchers and canceled orders grow with the order export, so neither side is
ever forced to broadcast; they meet in a shuffle join on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vouchers(vouchers: DataFrame, clean: DataFrame) -> DataFrame:
    """Every redemption with ``orphan_voucher``: its order has at least one canceled clean line.

    One canceled line orphans all of the order's redemptions; an order absent from
    the export orphans none.
    """
    canceled = (
        clean.where(F.col("is_canceled") & F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("_canceled_order"))
        .distinct()
        .withColumn("orphan_voucher", F.lit(True))
    )
    joined = vouchers.join(canceled, vouchers["order_id"] == canceled["_canceled_order"], "left")
    return joined.drop("_canceled_order").withColumn(
        "orphan_voucher", F.coalesce(F.col("orphan_voucher"), F.lit(False))
    )


def first_voucher_per_order(flagged_vouchers: DataFrame) -> DataFrame:
    """Per order, the non-orphan redemption with the smallest ``export_row``.

    An aggregation rather than a window: Spark merges partial minima on the map side,
    and the result is known to be unique per ``order_id``, which lets the optimizer
    drop the voucher join from any report that never reads ``voucher_id``.
    """
    first = F.min(F.struct("export_row", "voucher_id"))
    return (
        flagged_vouchers.where(~F.col("orphan_voucher"))
        .groupBy("order_id")
        .agg(first.alias("_first"))
        .select("order_id", F.col("_first.voucher_id").alias("voucher_id"), F.col("_first.export_row").alias("export_row"))
    )
