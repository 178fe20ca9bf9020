"""Declared schemas of the shop exports.

The exports are read with these types and never inferred, so a renamed or retyped
column fails the read instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_EXPORT = T.StructType(
    [
        T.StructField("order_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("cost_price", T.DecimalType(14, 4)),
        T.StructField("status", T.StringType()),
        T.StructField("promo_label", T.StringType()),
        T.StructField("export_row", T.LongType()),
    ]
)

VOUCHER_USAGE = T.StructType(
    [
        T.StructField("voucher_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("redeemed_at", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("export_row", T.LongType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("cost_price", T.DecimalType(14, 4)),
        T.StructField("list_price", T.DecimalType(14, 4)),
    ]
)

CHANNEL_MASTER = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("commission_rate", T.DecimalType(5, 4)),
        T.StructField("is_own_store", T.StringType()),
    ]
)

TRAFFIC_FUNNEL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("add_to_cart", T.LongType()),
        T.StructField("paid_orders", T.LongType()),
    ]
)

EXCLUSION_LIST = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

PROMO_CALENDAR = T.StructType(
    [
        T.StructField("period_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("voucher_id", T.StringType()),
    ]
)

# Table name -> declared schema, for every export the jobs read.
EXPORTS: dict[str, T.StructType] = {
    "order_export": ORDER_EXPORT,
    "voucher_usage": VOUCHER_USAGE,
    "product_catalog": PRODUCT_CATALOG,
    "channel_master": CHANNEL_MASTER,
    "traffic_funnel": TRAFFIC_FUNNEL,
    "exclusion_list": EXCLUSION_LIST,
    "promo_calendar": PROMO_CALENDAR,
}

# The six exports of one reporting run; the campaign calendar is optional input.
RUN_INPUTS = (
    "order_export",
    "product_catalog",
    "channel_master",
    "voucher_usage",
    "traffic_funnel",
    "exclusion_list",
)
