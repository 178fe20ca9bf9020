"""Master layer: clean lines with catalog, channel and voucher attributes and line margins.

The catalog and channel joins are ordinary left joins, so a key listed twice in a
dimension yields two master lines, as the reports expect. Both dimensions are small
and Spark broadcasts them when their file-size estimate is under the broadcast
threshold, never by a forced hint; the voucher side grows with the orders and is
joined by shuffle on ``order_id``. Because the chosen voucher is unique per order
(an aggregation output), the optimizer drops that join entirely from every report
that does not read ``voucher_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.operators.clean import CLEAN_COLUMNS
from salesdeck.operators.vouchers import clean_vouchers, first_voucher_per_order

LINE_MONEY = T.DecimalType(38, 8)
LINE_PROFIT = T.DecimalType(25, 4)
RATE = T.DecimalType(5, 4)

MASTER_COLUMNS = CLEAN_COLUMNS + [
    "category", "brand", "list_price", "channel_name", "commission_rate",
    "is_own_store", "voucher_id", "is_own_store_bool", "line_commission",
    "line_net_revenue", "line_gross_profit", "line_contribution_margin",
]


def enrich_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join on exact ``sku``: adds category, brand and list_price (never the catalog cost)."""
    dim = _catalog_side(catalog)
    return lines.join(dim, lines["sku"] == dim["_cat_sku"], "left").drop("_cat_sku")


def enrich_channel(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join on exact ``channel_id``: adds channel_name, commission_rate, is_own_store."""
    dim = _channel_side(channels)
    return lines.join(dim, lines["channel_id"] == dim["_ch_id"], "left").drop("_ch_id")


def attach_voucher(lines: DataFrame, first_vouchers: DataFrame) -> DataFrame:
    """Left join to the chosen voucher per order; several redemptions never multiply lines."""
    dim = first_vouchers.select(F.col("order_id").alias("_v_order"), "voucher_id")
    return lines.join(dim, lines["order_id"] == dim["_v_order"], "left").drop("_v_order")


def own_store_flag(text: F.Column) -> F.Column:
    """True only when the upper-cased text is exactly 'TRUE'; never null."""
    return F.upper(text).eqNullSafe("TRUE")


def flag_own_store(channels: DataFrame) -> DataFrame:
    """The channel master with ``is_own_store_bool`` added; repeated listings kept."""
    return channels.select(
        "channel_id", "channel_name", "is_own_store",
        own_store_flag(F.col("is_own_store")).alias("is_own_store_bool"),
    )


def _margin_columns() -> dict[str, F.Column]:
    """Commission (a missing rate is 0), net revenue, gross profit and contribution margin."""
    rate = F.coalesce(F.col("commission_rate"), F.lit(0).cast(RATE))
    commission = (F.col("line_gmv") * rate).cast(LINE_MONEY)
    net = (F.col("line_gmv") - commission).cast(LINE_MONEY)
    return {
        "line_commission": commission,
        "line_net_revenue": net,
        "line_gross_profit": (F.col("line_gmv") - F.col("line_cogs")).cast(LINE_PROFIT),
        "line_contribution_margin": (net - F.col("line_cogs")).cast(LINE_MONEY),
    }


def line_margins(lines: DataFrame) -> DataFrame:
    """Commission (a missing rate is 0), net revenue, gross profit and contribution margin per line."""
    return lines.withColumns(_margin_columns())


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("sku").alias("_cat_sku"), "category", "brand", "list_price")


def _channel_side(channels: DataFrame) -> DataFrame:
    return channels.select(F.col("channel_id").alias("_ch_id"), "channel_name", "commission_rate", "is_own_store")


def _assemble(clean: DataFrame, catalog: DataFrame, channels: DataFrame, chosen: DataFrame | None) -> DataFrame:
    """Join the dimensions to the clean lines and derive the master columns in one projection.

    The vouchers come first: that join shuffles the lines, which do not carry the dimensions' columns yet.
    """
    cat, ch = _catalog_side(catalog), _channel_side(channels)
    joined = clean
    if chosen is not None:
        v = chosen.select(F.col("order_id").alias("_v_order"), "voucher_id")
        joined = joined.join(v, clean["order_id"] == v["_v_order"], "left")
        voucher = F.col("voucher_id")
    else:
        voucher = F.lit(None).cast("string")
    joined = joined.join(cat, clean["sku"] == cat["_cat_sku"], "left").join(
        ch, clean["channel_id"] == ch["_ch_id"], "left"
    )
    derived = {
        "voucher_id": voucher,
        "is_own_store_bool": own_store_flag(F.col("is_own_store")),
        **_margin_columns(),
    }
    return joined.select([derived[c].alias(c) if c in derived else F.col(c) for c in MASTER_COLUMNS])


def master_lines_without_voucher(clean: DataFrame, catalog: DataFrame, channels: DataFrame) -> DataFrame:
    """Master lines of ``clean`` with a null ``voucher_id``: every column that only
    depends on the line itself and the static dimensions, as incremental jobs need."""
    return _assemble(clean, catalog, channels, None)


def build_master_lines(
    clean: DataFrame, catalog: DataFrame, channels: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """The master layer from the clean layer, the dimensions and the raw voucher export."""
    chosen = first_voucher_per_order(clean_vouchers(vouchers, clean))
    return _assemble(clean, catalog, channels, chosen)


def counted_population(master: DataFrame) -> DataFrame:
    """Master lines that count; reversals stay, so sums over them are net of returns."""
    return master.where(F.col("is_counted"))


def sales_population(master: DataFrame) -> DataFrame:
    """Counted master lines that are sales; reversal rows left out, so sums are gross."""
    return master.where(F.col("is_counted") & F.col("is_sale"))


POPULATION_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "channel_id", "sku", "year_month",
    "quantity", "line_gmv", "line_net_revenue", "line_contribution_margin",
]
