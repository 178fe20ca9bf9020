"""One job per published result: ``(spark, folder) -> DataFrame``.

``folder`` holds the exports as Parquet tables named after them
(``order_export.parquet``, ``product_catalog.parquet``, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesdeck.operators import (
    approx,
    baskets,
    calendar,
    campaigns,
    clean,
    customers,
    growth,
    master,
    pricing,
    quality,
    reports,
    returns,
    sheets,
    views,
)
from salesdeck.operators.vouchers import first_voucher_per_order as _first_voucher
from salesdeck.plans.layers import clean_layer, exports, flagged_vouchers, master_layer, orders, written_clean_layer
from salesdeck.session import new_work_dir
from salesdeck.sources.layers import write_scratch

# The reporting span of the daily grids.
GRID_START = dt.date(2024, 1, 1)
GRID_END = dt.date(2025, 12, 31)


# ---- single-column parsers and flags over every export row -------------------------

def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row's price text as an exact number, 0 when unusable."""
    return clean.normalize_prices(orders(spark, folder)).select("export_row", "unit_price", "unit_price_num")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row's line time parsed to a timestamp, null when unusable."""
    return clean.normalize_timestamps(orders(spark, folder)).select("export_row", "created_at", "created_ts")


def derive_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row's calendar date and reporting month."""
    rows = orders(spark, folder).transform(clean.normalize_timestamps).transform(clean.derive_calendar)
    return rows.select("export_row", "created_ts", "date", "year_month")


def flag_blank_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose product code is missing or blank."""
    return clean.flag_blank_sku(orders(spark, folder)).select("export_row", "sku", "is_blank_sku")


def flag_zero_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows sold at price 0 with a positive quantity."""
    rows = orders(spark, folder).transform(clean.normalize_prices).transform(clean.flag_zero_priced)
    return rows.select("export_row", "unit_price_num", "quantity", "is_zero_priced")


def flag_status(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows classified as canceled, reversal or sale."""
    return clean.flag_status(orders(spark, folder)).select(
        "export_row", "status", "is_canceled", "is_reversal", "is_sale"
    )


def flag_ghost_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose product code is present but not in the catalog."""
    t = exports(spark, folder, "order_export", "product_catalog")
    return clean.flag_ghost_sku(t["order_export"], t["product_catalog"]).select("export_row", "sku", "is_ghost_sku")


def flag_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows of excluded customers or zero-priced positive lines."""
    t = exports(spark, folder, "order_export", "exclusion_list")
    rows = clean.normalize_prices(t["order_export"])
    return clean.flag_excluded(rows, t["exclusion_list"]).select("export_row", "customer_id", "is_excluded")


# ---- clean layer --------------------------------------------------------------------

def dedupe_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One export row per order line id: the earliest exported."""
    return clean.dedupe_order_items(orders(spark, folder))


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer, rejected lines included."""
    return clean_layer(spark, folder)


def flag_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each clean line counts in the reports."""
    return clean_layer(spark, folder).select("order_item_id", "is_counted")


def line_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Signed GMV and cost of goods per clean line."""
    return clean_layer(spark, folder).select("order_item_id", "line_gmv", "line_cogs")


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines that do not count, with every reason."""
    return clean.quarantine_rejected_lines(clean_layer(spark, folder))


def clean_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Every redemption flagged orphan when its order has a canceled line."""
    return flagged_vouchers(spark, folder).select(
        "voucher_id", "order_id", "redeemed_at", "customer_id", "export_row", "orphan_voucher"
    )


def first_voucher_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """The first non-orphan redemption of each order."""
    return _first_voucher(flagged_vouchers(spark, folder))


# ---- master layer -------------------------------------------------------------------

def enrich_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with catalog category, brand and list price."""
    catalog = exports(spark, folder, "product_catalog")["product_catalog"]
    return master.enrich_catalog(clean_layer(spark, folder), catalog).select(
        "order_item_id", "sku", "category", "brand", "list_price"
    )


def enrich_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with channel name, commission rate and own-store text."""
    channels = exports(spark, folder, "channel_master")["channel_master"]
    return master.enrich_channel(clean_layer(spark, folder), channels).select(
        "order_item_id", "channel_id", "channel_name", "commission_rate", "is_own_store"
    )


def attach_voucher(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with the voucher chosen for their order."""
    lines = written_clean_layer(spark, folder)
    chosen = _first_voucher(flagged_vouchers(spark, folder, lines))
    return master.attach_voucher(lines, chosen).select("order_item_id", "order_id", "voucher_id")


def flag_own_store(spark: SparkSession, folder: str) -> DataFrame:
    """The channel master with a strict own-store boolean."""
    return master.flag_own_store(exports(spark, folder, "channel_master")["channel_master"])


def build_master_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The master layer."""
    return master_layer(spark, folder, written_clean_layer(spark, folder))


def line_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Commission, net revenue, gross profit and contribution margin per master line."""
    return master_layer(spark, folder).select(
        "order_item_id", "channel_id", "line_gmv", "commission_rate", "line_commission",
        "line_net_revenue", "line_gross_profit", "line_contribution_margin",
    )


def counted_population(spark: SparkSession, folder: str) -> DataFrame:
    """Master lines that count, reversals included."""
    return master.counted_population(master_layer(spark, folder)).select(master.POPULATION_COLUMNS)


def sales_population(spark: SparkSession, folder: str) -> DataFrame:
    """Counted master lines that are sales."""
    return master.sales_population(master_layer(spark, folder)).select(master.POPULATION_COLUMNS)


# ---- reports ------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs."""
    return reports.kpi_summary(master_layer(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend."""
    return reports.monthly_trend(master_layer(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product report."""
    return reports.product_performance(master_layer(spark, folder))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Channel report."""
    return reports.channel_performance(master_layer(spark, folder))


def monthly_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Month by channel report."""
    return reports.monthly_channel_performance(master_layer(spark, folder))


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines rolled up per order."""
    return reports.order_rollup(master_layer(spark, folder))


def flag_promo_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders tagged promoted or not."""
    return reports.flag_promo_orders(reports.order_rollup(master_layer(spark, folder)))


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted against unpromoted orders."""
    return reports.promotion_effect(master_layer(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Four-stage funnel."""
    traffic = exports(spark, folder, "traffic_funnel")["traffic_funnel"]
    return reports.conversion_funnel(traffic, master_layer(spark, folder))


def funnel_step_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-to-stage funnel rates."""
    return views.funnel_step_rates(conversion_funnel(spark, folder))


def channel_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per channel beside its counted orders."""
    traffic = exports(spark, folder, "traffic_funnel")["traffic_funnel"]
    return reports.channel_conversion_funnel(traffic, master_layer(spark, folder))


# ---- customers, returns and campaigns -----------------------------------------------

def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a second order, for the shop and per channel."""
    return customers.repeat_customer_rate(master_layer(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each later month among the customers of a first month."""
    return customers.customer_retention(master.sales_population(master_layer(spark, folder)))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold units that came back, per product title."""
    return returns.return_rate_by_product(master_layer(spark, folder))


def reconcile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and reversals that do not net out."""
    return returns.reconcile_returns(clean_layer(spark, folder))


def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Order value and margin per campaign label."""
    return campaigns.campaign_scorecard(master_layer(spark, folder))


def voucher_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Redemptions, sales and margin per voucher."""
    lines = written_clean_layer(spark, folder)
    return campaigns.voucher_performance(flagged_vouchers(spark, folder, lines), orders(spark, folder), master_layer(spark, folder, lines))


# ---- prices, baskets and growth ------------------------------------------------------

def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of selling price per product and channel."""
    return pricing.price_changes(clean_layer(spark, folder))


def customer_channel_moves(spark: SparkSession, folder: str) -> DataFrame:
    """On which channel customers place their next order."""
    return customers.customer_channel_moves(clean_layer(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that five or more orders hold."""
    sold = master.sales_population(master_layer(spark, folder)).select("order_id", "sku")
    return baskets.products_bought_together(write_scratch(sold, new_work_dir(spark, "sold-products")))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and large order values per channel, month and year."""
    return baskets.order_value_quantiles(master_layer(spark, folder))


def sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, channel and category with all subtotals."""
    return growth.sales_pivot(master_layer(spark, folder))


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's GMV change by volume, price and product range."""
    return growth.growth_drivers(master.sales_population(master_layer(spark, folder)))


def gmv_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """From the value of everything exported to the contribution margin."""
    lines = written_clean_layer(spark, folder)
    return growth.gmv_bridge(clean.normalize_prices(orders(spark, folder)), lines, master_layer(spark, folder, lines))


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes and channel ids that their master table lacks."""
    t = exports(spark, folder, "product_catalog", "channel_master")
    return quality.unmatched_keys(written_clean_layer(spark, folder), t["product_catalog"], t["channel_master"])


# ---- data quality -------------------------------------------------------------------

def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The nine quality counters."""
    lines = written_clean_layer(spark, folder)
    return quality.data_quality(orders(spark, folder), lines, flagged_vouchers(spark, folder, lines))


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters as alert rows."""
    return quality.quality_alerts(data_quality(spark, folder))


# ---- dashboard views ----------------------------------------------------------------

def product_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked product ledger."""
    return views.product_ledger(product_performance(spark, folder))


def top_products_by_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by gross GMV."""
    return views.top_products_by_gmv(product_performance(spark, folder))


def top_products_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by margin among those with five units or more."""
    return views.top_products_by_margin(product_performance(spark, folder))


def channel_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked by GMV net of returns."""
    return views.channel_ranking(channel_performance(spark, folder))


def sku_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of product report rows."""
    return views.sku_count(product_performance(spark, folder))


# ---- spreadsheet forms --------------------------------------------------------------

def gmv_by_month_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Gross GMV by month."""
    return sheets.gmv_by_month_sheet(master_layer(spark, folder))


def gmv_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Gross GMV per product code."""
    return sheets.gmv_by_sku(master_layer(spark, folder))


def margin_by_channel_id(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin per channel id."""
    return sheets.margin_by_channel_id(master_layer(spark, folder))


def mean_order_gmv_by_promo(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order GMV, promoted against unpromoted."""
    return sheets.mean_order_gmv_by_promo(master_layer(spark, folder))


def metric_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counted customers per month and channel id, one instance of the generic form."""
    return sheets.customers_by_month_channel(master_layer(spark, folder))


# ---- campaign calendar and daily grids ----------------------------------------------

def tag_promo_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines tagged with their covering campaign period."""
    cal = exports(spark, folder, "promo_calendar")["promo_calendar"]
    return calendar.tag_promo_calendar(clean_layer(spark, folder), cal)


def promo_period_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per campaign period, periods without sales included."""
    cal = exports(spark, folder, "promo_calendar")["promo_calendar"]
    return calendar.promo_period_performance(master.sales_population(master_layer(spark, folder)), cal)


def daily_channel_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered or returned lines per day and listed channel, zero-filled."""
    channels = exports(spark, folder, "channel_master")["channel_master"]
    return calendar.daily_channel_grid(clean_layer(spark, folder), channels, GRID_START, GRID_END)


def traffic_vs_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily grid against the channels' own paid counts."""
    traffic = exports(spark, folder, "traffic_funnel")["traffic_funnel"]
    return calendar.traffic_vs_orders_daily(daily_channel_grid(spark, folder), traffic)


# ---- low-memory distinct counts -----------------------------------------------------

def approx_kpi_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate KPI distinct counts."""
    return approx.approx_kpi_distinct_counts(master_layer(spark, folder))


def approx_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate monthly distinct orders."""
    return approx.approx_monthly_orders(master_layer(spark, folder))


def approx_channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders per channel."""
    return approx.approx_channel_orders(master_layer(spark, folder))


__all__ = [name for name, obj in list(globals().items()) if callable(obj) and getattr(obj, "__module__", "") == __name__]
