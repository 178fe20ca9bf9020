"""The six dashboard reports and the order roll-up, from the master layer.

Two populations recur: **counted** lines (``is_counted``; reversals included, so sums
are net of returns) and **sales** lines (counted and ``is_sale``; sums are gross).
Each report is one conditional aggregation over the master lines, so a report reads
the master once and Spark merges partial sums on the map side before its shuffle.
Distinct order counts are exact; ``salesdeck.operators.approx`` has the low-memory
versions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.functions import is_blank, money, ratio, total
from salesdeck.functions.numeric import quotient

ORDER_GMV = T.DecimalType(38, 4)
PROMOTION = "Promotion"
NO_PROMOTION = "No Promotion"

# Funnel stages, in order, with the traffic column each one sums.
FUNNEL_STAGES = [
    (1, "Visitors", "visitors"),
    (2, "Product Views", "views"),
    (3, "Add to Cart", "add_to_cart"),
    (4, "Orders (Paid)", "paid_orders"),
]


def _sales(c: str) -> Column:
    return F.when(F.col("is_sale"), F.col(c))


MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Rollup:
    """A report as one grouped aggregation that can also be merged from partial results.

    ``measures`` are (name, expression, merge) with merge ``sum``, ``min`` or ``max``:
    partial results of any split of the lines merge to the same totals. ``distinct``
    are (name, column) exact distinct counts; incrementally they grow by the (keys,
    value) pairs not seen before. ``keep`` filters merged groups and
    ``finish`` rounds and derives the published columns.
    """

    keys: tuple[str, ...]
    where: Callable[[], Column]
    measures: tuple[tuple[str, Callable[[], Column], str], ...]
    distinct: tuple[tuple[str, str], ...]
    finish: Callable[[DataFrame], DataFrame]
    keep: Callable[[], Column] | None = None

    def population(self, lines: DataFrame) -> DataFrame:
        cond = self.where()
        for k in self.keys:
            cond = cond & F.col(k).isNotNull()
        return lines.where(cond)

    def aggregate(self, lines: DataFrame) -> DataFrame:
        """The published report over all ``lines`` in one aggregation."""
        aggs = [MERGES[m](expr()).alias(name) for name, expr, m in self.measures]
        aggs += [F.count_distinct(c).alias(name) for name, c in self.distinct]
        return self._done(self.population(lines).groupBy(*self.keys).agg(*aggs))

    def partial(self, lines: DataFrame) -> DataFrame:
        """Mergeable measures of a subset of the lines, one row per group."""
        aggs = [MERGES[m](expr()).alias(name) for name, expr, m in self.measures]
        return self.population(lines).groupBy(*self.keys).agg(*aggs)

    def pairs(self, lines: DataFrame, name: str) -> DataFrame:
        """Distinct (keys, value) pairs of the distinct count ``name`` in ``lines``."""
        column = dict(self.distinct)[name]
        rows = self.population(lines).where(F.col(column).isNotNull())
        return rows.select(*self.keys, F.col(column).alias("value")).distinct()

    def add_lines(self, totals: DataFrame | None, lines: DataFrame, new_pairs: dict[str, DataFrame]) -> DataFrame:
        """Unrounded running totals, one row per group: ``totals`` so far (None at first) plus ``lines``.

        ``new_pairs`` hold, for each distinct count, the pairs that no earlier line had.
        """
        stacked = part = self.partial(lines)
        for name, _ in self.distinct:
            counts = new_pairs[name].groupBy(*self.keys).agg(F.count(F.lit(1)).alias(name))
            stacked = stacked.unionByName(counts, allowMissingColumns=True)
        if totals is not None:
            stacked = stacked.unionByName(totals, allowMissingColumns=True)
        aggs = [MERGES[m](F.col(name)).cast(part.schema[name].dataType).alias(name) for name, _, m in self.measures]
        aggs += [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in self.distinct]
        return stacked.groupBy(*self.keys).agg(*aggs)

    def publish(self, totals: DataFrame) -> DataFrame:
        """The published report from running totals."""
        return self._done(totals)

    def _done(self, merged: DataFrame) -> DataFrame:
        if self.keep is not None:
            merged = merged.where(self.keep())
        return self.finish(merged)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _finish_kpi(sums: DataFrame) -> DataFrame:
    return sums.select(
        "period_start",
        "period_end",
        money(_zero("gross_gmv")).alias("gross_gmv"),
        money(_zero("commission_paid")).alias("commission_paid"),
        money(_zero("net_revenue")).alias("net_revenue"),
        money(_zero("gross_profit")).alias("gross_profit"),
        money(_zero("contribution_margin")).alias("contribution_margin"),
        ratio(_zero("contribution_margin"), _zero("gross_gmv"), 1, 100).alias("margin_pct"),
        F.col("orders").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        _zero("units_sold").cast("bigint").alias("units_sold"),
        ratio(_zero("gross_gmv"), F.col("orders"), 2).alias("aov"),
    )


KPI = Rollup(
    keys=(),
    where=lambda: F.col("is_counted"),
    measures=(
        ("period_start", lambda: F.col("date"), "min"),
        ("period_end", lambda: F.col("date"), "max"),
        ("gross_gmv", lambda: _sales("line_gmv"), "sum"),
        ("commission_paid", lambda: F.col("line_commission"), "sum"),
        ("net_revenue", lambda: F.col("line_net_revenue"), "sum"),
        ("gross_profit", lambda: F.col("line_gross_profit"), "sum"),
        ("contribution_margin", lambda: F.col("line_contribution_margin"), "sum"),
        ("units_sold", lambda: _sales("quantity"), "sum"),
    ),
    distinct=(("orders", "order_id"), ("unique_customers", "customer_id")),
    finish=_finish_kpi,
)


def _finish_monthly(sums: DataFrame) -> DataFrame:
    return sums.select(
        "year_month",
        money(_zero("gross_gmv")).alias("gross_gmv"),
        _zero("units").cast("bigint").alias("units"),
        money(_zero("net_revenue")).alias("net_revenue"),
        money(_zero("contribution_margin")).alias("contribution_margin"),
        F.col("orders").cast("bigint"),
    )


MONTHLY = Rollup(
    keys=("year_month",),
    where=lambda: F.col("is_counted"),
    measures=(
        ("gross_gmv", lambda: _sales("line_gmv"), "sum"),
        ("units", lambda: _sales("quantity"), "sum"),
        ("net_revenue", lambda: F.col("line_net_revenue"), "sum"),
        ("contribution_margin", lambda: F.col("line_contribution_margin"), "sum"),
        ("sale_lines", lambda: F.col("is_sale").cast("long"), "sum"),
    ),
    distinct=(("orders", "order_id"),),
    finish=_finish_monthly,
    keep=lambda: F.col("sale_lines") > 0,
)


def _finish_product(sums: DataFrame) -> DataFrame:
    return sums.select(
        "sku",
        "item_name",
        "category",
        _zero("units").cast("bigint").alias("units"),
        money(_zero("gross_gmv")).alias("gross_gmv"),
        money(_zero("net_revenue")).alias("net_revenue"),
        money(_zero("commission")).alias("commission"),
        money(_zero("contribution_margin")).alias("contribution_margin"),
        ratio(_zero("contribution_margin"), _zero("gross_gmv"), 1, 100).alias("margin_pct"),
    )


PRODUCT = Rollup(
    keys=("sku", "item_name", "category"),
    where=lambda: F.col("is_counted") & F.col("is_sale"),
    measures=(
        ("units", lambda: F.col("quantity"), "sum"),
        ("gross_gmv", lambda: F.col("line_gmv"), "sum"),
        ("net_revenue", lambda: F.col("line_net_revenue"), "sum"),
        ("commission", lambda: F.col("line_commission"), "sum"),
        ("contribution_margin", lambda: F.col("line_contribution_margin"), "sum"),
    ),
    distinct=(),
    finish=_finish_product,
)


def _finish_channel(sums: DataFrame) -> DataFrame:
    return sums.select(
        "channel_id",
        "channel_name",
        "is_own_store_bool",
        money(_zero("gross_gmv")).alias("gross_gmv"),
        money(_zero("commission")).alias("commission"),
        money(_zero("net_revenue")).alias("net_revenue"),
        money(_zero("contribution_margin")).alias("contribution_margin"),
        F.col("orders").cast("bigint"),
        _zero("units").cast("bigint").alias("units"),
        ratio(_zero("contribution_margin"), _zero("gross_gmv"), 1, 100).alias("margin_pct"),
        ratio(_zero("gross_gmv"), F.col("orders"), 2).alias("aov"),
    )


CHANNEL = Rollup(
    keys=("channel_id", "channel_name", "is_own_store_bool"),
    where=lambda: F.col("is_counted"),
    measures=(
        ("gross_gmv", lambda: F.col("line_gmv"), "sum"),
        ("commission", lambda: F.col("line_commission"), "sum"),
        ("net_revenue", lambda: F.col("line_net_revenue"), "sum"),
        ("contribution_margin", lambda: F.col("line_contribution_margin"), "sum"),
        ("units", lambda: F.col("quantity"), "sum"),
    ),
    distinct=(("orders", "order_id"),),
    finish=_finish_channel,
)


def kpi_summary(master: DataFrame) -> DataFrame:
    """One row of headline KPIs.

    Gross GMV and units come from sales lines; commission, net revenue, profit,
    contribution margin, orders and customers from counted lines. ``margin_pct``
    divides contribution margin by gross GMV and ``aov`` gross GMV by orders.
    """
    return KPI.aggregate(master)


def monthly_trend(master: DataFrame) -> DataFrame:
    """Per month with at least one sales line: gross GMV and units from sales lines,
    net revenue, contribution margin and distinct orders from counted lines."""
    return MONTHLY.aggregate(master)


def product_performance(master: DataFrame) -> DataFrame:
    """Per sku, the line's own item title and category, over sales lines (not net of returns)."""
    return PRODUCT.aggregate(master)


def channel_performance(master: DataFrame) -> DataFrame:
    """Per known channel listing (null channel names are left out by the key filter),
    over counted lines, so GMV and units are net of returns."""
    return CHANNEL.aggregate(master)


def monthly_channel_performance(master: DataFrame) -> DataFrame:
    """Month by channel id over counted lines of known channels, net of returns."""
    counted = master.where(
        F.col("is_counted") & F.col("year_month").isNotNull() & F.col("channel_name").isNotNull()
    )
    sums = counted.groupBy("year_month", "channel_id").agg(
        total("line_gmv").alias("gross_gmv"),
        total("line_net_revenue").alias("net_revenue"),
        total("line_contribution_margin").alias("contribution_margin"),
        total("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    return sums.select(
        "year_month",
        "channel_id",
        money("gross_gmv").alias("gross_gmv"),
        money("net_revenue").alias("net_revenue"),
        money("contribution_margin").alias("contribution_margin"),
        "units",
        "orders",
    )


def order_rollup(master: DataFrame, *measures: Column) -> DataFrame:
    """Sales lines per order: unrounded GMV, units and the first usable campaign label.

    The label is that of the order's earliest-exported sales line whose label is
    neither null nor empty; a label of spaces is usable here. Further ``measures`` are
    aggregated over the same lines.
    """
    sales = master.where(F.col("is_counted") & F.col("is_sale") & F.col("order_id").isNotNull())
    usable = F.col("promo_label").isNotNull() & (F.col("promo_label") != "")
    first_label = F.min(F.when(usable, F.struct("export_row", "promo_label")))
    return sales.groupBy("order_id").agg(
        total("line_gmv").cast(ORDER_GMV).alias("gmv"),
        total("quantity").cast("bigint").alias("units"),
        first_label["promo_label"].alias("promo_label"),
        *measures,
    )


def flag_promo_orders(orders: DataFrame) -> DataFrame:
    """``is_promo``: the order's label is not blank; ``promo_group`` names the side."""
    is_promo = ~is_blank(F.col("promo_label"))
    return orders.select(
        "order_id",
        "promo_label",
        is_promo.alias("is_promo"),
        F.when(is_promo, F.lit(PROMOTION)).otherwise(F.lit(NO_PROMOTION)).alias("promo_group"),
    )


def promotion_effect(master: DataFrame) -> DataFrame:
    """Promoted against unpromoted orders: order count, GMV, units and average order value."""
    orders = order_rollup(master)
    tagged = orders.select(
        "gmv", "units",
        F.when(~is_blank(F.col("promo_label")), F.lit(PROMOTION)).otherwise(F.lit(NO_PROMOTION)).alias("label"),
    )
    sums = tagged.groupBy("label").agg(
        F.count(F.lit(1)).alias("orders"),
        total("gmv").alias("gmv"),
        total("units").cast("bigint").alias("units"),
    )
    return sums.select(
        "label",
        "orders",
        money("gmv").alias("gmv"),
        "units",
        ratio(F.col("gmv"), F.col("orders"), 2).alias("aov"),
    )


def conversion_funnel(traffic: DataFrame, master: DataFrame) -> DataFrame:
    """Four funnel totals from daily traffic; the paid stage falls back to KPI orders at 0.

    The small traffic table is summed first, so that the order lines are only read and
    counted when the channels report no paid line at all.
    """
    totals = traffic.agg(*[total(c).cast("bigint").alias(c) for _, _, c in FUNNEL_STAGES]).first().asDict()
    if totals["paid_orders"] <= 0:
        totals["paid_orders"] = master.where("is_counted").agg(F.count_distinct("order_id")).first()[0]
    rows = [(no, name, totals[c]) for no, name, c in FUNNEL_STAGES]
    return traffic.sparkSession.createDataFrame(rows, "stage_no int, stage string, count bigint")


def channel_conversion_funnel(traffic: DataFrame, master: DataFrame) -> DataFrame:
    """Traffic totals per channel with the drop-off at each step, beside the counted orders.

    Channels appear if they report traffic or have a counted line; a drop-off from a stage
    of 0 is null.
    """
    stages = {"visitors": "visitors", "views": "views", "add_to_cart": "add_to_cart", "paid_lines": "paid_orders"}
    visits = traffic.groupBy("channel_id").agg(*[total(c).cast("bigint").alias(name) for name, c in stages.items()])
    counted = master.where(F.col("is_counted") & F.col("channel_id").isNotNull())
    orders = counted.groupBy("channel_id").agg(F.count_distinct("order_id").alias("counted_orders"))
    both = visits.join(orders, "channel_id", "full").na.fill(0)

    def drop_off(before: str, after: str) -> Column:
        return quotient(F.col(before) - F.col(after), F.col(before), 1, 100)

    return both.select(
        "channel_id", *stages, "counted_orders",
        drop_off("visitors", "views").alias("view_drop_off_pct"),
        drop_off("views", "add_to_cart").alias("cart_drop_off_pct"),
        drop_off("add_to_cart", "paid_lines").alias("paid_drop_off_pct"),
    )
