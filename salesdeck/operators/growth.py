"""Where value comes from and goes to: subtotals, the way from exports to margin, monthly growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions import money, total

PIVOT_FIELDS = {"by_month": "year_month", "by_channel": "channel_id", "by_category": "category"}
EXACT = "decimal(38,8)"


def sales_pivot(master: DataFrame) -> DataFrame:
    """Counted lines by month, channel and category, with every subtotal, in one pass.

    ``by_month``, ``by_channel`` and ``by_category`` tell which fields break a row down: there a
    null is a group of lines without the field, elsewhere it stands for all. The grand total is
    present even without lines.
    """
    lines = master.where("is_counted").select(
        *PIVOT_FIELDS.values(), F.when(F.col("is_sale"), F.col("line_gmv")).alias("gmv"), "line_contribution_margin", "order_id", "customer_id", F.lit(1).alias("line")
    )
    # A row that is no line keeps the grand total when there are none.
    none = master.sparkSession.range(1).select(F.lit(0).alias("line"))
    sums = lines.unionByName(none, allowMissingColumns=True).cube(*PIVOT_FIELDS.values()).agg(
        *[(F.grouping(field) == 0).alias(flag) for flag, field in PIVOT_FIELDS.items()],
        money(total("gmv")).alias("gross_gmv"), money(total("line_contribution_margin")).alias("contribution_margin"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"), F.sum("line").alias("lines"),
    )
    real = (F.col("lines") > 0) | ~(F.col("by_month") | F.col("by_channel") | F.col("by_category"))
    return sums.where(real).select(*PIVOT_FIELDS, *PIVOT_FIELDS.values(), "gross_gmv", "contribution_margin", "orders", "customers")


BRIDGE_STEPS = [
    "exported", "duplicates", "canceled", "excluded", "blank_sku", "ghost_sku", "repeated_listings",
    "reversals", "commission", "unknown_cost", "cost_of_goods",
]


def gmv_bridge(priced_orders: DataFrame, clean: DataFrame, master: DataFrame) -> DataFrame:
    """Eleven steps from the value of all exported rows to the contribution margin.

    ``priced_orders`` are the export rows with ``unit_price_num``. Each input is summed up by itself in
    one pass; a rejected line counts under the first reason that holds. ``balance`` is the sum so far:
    gross GMV after ``repeated_listings``, net revenue after ``commission``.
    """
    def amount(c: Column) -> Column:
        return total(c).cast(EXACT)

    gross = ~F.col("status").eqNullSafe("reversal")
    raw = priced_orders.agg(amount(F.when(gross, F.col("unit_price_num") * F.col("quantity"))).alias("exported"))

    reason = F.lit("counted")
    for flag in ("ghost_sku", "blank_sku", "excluded", "canceled"):
        reason = F.when(F.col(f"is_{flag}"), flag).otherwise(reason)
    value = F.col("line_gmv")
    lines = clean.where(F.col("is_sale")).withColumn("reason", reason).agg(
        amount(value).alias("clean"), *[amount(F.when(F.col("reason") == r, value)).alias(r) for r in ("canceled", "excluded", "blank_sku", "ghost_sku", "counted")]
    )
    kept = master.where("is_counted").agg(
        amount(F.when(F.col("is_sale"), value)).alias("sold"), amount(F.when(~F.col("is_sale"), value)).alias("reversed"),
        amount(F.col("line_commission")).alias("commission"), amount(F.when(F.col("cost_price").isNull(), F.col("line_net_revenue"))).alias("unknown_cost"),
        amount(F.col("line_cogs")).alias("cost_of_goods"),
    )
    one = raw.select(F.lit(1).alias("k"), F.struct("*").alias("r")).join(lines.select(F.lit(1).alias("k"), F.struct("*").alias("c")), "k").join(
        kept.select(F.lit(1).alias("k"), F.struct("*").alias("m")), "k"
    )
    amounts = [
        F.col("r.exported"), F.col("c.clean") - F.col("r.exported"), *[-F.col(f"c.{r}") for r in ("canceled", "excluded", "blank_sku", "ghost_sku")],
        F.col("m.sold") - F.col("c.counted"), F.col("m.reversed"), -F.col("m.commission"), -F.col("m.unknown_cost"), -F.col("m.cost_of_goods"),
    ]
    steps = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"), x.cast(EXACT).alias("amount")) for i, (name, x) in enumerate(zip(BRIDGE_STEPS, amounts, strict=True), 1)])
    balance = F.sum("amount").over(Window.orderBy("step_no"))  # over eleven rows
    return one.select(F.inline(steps)).select("step_no", "step", money("amount").alias("amount"), money(balance).alias("balance"))


def growth_drivers(sales: DataFrame) -> DataFrame:
    """Each month's change in GMV against the month before, split into volume, price and product range.

    Products sold in both months give the volume effect (more or fewer units at the old average price)
    and the price effect (the new units at the new price); all others are the range effect.
    """
    months = sales.where("year_month is not null").groupBy("year_month", "sku").agg(
        total("quantity").cast("long").alias("units"), total("line_gmv").cast("decimal(38,4)").alias("gmv")
    )
    # As many rows as there are months.
    order = months.select("year_month").distinct().withColumn("next_month", F.lead("year_month").over(Window.orderBy("year_month")))
    now = months.select("year_month", "sku", F.struct("units", "gmv").alias("now"))
    before = months.join(F.broadcast(order.where("next_month is not null")), "year_month").select(
        F.col("next_month").alias("year_month"), "sku", F.struct("units", "gmv").alias("before")
    )
    previous = order.where("next_month is not null").select(F.col("next_month").alias("year_month"), F.col("year_month").alias("previous_month"))
    both = now.join(before, (now["year_month"] == before["year_month"]) & now["sku"].eqNullSafe(before["sku"]), "full").select(
        F.coalesce(now["year_month"], before["year_month"]).alias("year_month"), "now", "before"
    )
    zero = F.lit(0)
    gmv, old_gmv = F.coalesce("now.gmv", zero), F.coalesce("before.gmv", zero)
    change = gmv - old_gmv
    kept = F.coalesce((F.col("now.units") > 0) & (F.col("before.units") > 0), F.lit(False))
    # Narrow enough for a quotient with many places.
    old_price = old_gmv.cast("decimal(24,4)") / F.col("before.units").cast("decimal(14,0)")
    volume = ((F.col("now.units") - F.col("before.units")) * old_price.cast("decimal(24,12)")).cast("decimal(38,12)")
    sums = both.groupBy("year_month").agg(
        total(change).alias("change"), total(F.when(kept, volume)).alias("volume"),
        total(F.when(kept, change)).alias("kept"), total(F.when(~kept, change)).alias("range"),
    )
    effect = {"volume_effect": F.col("volume"), "price_effect": F.col("kept") - F.col("volume"), "range_effect": F.col("range")}
    return sums.join(F.broadcast(previous), "year_month").select(
        "year_month", "previous_month", money("change").alias("gmv_change"), *[F.bround(x, 2).cast("double").alias(n) for n, x in effect.items()]
    )
