"""Which report rows every exported order row feeds, and by how much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions import is_blank
from salesdeck.operators.publish import row_key
from salesdeck.operators.reports import NO_PROMOTION, ORDER_GMV, PROMOTION, order_rollup


def _feed(report: str, condition: Column, gmv: Column) -> Column:
    amount = F.coalesce(gmv, F.lit(0)).cast(ORDER_GMV)
    return F.when(condition, F.struct(F.lit(report).alias("report"), row_key(report).alias("row_key"), amount.alias("gmv")))


def trace_report_lines(orders: DataFrame, master: DataFrame) -> DataFrame:
    """One row per export row and report row it feeds: ``export_row, report, row_key, master_lines, gmv``.

    ``gmv`` is what the row's master lines (more than one where listings repeat) add to the gross
    GMV of that report row, so summed over a report row it gives the reported figure. Reversals
    add nothing to the headline and monthly figures, which are gross, and their negative value to
    the channel's, which is net. A row that feeds nothing has one row with empty names and zeros.

    Every line is turned into its report rows in one pass; only the group of its order and the
    months that the report has are looked up. ``master`` is read more than once.
    """
    sale = F.col("is_sale")
    label = F.when(is_blank(F.col("promo_label")), NO_PROMOTION).otherwise(PROMOTION)
    groups = order_rollup(master).select(F.col("order_id").alias("sold_order"), label.alias("label"))
    months = master.where("is_counted and is_sale").select(F.col("year_month").alias("sold_month")).distinct()
    counted = (
        master.where("is_counted").drop("label")
        .join(groups, F.col("order_id") == F.col("sold_order"), "left")
        .join(months, F.col("year_month") == F.col("sold_month"), "left")
    )
    gross = F.when(sale, F.col("line_gmv"))
    titled = F.col("sku").isNotNull() & F.col("item_name").isNotNull() & F.col("category").isNotNull()
    known = F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull()
    feeds = F.array(
        _feed("kpi_summary", F.lit(True), gross),
        _feed("monthly_trend", F.col("sold_month").isNotNull(), gross),
        _feed("channel_performance", known, F.col("line_gmv")),
        _feed("product_performance", sale & titled, F.col("line_gmv")),
        _feed("promotion_effect", sale & F.col("sold_order").isNotNull(), F.col("line_gmv")),
    )
    # Export rows that feed nothing get their row from here.
    rows = orders.select("export_row", F.lit("").alias("report"), F.lit("").alias("row_key"), F.lit(0).alias("line"), F.lit(0).cast(ORDER_GMV).alias("gmv"))
    fed = counted.select("export_row", F.inline(F.array_compact(feeds))).withColumn("line", F.lit(1))
    sums = fed.groupBy("export_row", "report", "row_key").agg(F.sum("line").alias("master_lines"), F.sum("gmv").cast(ORDER_GMV).alias("gmv"))
    idle = rows.join(counted.select("export_row"), "export_row", "left_anti").distinct()
    return sums.unionByName(idle.select("export_row", "report", "row_key", F.col("line").cast("long").alias("master_lines"), "gmv"))
