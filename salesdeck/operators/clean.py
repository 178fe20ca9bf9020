"""Clean layer: one row per order line id, parsed, flagged and priced.

Rejected lines are kept with their flags so that the audit tables and the quality
counters can see them; the reports filter on ``is_counted`` later.

Shuffles: de-duplication hashes the export on ``order_item_id`` once. The two
membership tests join against the distinct keys of a dimension. Spark broadcasts
that side when its size estimate (from the dimension's file size, an upper bound
for its distinct keys) is under ``spark.sql.autoBroadcastJoinThreshold``; beyond
it the join stays a shuffle join, which adaptive execution may still turn into a
broadcast from measured sizes, or split when one product code is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions import is_blank, parse_timestamp, price_number, strip_white_space

# Status words, exactly as the shop systems write them.
CANCELED = "canceled"
REVERSAL = "reversal"

FLAG_COLUMNS = [
    "is_blank_sku",
    "is_ghost_sku",
    "is_excluded",
    "is_canceled",
    "is_reversal",
    "is_sale",
    "is_counted",
]


def dedupe_order_items(orders: DataFrame) -> DataFrame:
    """Keep, per ``order_item_id``, the row with the smallest ``export_row``.

    This runs before any validation, so the first export wins even when a later copy
    looks better. ``row_number() == 1`` over the id lets Spark plan a partial group
    limit on the map side: every map task keeps at most one row per id before the
    shuffle, so even an id whose copies make up a large share of the export reaches
    its reducer as one row per map task. Rows equal in ``export_row`` are exact
    copies, so which of them is kept does not matter.
    """
    first = Window.partitionBy("order_item_id").orderBy(F.col("export_row").asc_nulls_last())
    return orders.withColumn("_pos", F.row_number().over(first)).where("_pos = 1").drop("_pos")


def normalize_prices(df: DataFrame, source: str = "unit_price", target: str = "unit_price_num") -> DataFrame:
    """Add the exported price text as an exact number, 0 when unusable."""
    return df.withColumn(target, price_number(F.col(source)))


def normalize_timestamps(df: DataFrame, source: str = "created_at", target: str = "created_ts") -> DataFrame:
    """Add the exported line time as a zone-less timestamp, null when unusable.

    The stripped text is its own column first, so the parser's branches share it
    instead of each stripping the text again.
    """
    stripped = df.withColumn("_created_text", strip_white_space(F.col(source)))
    parsed = stripped.withColumn(target, parse_timestamp(F.col("_created_text"), stripped=True))
    return parsed.drop("_created_text")


def derive_calendar(df: DataFrame, ts: str = "created_ts") -> DataFrame:
    """Add the line's calendar ``date`` and its reporting month ``year_month`` ('yyyy-MM')."""
    return df.withColumns(
        {
            "date": F.to_date(F.col(ts)),
            "year_month": F.date_format(F.col(ts), "yyyy-MM"),
        }
    )


def flag_blank_sku(df: DataFrame) -> DataFrame:
    """``is_blank_sku``: product code null, empty or only white space."""
    return df.withColumn("is_blank_sku", is_blank(F.col("sku")))


def zero_priced(price: Column, quantity: Column) -> Column:
    """Price 0 with a positive quantity: internal lines the business never reports."""
    return F.coalesce((price == 0) & (quantity > 0), F.lit(False))


def flag_zero_priced(df: DataFrame) -> DataFrame:
    """``is_zero_priced`` from ``unit_price_num`` and ``quantity``; never null."""
    return df.withColumn("is_zero_priced", zero_priced(F.col("unit_price_num"), F.col("quantity")))


def flag_status(df: DataFrame) -> DataFrame:
    """``is_canceled``, ``is_reversal`` and ``is_sale`` by exact, case-sensitive status."""
    status = F.col("status")
    return df.withColumns(
        {
            "is_canceled": status.eqNullSafe(CANCELED),
            "is_reversal": status.eqNullSafe(REVERSAL),
            "is_sale": ~status.eqNullSafe(REVERSAL),
        }
    )


def mark_membership(df: DataFrame, column: str, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[column]`` equals some ``dimension[key]`` exactly.

    A mark join: a left join to the dimension's distinct non-null keys, so every row
    of ``df`` stays once, however often a key is listed. Null never matches.
    """
    keys = (
        dimension.select(F.col(key).alias("_mark_key"))
        .where(F.col("_mark_key").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    joined = df.join(keys, df[column] == keys["_mark_key"], "left").drop("_mark_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_ghost_sku(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """``is_ghost_sku``: product code not blank and absent from the catalog (exact match)."""
    marked = mark_membership(df, "sku", catalog, "sku", "_in_catalog")
    if "is_blank_sku" not in df.columns:
        marked = flag_blank_sku(marked)
    return marked.withColumn("is_ghost_sku", ~F.col("_in_catalog") & ~F.col("is_blank_sku")).drop("_in_catalog")


def flag_excluded(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``is_excluded``: customer on the exclusion list (exact match) or a zero-priced positive line."""
    marked = mark_membership(df, "customer_id", exclusions, "customer_id", "_listed")
    return marked.withColumn(
        "is_excluded",
        F.col("_listed") | zero_priced(F.col("unit_price_num"), F.col("quantity")),
    ).drop("_listed")


def flag_counted(df: DataFrame) -> DataFrame:
    """``is_counted``: not canceled, not excluded, not a blank or a ghost product code."""
    return df.withColumn(
        "is_counted",
        ~(F.col("is_canceled") | F.col("is_excluded") | F.col("is_blank_sku") | F.col("is_ghost_sku")),
    )


def line_financials(df: DataFrame) -> DataFrame:
    """Signed ``line_gmv`` = price x quantity and ``line_cogs`` = the line's own cost x quantity."""
    return df.withColumns(
        {
            "line_gmv": F.col("unit_price_num") * F.col("quantity"),
            "line_cogs": F.col("cost_price") * F.col("quantity"),
        }
    )


CLEAN_COLUMNS = [
    "order_item_id", "order_id", "created_at", "customer_id", "channel_id", "sku",
    "item_name", "quantity", "unit_price", "cost_price", "status", "promo_label",
    "export_row", "unit_price_num", "created_ts", "date", "year_month",
    "is_blank_sku", "is_ghost_sku", "is_excluded", "is_canceled", "is_reversal",
    "is_sale", "is_counted", "line_gmv", "line_cogs",
]


def _member_keys(dimension: DataFrame, key: str, flag: str) -> DataFrame:
    return (
        dimension.select(F.col(key).alias(f"{flag}_key"))
        .where(F.col(f"{flag}_key").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def clean_columns(rows: DataFrame, catalog: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Parse, flag and price export rows one by one, without de-duplication.

    Every step is row-local apart from the two mark joins against static dimensions,
    so the same chain serves the batch layer and the streaming layer. The derived
    columns are built as one projection over the joined rows (the same rules as the
    single-step functions above), which keeps the plan small to analyse.
    """
    skus = _member_keys(catalog, "sku", "_in_catalog")
    listed = _member_keys(exclusions, "customer_id", "_listed")
    joined = rows.join(skus, rows["sku"] == skus["_in_catalog_key"], "left").join(
        listed, rows["customer_id"] == listed["_listed_key"], "left"
    )
    parsed = joined.withColumns(
        {
            "unit_price_num": price_number(F.col("unit_price")),
            "_created_text": strip_white_space(F.col("created_at")),
        }
    ).withColumn("created_ts", parse_timestamp(F.col("_created_text"), stripped=True))
    status = F.col("status")
    blank = is_blank(F.col("sku"))
    ghost = ~F.coalesce(F.col("_in_catalog"), F.lit(False)) & ~blank
    excluded = F.coalesce(F.col("_listed"), F.lit(False)) | zero_priced(F.col("unit_price_num"), F.col("quantity"))
    canceled = status.eqNullSafe(CANCELED)
    reversal = status.eqNullSafe(REVERSAL)
    derived = {
        "date": F.to_date(F.col("created_ts")),
        "year_month": F.date_format(F.col("created_ts"), "yyyy-MM"),
        "is_blank_sku": blank,
        "is_ghost_sku": ghost,
        "is_excluded": excluded,
        "is_canceled": canceled,
        "is_reversal": reversal,
        "is_sale": ~reversal,
        "is_counted": ~(canceled | excluded | blank | ghost),
        "line_gmv": F.col("unit_price_num") * F.col("quantity"),
        "line_cogs": F.col("cost_price") * F.col("quantity"),
    }
    return parsed.select([derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_COLUMNS])


def clean_order_lines(orders: DataFrame, catalog: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The clean layer: first export row per line id, with parsed values, flags and signed money."""
    return clean_columns(dedupe_order_items(orders), catalog, exclusions)


def quarantine_rejected_lines(clean: DataFrame) -> DataFrame:
    """Every clean line that does not count, with all its reasons in a fixed order.

    ``reasons`` lists whichever of canceled, excluded, blank_sku and ghost_sku hold;
    ``bad_date`` marks an unparseable line time, which alone rejects nothing.
    """
    reasons = F.array_compact(
        F.array(
            F.when(F.col("is_canceled"), F.lit("canceled")),
            F.when(F.col("is_excluded"), F.lit("excluded")),
            F.when(F.col("is_blank_sku"), F.lit("blank_sku")),
            F.when(F.col("is_ghost_sku"), F.lit("ghost_sku")),
        )
    )
    return clean.where(~F.col("is_counted")).select(
        "order_item_id",
        "export_row",
        reasons.alias("reasons"),
        F.col("created_ts").isNull().alias("bad_date"),
    )
