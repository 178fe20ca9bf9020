"""Expected results of the jobs as SQL for DuckDB over the export tables as views.

Each constant restates one job's result in plain SQL, independently of the Spark
code, and the test suite compares the two. The layers are shared CTEs so that every
statement starts from the same raw tables the Spark jobs read. Patterns and word
lists come from the same constants as the Spark expressions.
"""

from __future__ import annotations

from salesdeck.functions.parse import (
    DAY_FIRST_PREFIX,
    ISO_FORM,
    MONTH_ABBREVIATIONS,
    MONTH_NAME_FORM,
    MONTH_NAMES,
    PLAIN_NUMBER,
    SLASH_FORM,
)
from salesdeck.functions.text import WHITE_SPACE as WS

_STRIP = f"'^{WS}+|{WS}+$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_STRIP}, '', 'g')"


def _int(pattern: str, idx: int) -> str:
    return f"TRY_CAST(regexp_extract(_t, '{pattern}', {idx}) AS INTEGER)"


def _ts(y: str, m: str, d: str, h: str = "0", mi: str = "0", s: str = "0") -> str:
    h, mi, s = f"coalesce({h}, 0)", f"coalesce({mi}, 0)", f"coalesce({s}, 0)"
    return (
        f"CASE WHEN {y} IS NOT NULL AND {m} IS NOT NULL AND {d} IS NOT NULL "
        f"AND {h} < 24 AND {mi} < 60 AND {s} < 60 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', "
        f"{y}, {m}, {d}, {h}, {mi}, {s}) AS TIMESTAMP) END"
    )


def _list(words: list[str]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


_MONTH_NO = (
    f"NULLIF(greatest(coalesce(list_position({_list(MONTH_NAMES)}, lower(regexp_extract(_t, '{MONTH_NAME_FORM}', 1))), 0), "
    f"coalesce(list_position({_list(MONTH_ABBREVIATIONS)}, lower(regexp_extract(_t, '{MONTH_NAME_FORM}', 1))), 0)), 0)"
)

PRICE_SQL = (
    f"coalesce(CASE WHEN regexp_matches(_p, '{PLAIN_NUMBER}') THEN TRY_CAST(_p AS DECIMAL(14,4)) END, 0::DECIMAL(14,4))"
)

TIMESTAMP_SQL = f"""CASE
  WHEN regexp_matches(_t, '{DAY_FIRST_PREFIX}') THEN {_ts(_int(DAY_FIRST_PREFIX, 3), _int(DAY_FIRST_PREFIX, 2), _int(DAY_FIRST_PREFIX, 1), _int(DAY_FIRST_PREFIX, 4), _int(DAY_FIRST_PREFIX, 5))}
  WHEN regexp_matches(_t, '{ISO_FORM}') THEN {_ts(_int(ISO_FORM, 1), _int(ISO_FORM, 2), _int(ISO_FORM, 3), _int(ISO_FORM, 4), _int(ISO_FORM, 5), _int(ISO_FORM, 6))}
  WHEN regexp_matches(_t, '{SLASH_FORM}') THEN coalesce(
    {_ts(_int(SLASH_FORM, 3), _int(SLASH_FORM, 1), _int(SLASH_FORM, 2), _int(SLASH_FORM, 4), _int(SLASH_FORM, 5), _int(SLASH_FORM, 6))},
    {_ts(_int(SLASH_FORM, 3), _int(SLASH_FORM, 2), _int(SLASH_FORM, 1), _int(SLASH_FORM, 4), _int(SLASH_FORM, 5), _int(SLASH_FORM, 6))})
  WHEN regexp_matches(_t, '{MONTH_NAME_FORM}') THEN {_ts(_int(MONTH_NAME_FORM, 3), _MONTH_NO, _int(MONTH_NAME_FORM, 2))}
END"""

def _blank(c: str) -> str:
    return f"regexp_matches(coalesce({c}, ''), '^{WS}*$')"

# Every export row with its parsed price, time and calendar, before de-duplication.
PARSED_ROWS_CTE = f"""parsed_rows AS (
  SELECT * EXCLUDE (_t, _p),
    {TIMESTAMP_SQL} AS created_ts
  FROM (
    SELECT *,
      {_strip('created_at')} AS _t,
      {_strip(f"regexp_replace({_strip('unit_price')}, '[฿,]', '', 'g')")} AS _p,
      {PRICE_SQL.replace('_p', '_p0')} AS unit_price_num
    FROM (SELECT *, {_strip(f"regexp_replace({_strip('unit_price')}, '[฿,]', '', 'g')")} AS _p0 FROM order_export)
  )
),
calendar_rows AS (
  SELECT * EXCLUDE (_p0), CAST(created_ts AS DATE) AS date, strftime(created_ts, '%Y-%m') AS year_month
  FROM parsed_rows
)"""

CLEAN_LINES_CTE = f"""{PARSED_ROWS_CTE},
deduped AS (
  SELECT * EXCLUDE (_pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY export_row) AS _pos FROM calendar_rows
  ) WHERE _pos = 1
),
clean_lines AS (
  SELECT order_item_id, order_id, created_at, customer_id, channel_id, sku, item_name, quantity,
    unit_price, cost_price, status, promo_label, export_row, unit_price_num, created_ts, date, year_month,
    is_blank_sku,
    (NOT is_blank_sku AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.sku = d.sku)) AS is_ghost_sku,
    (EXISTS (SELECT 1 FROM exclusion_list e WHERE e.customer_id = d.customer_id)
      OR coalesce(unit_price_num = 0 AND quantity > 0, false)) AS is_excluded,
    coalesce(status = 'canceled', false) AS is_canceled,
    coalesce(status = 'reversal', false) AS is_reversal,
    NOT coalesce(status = 'reversal', false) AS is_sale,
    unit_price_num * quantity AS line_gmv,
    cost_price * quantity AS line_cogs
  FROM (SELECT *, {_blank('sku')} AS is_blank_sku FROM deduped) d
),
clean AS (
  SELECT * EXCLUDE (line_gmv, line_cogs),
    NOT (is_canceled OR is_excluded OR is_blank_sku OR is_ghost_sku) AS is_counted,
    line_gmv, line_cogs
  FROM clean_lines
)"""

MASTER_LINES_CTE = f"""{CLEAN_LINES_CTE},
voucher_flags AS (
  SELECT v.*, EXISTS (SELECT 1 FROM clean c WHERE c.is_canceled AND c.order_id = v.order_id) AS orphan_voucher
  FROM voucher_usage v
),
first_voucher AS (
  SELECT order_id, arg_min(voucher_id, export_row) AS voucher_id, min(export_row) AS export_row
  FROM voucher_flags WHERE NOT orphan_voucher GROUP BY order_id
),
master_joined AS (
  SELECT c.*, k.category, k.brand, k.list_price, h.channel_name, h.commission_rate, h.is_own_store, f.voucher_id,
    coalesce(upper(h.is_own_store) = 'TRUE', false) AS is_own_store_bool,
    CAST(c.line_gmv * coalesce(h.commission_rate, 0::DECIMAL(5,4)) AS DECIMAL(38,8)) AS line_commission
  FROM clean c
  LEFT JOIN product_catalog k ON k.sku = c.sku
  LEFT JOIN channel_master h ON h.channel_id = c.channel_id
  LEFT JOIN first_voucher f ON f.order_id = c.order_id
),
master AS (
  SELECT *,
    CAST(line_gmv - line_commission AS DECIMAL(38,8)) AS line_net_revenue,
    CAST(line_gmv - line_cogs AS DECIMAL(25,4)) AS line_gross_profit,
    CAST(line_gmv - line_commission - line_cogs AS DECIMAL(38,8)) AS line_contribution_margin
  FROM master_joined
)"""


def _with(body: str) -> str:
    return f"WITH {MASTER_LINES_CTE}\n{body}"


def _money(expr: str) -> str:
    return f"CAST(round_even(coalesce({expr}, 0), 2) AS DECIMAL(38,2))"


def _exact_quotient(num: str, den: str, places: int, scale: int = 1) -> str:
    """Half-even ``scale * num / den`` to ``places``, computed in 128-bit integers."""
    a = f"(CAST(CAST({num} AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * {scale * 10 ** places})"
    b = f"CAST(CAST({den} AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
    q = f"(abs({a}) // abs({b}))"
    r = f"(abs({a}) % abs({b}))"
    up = f"CASE WHEN 2 * {r} > abs({b}) OR (2 * {r} = abs({b}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"CASE WHEN {b} <> 0 THEN CAST(sign({a}) * sign({b}) * ({q} + {up}) AS DOUBLE) / {10 ** places} END"


def _ratio(num: str, den: str, places: int, scale: int = 1) -> str:
    return f"coalesce({_exact_quotient(num, den, places, scale)}, 0.0)"


NORMALIZE_PRICES_SQL = f"WITH {PARSED_ROWS_CTE} SELECT export_row, unit_price, unit_price_num FROM calendar_rows"
NORMALIZE_TIMESTAMPS_SQL = f"WITH {PARSED_ROWS_CTE} SELECT export_row, created_at, created_ts FROM calendar_rows"
DERIVE_CALENDAR_SQL = f"WITH {PARSED_ROWS_CTE} SELECT export_row, created_ts, date, year_month FROM calendar_rows"
FLAG_BLANK_SKU_SQL = f"SELECT export_row, sku, {_blank('sku')} AS is_blank_sku FROM order_export"

CLEAN_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"
CLEAN_VOUCHERS_SQL = _with("SELECT voucher_id, order_id, redeemed_at, customer_id, export_row, orphan_voucher FROM voucher_flags")
FIRST_VOUCHER_PER_ORDER_SQL = _with("SELECT order_id, voucher_id, export_row FROM first_voucher")
BUILD_MASTER_LINES_SQL = _with("SELECT * FROM master")

KPI_SUMMARY_SQL = _with(f"""
, s AS (
  SELECT min(date) AS period_start, max(date) AS period_end,
    coalesce(sum(line_gmv) FILTER (WHERE is_sale), 0) AS gross_gmv,
    coalesce(sum(line_commission), 0) AS commission_paid,
    coalesce(sum(line_net_revenue), 0) AS net_revenue,
    coalesce(sum(line_gross_profit), 0) AS gross_profit,
    coalesce(sum(line_contribution_margin), 0) AS contribution_margin,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS unique_customers,
    CAST(coalesce(sum(quantity) FILTER (WHERE is_sale), 0) AS BIGINT) AS units_sold
  FROM master WHERE is_counted)
SELECT period_start, period_end, {_money('gross_gmv')} AS gross_gmv, {_money('commission_paid')} AS commission_paid,
  {_money('net_revenue')} AS net_revenue, {_money('gross_profit')} AS gross_profit,
  {_money('contribution_margin')} AS contribution_margin,
  {_ratio('contribution_margin', 'gross_gmv', 1, 100)} AS margin_pct,
  orders, unique_customers, units_sold, {_ratio('gross_gmv', 'orders', 2)} AS aov
FROM s""")

MONTHLY_TREND_SQL = _with(f"""
, s AS (
  SELECT year_month,
    coalesce(sum(line_gmv) FILTER (WHERE is_sale), 0) AS gross_gmv,
    CAST(coalesce(sum(quantity) FILTER (WHERE is_sale), 0) AS BIGINT) AS units,
    coalesce(sum(line_net_revenue), 0) AS net_revenue,
    coalesce(sum(line_contribution_margin), 0) AS contribution_margin,
    count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE is_sale) AS sale_lines
  FROM master WHERE is_counted AND year_month IS NOT NULL GROUP BY year_month)
SELECT year_month, {_money('gross_gmv')} AS gross_gmv, units, {_money('net_revenue')} AS net_revenue,
  {_money('contribution_margin')} AS contribution_margin, orders
FROM s WHERE sale_lines > 0""")

PRODUCT_PERFORMANCE_SQL = _with(f"""
, s AS (
  SELECT sku, item_name, category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(line_gmv), 0) AS gross_gmv, coalesce(sum(line_net_revenue), 0) AS net_revenue,
    coalesce(sum(line_commission), 0) AS commission, coalesce(sum(line_contribution_margin), 0) AS contribution_margin
  FROM master WHERE is_counted AND is_sale AND sku IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
  GROUP BY sku, item_name, category)
SELECT sku, item_name, category, units, {_money('gross_gmv')} AS gross_gmv, {_money('net_revenue')} AS net_revenue,
  {_money('commission')} AS commission, {_money('contribution_margin')} AS contribution_margin,
  {_ratio('contribution_margin', 'gross_gmv', 1, 100)} AS margin_pct
FROM s""")

CHANNEL_PERFORMANCE_SQL = _with(f"""
, s AS (
  SELECT channel_id, channel_name, is_own_store_bool,
    coalesce(sum(line_gmv), 0) AS gross_gmv, coalesce(sum(line_commission), 0) AS commission,
    coalesce(sum(line_net_revenue), 0) AS net_revenue, coalesce(sum(line_contribution_margin), 0) AS contribution_margin,
    count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM master WHERE is_counted AND channel_name IS NOT NULL
  GROUP BY channel_id, channel_name, is_own_store_bool)
SELECT channel_id, channel_name, is_own_store_bool, {_money('gross_gmv')} AS gross_gmv, {_money('commission')} AS commission,
  {_money('net_revenue')} AS net_revenue, {_money('contribution_margin')} AS contribution_margin, orders, units,
  {_ratio('contribution_margin', 'gross_gmv', 1, 100)} AS margin_pct, {_ratio('gross_gmv', 'orders', 2)} AS aov
FROM s""")

ORDER_ROLLUP_CTE = """, order_rollup AS (
  SELECT order_id, CAST(coalesce(sum(line_gmv), 0) AS DECIMAL(38,4)) AS gmv,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    arg_min(promo_label, export_row) FILTER (WHERE promo_label IS NOT NULL AND promo_label <> '') AS promo_label
  FROM master WHERE is_counted AND is_sale AND order_id IS NOT NULL GROUP BY order_id)"""

ORDER_ROLLUP_SQL = _with(ORDER_ROLLUP_CTE + "\nSELECT * FROM order_rollup")

_IS_PROMO = f"NOT {_blank('promo_label')}"

FLAG_PROMO_ORDERS_SQL = _with(
    ORDER_ROLLUP_CTE
    + f"\nSELECT order_id, promo_label, {_IS_PROMO} AS is_promo, "
    f"CASE WHEN {_IS_PROMO} THEN 'Promotion' ELSE 'No Promotion' END AS promo_group FROM order_rollup"
)

PROMOTION_EFFECT_SQL = _with(
    ORDER_ROLLUP_CTE
    + f"""
, s AS (
  SELECT CASE WHEN {_IS_PROMO} THEN 'Promotion' ELSE 'No Promotion' END AS label,
    count(*) AS orders, sum(gmv) AS gmv, CAST(sum(units) AS BIGINT) AS units
  FROM order_rollup GROUP BY 1)
SELECT label, orders, {_money('gmv')} AS gmv, units, {_ratio('gmv', 'orders', 2)} AS aov FROM s"""
)

_FUNNEL_CTE = """, t AS (
  SELECT CAST(coalesce(sum(visitors), 0) AS BIGINT) AS v, CAST(coalesce(sum(views), 0) AS BIGINT) AS pv,
    CAST(coalesce(sum(add_to_cart), 0) AS BIGINT) AS atc, CAST(coalesce(sum(paid_orders), 0) AS BIGINT) AS paid
  FROM traffic_funnel),
o AS (SELECT count(DISTINCT order_id) AS orders FROM master WHERE is_counted),
funnel AS (
  SELECT 1 AS stage_no, 'Visitors' AS stage, v AS count FROM t
  UNION ALL SELECT 2, 'Product Views', pv FROM t
  UNION ALL SELECT 3, 'Add to Cart', atc FROM t
  UNION ALL SELECT 4, 'Orders (Paid)', CASE WHEN paid > 0 THEN paid ELSE (SELECT orders FROM o) END FROM t)"""

CONVERSION_FUNNEL_SQL = _with(_FUNNEL_CTE + "\nSELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(count AS BIGINT) AS count FROM funnel")

FUNNEL_STEP_RATES_SQL = _with(
    _FUNNEL_CTE
    + f"""
, n AS (SELECT *, lead(count) OVER (ORDER BY stage_no) AS nxt FROM funnel)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(count AS BIGINT) AS count,
  CASE WHEN nxt IS NOT NULL AND count <> 0 THEN {_exact_quotient('nxt', 'count', 1, 100)} END AS conversion_pct,
  CASE WHEN nxt IS NOT NULL AND count <> 0 THEN {_exact_quotient('count - nxt', 'count', 1, 100)} END AS drop_off_pct
FROM n"""
)

DATA_QUALITY_SQL = _with("""
SELECT (SELECT count(*) FROM order_export) AS raw_order_rows,
  (SELECT count(*) FROM order_export) - (SELECT count(*) FROM clean) AS duplicates_dropped,
  (SELECT count(*) FILTER (WHERE created_ts IS NULL) FROM clean) AS unparseable_dates,
  (SELECT count(*) FILTER (WHERE is_blank_sku) FROM clean) AS blank_sku_rows,
  (SELECT count(*) FILTER (WHERE is_ghost_sku) FROM clean) AS ghost_sku_rows,
  (SELECT count(*) FILTER (WHERE is_excluded) FROM clean) AS excluded_rows,
  (SELECT count(*) FILTER (WHERE is_canceled) FROM clean) AS canceled_rows,
  (SELECT count(*) FILTER (WHERE is_reversal) FROM clean) AS reversal_rows,
  (SELECT count(*) FILTER (WHERE orphan_voucher) FROM voucher_flags) AS orphan_vouchers""")

GMV_BY_MONTH_SHEET_SQL = _with(
    f"SELECT year_month, {_money('sum(line_gmv)')} AS gmv FROM master "
    "WHERE is_counted AND is_sale AND year_month IS NOT NULL GROUP BY year_month"
)
GMV_BY_SKU_SQL = _with(
    f"SELECT sku, {_money('sum(line_gmv)')} AS gmv FROM master WHERE is_counted AND is_sale AND sku IS NOT NULL GROUP BY sku"
)
MARGIN_BY_CHANNEL_ID_SQL = _with(
    f"SELECT channel_id, {_money('sum(line_contribution_margin)')} AS contribution_margin FROM master "
    "WHERE is_counted AND channel_id IS NOT NULL GROUP BY channel_id"
)
MEAN_ORDER_GMV_BY_PROMO_SQL = _with(
    ORDER_ROLLUP_CTE
    + f"\nSELECT {_IS_PROMO} AS is_promo, {_ratio('sum(gmv)', 'count(*)', 2)} AS mean_gmv FROM order_rollup GROUP BY 1"
)
METRIC_BY_KEY_SQL = _with(
    "SELECT year_month, channel_id, count(DISTINCT customer_id) AS customers FROM master "
    "WHERE is_counted AND year_month IS NOT NULL AND channel_id IS NOT NULL GROUP BY year_month, channel_id"
)

MONTHLY_CHANNEL_PERFORMANCE_SQL = _with(f"""
SELECT year_month, channel_id, {_money('sum(line_gmv)')} AS gross_gmv, {_money('sum(line_net_revenue)')} AS net_revenue,
  {_money('sum(line_contribution_margin)')} AS contribution_margin, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  count(DISTINCT order_id) AS orders
FROM master WHERE is_counted AND year_month IS NOT NULL AND channel_name IS NOT NULL GROUP BY year_month, channel_id""")

_PERIOD_DAYS_CTE = """, period_days AS (
  SELECT date, arg_min(period_no, period_no) AS period_no, arg_min(label, period_no) AS calendar_label,
    arg_min(voucher_id, period_no) AS calendar_voucher_id
  FROM (SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date, period_no, label, voucher_id
        FROM promo_calendar WHERE start_date <= end_date)
  GROUP BY date)"""

TAG_PROMO_CALENDAR_SQL = _with(
    _PERIOD_DAYS_CTE
    + "\nSELECT c.order_item_id, c.date, p.period_no, p.calendar_label, p.calendar_voucher_id "
    "FROM clean c LEFT JOIN period_days p ON p.date = c.date"
)

PROMO_PERIOD_PERFORMANCE_SQL = _with(
    _PERIOD_DAYS_CTE
    + f"""
, s AS (
  SELECT p.period_no, sum(m.line_gmv) AS gmv, sum(m.quantity) AS units, count(DISTINCT m.order_id) AS orders
  FROM master m JOIN period_days p ON p.date = m.date WHERE m.is_counted AND m.is_sale GROUP BY p.period_no)
SELECT c.period_no, c.label, c.start_date, c.end_date, {_money('s.gmv')} AS gmv,
  CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.orders, 0) AS BIGINT) AS orders
FROM promo_calendar c LEFT JOIN s ON s.period_no = c.period_no"""
)

_GRID_CTE = """, grid AS (
  SELECT CAST(d AS DATE) AS date, channel_id
  FROM (SELECT DISTINCT channel_id FROM channel_master WHERE channel_id IS NOT NULL),
       unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS g(d)),
line_counts AS (
  SELECT date, channel_id, count(*) AS lines FROM clean
  WHERE status IN ('delivered', 'returned') GROUP BY date, channel_id),
daily AS (
  SELECT g.date, g.channel_id, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
  FROM grid g LEFT JOIN line_counts l ON l.date = g.date AND l.channel_id = g.channel_id)"""

DAILY_CHANNEL_GRID_SQL = _with(_GRID_CTE + "\nSELECT * FROM daily")

TRAFFIC_VS_ORDERS_DAILY_SQL = _with(
    _GRID_CTE
    + """
, reported AS (SELECT date, channel_id, sum(paid_orders) AS reported_paid FROM traffic_funnel GROUP BY date, channel_id)
SELECT d.date, d.channel_id, d.lines, CAST(r.reported_paid AS BIGINT) AS reported_paid,
  CAST(r.reported_paid - d.lines AS BIGINT) AS gap
FROM daily d LEFT JOIN reported r ON r.date = d.date AND r.channel_id = d.channel_id"""
)

QUARANTINE_REJECTED_LINES_SQL = _with("""
SELECT order_item_id, export_row,
  list_filter([CASE WHEN is_canceled THEN 'canceled' END, CASE WHEN is_excluded THEN 'excluded' END,
               CASE WHEN is_blank_sku THEN 'blank_sku' END, CASE WHEN is_ghost_sku THEN 'ghost_sku' END],
              lambda x: x IS NOT NULL) AS reasons,
  created_ts IS NULL AS bad_date
FROM clean WHERE NOT is_counted""")

SKU_COUNT_SQL = f"SELECT count(*) AS product_rows FROM ({PRODUCT_PERFORMANCE_SQL})"

_PRODUCT_ORDER = "gross_gmv DESC, sku, item_name, category"

PRODUCT_LEDGER_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS INTEGER) AS rank, * FROM ({PRODUCT_PERFORMANCE_SQL})"
)
TOP_PRODUCTS_BY_GMV_SQL = f"SELECT * FROM ({PRODUCT_LEDGER_SQL}) WHERE rank <= 10"
TOP_PRODUCTS_BY_MARGIN_SQL = (
    f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY margin_pct DESC, {_PRODUCT_ORDER}) AS INTEGER) AS rank, "
    f"* FROM ({PRODUCT_PERFORMANCE_SQL}) WHERE units >= 5) WHERE rank <= 10"
)
CHANNEL_RANKING_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY gross_gmv DESC, channel_id, channel_name) AS INTEGER) AS rank,
  channel_id, channel_name, CASE WHEN is_own_store_bool THEN 'OWN' ELSE 'MP' END AS channel_type,
  gross_gmv, net_revenue, contribution_margin, orders, margin_pct, aov
FROM ({CHANNEL_PERFORMANCE_SQL})"""

QUALITY_ALERTS_SQL = f"""SELECT metric, CAST(value AS BIGINT) AS value,
  metric IN ('duplicates_dropped', 'blank_sku_rows', 'ghost_sku_rows', 'orphan_vouchers') AND value > 0 AS alert
FROM (UNPIVOT ({DATA_QUALITY_SQL}) ON COLUMNS(*) INTO NAME metric VALUE value)"""

FLAG_ZERO_PRICED_SQL = (
    f"WITH {PARSED_ROWS_CTE} SELECT export_row, unit_price_num, quantity, "
    "coalesce(unit_price_num = 0 AND quantity > 0, false) AS is_zero_priced FROM calendar_rows"
)
FLAG_STATUS_SQL = (
    "SELECT export_row, status, coalesce(status = 'canceled', false) AS is_canceled, "
    "coalesce(status = 'reversal', false) AS is_reversal, NOT coalesce(status = 'reversal', false) AS is_sale "
    "FROM order_export"
)
FLAG_GHOST_SKU_SQL = (
    f"SELECT export_row, sku, NOT {_blank('sku')} AND NOT EXISTS "
    "(SELECT 1 FROM product_catalog c WHERE c.sku = o.sku) AS is_ghost_sku FROM order_export o"
)
FLAG_EXCLUDED_SQL = (
    f"WITH {PARSED_ROWS_CTE} SELECT export_row, customer_id, "
    "EXISTS (SELECT 1 FROM exclusion_list e WHERE e.customer_id = r.customer_id) "
    "OR coalesce(unit_price_num = 0 AND quantity > 0, false) AS is_excluded FROM calendar_rows r"
)
DEDUPE_ORDER_ITEMS_SQL = (
    "SELECT * EXCLUDE (_pos) FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY export_row) AS _pos "
    "FROM order_export) WHERE _pos = 1"
)
FLAG_COUNTED_SQL = f"WITH {CLEAN_LINES_CTE} SELECT order_item_id, is_counted FROM clean"
LINE_FINANCIALS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT order_item_id, line_gmv, line_cogs FROM clean"
ENRICH_CATALOG_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT c.order_item_id, c.sku, k.category, k.brand, k.list_price "
    "FROM clean c LEFT JOIN product_catalog k ON k.sku = c.sku"
)
ENRICH_CHANNEL_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT c.order_item_id, c.channel_id, h.channel_name, h.commission_rate, h.is_own_store "
    "FROM clean c LEFT JOIN channel_master h ON h.channel_id = c.channel_id"
)
ATTACH_VOUCHER_SQL = _with(
    "SELECT c.order_item_id, c.order_id, f.voucher_id FROM clean c LEFT JOIN first_voucher f ON f.order_id = c.order_id"
)
FLAG_OWN_STORE_SQL = (
    "SELECT channel_id, channel_name, is_own_store, coalesce(upper(is_own_store) = 'TRUE', false) AS is_own_store_bool "
    "FROM channel_master"
)
LINE_MARGINS_SQL = _with(
    "SELECT order_item_id, channel_id, line_gmv, commission_rate, line_commission, line_net_revenue, "
    "line_gross_profit, line_contribution_margin FROM master"
)
_POPULATION = (
    "order_item_id, order_id, customer_id, channel_id, sku, year_month, quantity, line_gmv, "
    "line_net_revenue, line_contribution_margin"
)
COUNTED_POPULATION_SQL = _with(f"SELECT {_POPULATION} FROM master WHERE is_counted")
SALES_POPULATION_SQL = _with(f"SELECT {_POPULATION} FROM master WHERE is_counted AND is_sale")

# Query name -> SQL of its expected result.
PRICE_CHANGES_SQL = f"""WITH {CLEAN_LINES_CTE}
, sales AS (
  SELECT *, lag(order_item_id) OVER w AS previous_item_id, lag(unit_price_num) OVER w AS previous_price FROM clean
  WHERE is_counted AND is_sale AND channel_id IS NOT NULL AND created_ts IS NOT NULL AND unit_price_num > 0
  WINDOW w AS (PARTITION BY sku, channel_id ORDER BY created_ts, export_row))
SELECT order_item_id, sku, channel_id, created_ts, previous_item_id, previous_price, unit_price_num AS price,
  CAST(unit_price_num - previous_price AS DOUBLE) * 100 / CAST(previous_price AS DOUBLE) AS change_pct
FROM sales WHERE unit_price_num <> previous_price"""

CUSTOMER_CHANNEL_MOVES_SQL = f"""WITH {CLEAN_LINES_CTE}
, purchases AS (
  SELECT * FROM clean WHERE is_counted AND is_sale AND customer_id IS NOT NULL AND channel_id IS NOT NULL AND created_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_ts, export_row) = 1),
moves AS (
  SELECT customer_id, channel_id AS from_channel, lead(channel_id) OVER (PARTITION BY customer_id ORDER BY created_ts, export_row) AS to_channel
  FROM purchases)
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS customers,
  count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY from_channel) AS share_pct
FROM moves WHERE to_channel IS NOT NULL GROUP BY from_channel, to_channel"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, held AS (SELECT DISTINCT order_id, sku FROM master WHERE is_counted AND is_sale AND order_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM held),
o AS (SELECT sku, count(*) AS orders FROM held GROUP BY sku),
p AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY a.sku, b.sku HAVING count(*) >= 5)
SELECT sku_a, sku_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * n / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM p JOIN o a ON a.sku = sku_a JOIN o b ON b.sku = sku_b CROSS JOIN n""")

SALES_PIVOT_SQL = _with(f"""
SELECT grouping(year_month) = 0 AS by_month, grouping(channel_id) = 0 AS by_channel, grouping(category) = 0 AS by_category,
  year_month, channel_id, category, {_money('sum(line_gmv) FILTER (WHERE is_sale)')} AS gross_gmv,
  {_money('sum(line_contribution_margin)')} AS contribution_margin,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM master WHERE is_counted GROUP BY CUBE (year_month, channel_id, category)""")

GROWTH_DRIVERS_SQL = _with(f"""
, m AS (
  SELECT year_month, sku, coalesce(sum(quantity), 0) AS units, coalesce(sum(line_gmv), 0) AS gmv
  FROM master WHERE is_counted AND is_sale AND year_month IS NOT NULL GROUP BY year_month, sku),
months AS (SELECT year_month, lag(year_month) OVER (ORDER BY year_month) AS previous_month FROM (SELECT DISTINCT year_month FROM m)),
skus AS (SELECT DISTINCT sku FROM m),
b AS (
  SELECT x.year_month, x.previous_month, coalesce(n.units, 0) AS units, coalesce(n.gmv, 0) AS gmv,
    coalesce(p.units, 0) AS old_units, coalesce(p.gmv, 0) AS old_gmv
  FROM months x CROSS JOIN skus k
  LEFT JOIN m n ON n.year_month = x.year_month AND n.sku = k.sku
  LEFT JOIN m p ON p.year_month = x.previous_month AND p.sku = k.sku
  WHERE x.previous_month IS NOT NULL)
SELECT year_month, previous_month, {_money('sum(gmv - old_gmv)')} AS gmv_change,
  round_even(coalesce(sum((units - old_units) * (CAST(old_gmv AS DOUBLE) / old_units)) FILTER (WHERE units > 0 AND old_units > 0), 0), 2) AS volume_effect,
  round_even(coalesce(sum(gmv - units * (CAST(old_gmv AS DOUBLE) / old_units)) FILTER (WHERE units > 0 AND old_units > 0), 0), 2) AS price_effect,
  round_even(CAST(coalesce(sum(gmv - old_gmv) FILTER (WHERE NOT (units > 0 AND old_units > 0)), 0) AS DOUBLE), 2) AS range_effect
FROM b GROUP BY year_month, previous_month""")

GMV_BRIDGE_SQL = _with(f"""
, steps AS (
  SELECT 1 AS step_no, 'exported' AS step, (SELECT sum(unit_price_num * quantity) FROM parsed_rows WHERE status IS DISTINCT FROM 'reversal') AS x
  UNION ALL SELECT 2, 'duplicates', (SELECT sum(line_gmv) FROM clean WHERE is_sale) - (SELECT sum(unit_price_num * quantity) FROM parsed_rows WHERE status IS DISTINCT FROM 'reversal')
  UNION ALL SELECT 3, 'canceled', (SELECT -sum(line_gmv) FROM clean WHERE is_sale AND is_canceled)
  UNION ALL SELECT 4, 'excluded', (SELECT -sum(line_gmv) FROM clean WHERE is_sale AND NOT is_canceled AND is_excluded)
  UNION ALL SELECT 5, 'blank_sku', (SELECT -sum(line_gmv) FROM clean WHERE is_sale AND NOT is_canceled AND NOT is_excluded AND is_blank_sku)
  UNION ALL SELECT 6, 'ghost_sku', (SELECT -sum(line_gmv) FROM clean WHERE is_sale AND NOT is_canceled AND NOT is_excluded AND is_ghost_sku)
  UNION ALL SELECT 7, 'repeated_listings', (SELECT sum(line_gmv) FROM master WHERE is_counted AND is_sale) - (SELECT sum(line_gmv) FROM clean WHERE is_counted AND is_sale)
  UNION ALL SELECT 8, 'reversals', (SELECT sum(line_gmv) FROM master WHERE is_counted AND is_reversal)
  UNION ALL SELECT 9, 'commission', (SELECT -sum(line_commission) FROM master WHERE is_counted)
  UNION ALL SELECT 10, 'unknown_cost', (SELECT -sum(line_net_revenue) FROM master WHERE is_counted AND cost_price IS NULL)
  UNION ALL SELECT 11, 'cost_of_goods', (SELECT -sum(line_cogs) FROM master WHERE is_counted))
SELECT step_no, step, {_money('x')} AS amount, {_money('sum(coalesce(x, 0)) OVER (ORDER BY step_no)')} AS balance FROM steps""")


def _unmatched(field: str, table: str) -> str:
    listed, used = (f"lower({_strip(f'{t}.{field}')})" for t in "kc")
    return f"""SELECT '{field}' AS field, {field} AS value, count(*) AS lines, {_money('sum(line_gmv)')} AS gmv,
  (SELECT min(k.{field}) FROM {table} k WHERE {listed} = {used}) AS suggestion
FROM clean c WHERE NOT is_canceled AND NOT is_excluded AND NOT {_blank(field)}
  AND NOT EXISTS (SELECT 1 FROM {table} k WHERE k.{field} = c.{field}) GROUP BY {field}"""


UNMATCHED_KEYS_SQL = f"WITH {CLEAN_LINES_CTE}\n{_unmatched('sku', 'product_catalog')}\nUNION ALL {_unmatched('channel_id', 'channel_master')}"

EXPECTED_SQL: dict[str, str] = {
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS_SQL,
    "derive_calendar": DERIVE_CALENDAR_SQL,
    "flag_blank_sku": FLAG_BLANK_SKU_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "clean_vouchers": CLEAN_VOUCHERS_SQL,
    "first_voucher_per_order": FIRST_VOUCHER_PER_ORDER_SQL,
    "build_master_lines": BUILD_MASTER_LINES_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "monthly_channel_performance": MONTHLY_CHANNEL_PERFORMANCE_SQL,
    "order_rollup": ORDER_ROLLUP_SQL,
    "flag_promo_orders": FLAG_PROMO_ORDERS_SQL,
    "promotion_effect": PROMOTION_EFFECT_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "funnel_step_rates": FUNNEL_STEP_RATES_SQL,
    "data_quality": DATA_QUALITY_SQL,
    "quality_alerts": QUALITY_ALERTS_SQL,
    "gmv_by_month_sheet": GMV_BY_MONTH_SHEET_SQL,
    "gmv_by_sku": GMV_BY_SKU_SQL,
    "margin_by_channel_id": MARGIN_BY_CHANNEL_ID_SQL,
    "mean_order_gmv_by_promo": MEAN_ORDER_GMV_BY_PROMO_SQL,
    "metric_by_key": METRIC_BY_KEY_SQL,
    "tag_promo_calendar": TAG_PROMO_CALENDAR_SQL,
    "promo_period_performance": PROMO_PERIOD_PERFORMANCE_SQL,
    "daily_channel_grid": DAILY_CHANNEL_GRID_SQL,
    "traffic_vs_orders_daily": TRAFFIC_VS_ORDERS_DAILY_SQL,
    "quarantine_rejected_lines": QUARANTINE_REJECTED_LINES_SQL,
    "sku_count": SKU_COUNT_SQL,
    "product_ledger": PRODUCT_LEDGER_SQL,
    "top_products_by_gmv": TOP_PRODUCTS_BY_GMV_SQL,
    "top_products_by_margin": TOP_PRODUCTS_BY_MARGIN_SQL,
    "channel_ranking": CHANNEL_RANKING_SQL,
    "flag_zero_priced": FLAG_ZERO_PRICED_SQL,
    "flag_status": FLAG_STATUS_SQL,
    "flag_ghost_sku": FLAG_GHOST_SKU_SQL,
    "flag_excluded": FLAG_EXCLUDED_SQL,
    "dedupe_order_items": DEDUPE_ORDER_ITEMS_SQL,
    "flag_counted": FLAG_COUNTED_SQL,
    "line_financials": LINE_FINANCIALS_SQL,
    "enrich_catalog": ENRICH_CATALOG_SQL,
    "enrich_channel": ENRICH_CHANNEL_SQL,
    "attach_voucher": ATTACH_VOUCHER_SQL,
    "flag_own_store": FLAG_OWN_STORE_SQL,
    "line_margins": LINE_MARGINS_SQL,
    "counted_population": COUNTED_POPULATION_SQL,
    "sales_population": SALES_POPULATION_SQL,
    "price_changes": PRICE_CHANGES_SQL,
    "customer_channel_moves": CUSTOMER_CHANNEL_MOVES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "sales_pivot": SALES_PIVOT_SQL,
    "growth_drivers": GROWTH_DRIVERS_SQL,
    "gmv_bridge": GMV_BRIDGE_SQL,
    "unmatched_keys": UNMATCHED_KEYS_SQL,
}
