"""Line tracing, run comparison and removal, the layer by month, published order and value quantiles."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdeck.operators import baskets, clean, lineage, master, reports
from salesdeck.plans.months import UNDATED, MonthlyLayer
from salesdeck.plans.reporting import reconcile, store_layers, unrounded_reports, write_report_tables
from salesdeck.sources.runs import StoredRuns
from tests.fixtures import example_tables


@pytest.fixture(scope="module")
def layers(spark):
    t = example_tables(spark)
    # The market is listed twice, so its lines count double.
    t["channel_master"] = t["channel_master"].unionByName(t["channel_master"].where("channel_id = 'MP'").withColumn("channel_name", F.lit("Market 2")))
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    return t, lines, master.build_master_lines(lines, t["product_catalog"], t["channel_master"], t["voucher_usage"]).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_traced_rows_by_hand(layers):
    t, _, m = layers
    traced = lineage.trace_report_lines(t["order_export"], m)
    d = Decimal
    assert rows(traced.where("export_row in (2, 11)")) == [
        (2, "", "", 0, d(0)),
        (11, "channel_performance", "MP|Market 2|false", 1, d(-300)), (11, "channel_performance", "MP|Market|false", 1, d(-300)),
        (11, "kpi_summary", "", 2, d(0)),
    ]
    assert rows(traced.where("export_row = 1 and report != 'channel_performance'")) == [
        (1, "kpi_summary", "", 2, d(2000)), (1, "monthly_trend", "2025-01", 2, d(2000)),
        (1, "product_performance", "P2|Grinder|Grind", 2, d(2000)), (1, "promotion_effect", "Promotion", 2, d(2000)),
    ]


def test_only_the_newest_complete_run_stays(spark, layers):
    t, lines, _ = layers
    runs = StoredRuns(spark)
    stopped_first, old, new, stopped = (runs.start() for _ in range(4))
    runs.save(stopped_first, "clean", lines)
    assert runs.remove_old() == [] and runs.has(stopped_first, "clean")
    store_layers(runs, old, t)
    store_layers(runs, new, t)
    runs.save(stopped, "clean", lines)
    before = rows(runs.read(new, "master").select("order_item_id", "channel_name"))
    assert set(runs.remove_old()) == {stopped_first, old, stopped}
    assert not any(runs.has(r, "clean") or runs.has(r, "master") for r in (stopped_first, old, stopped))
    assert runs.newest().endswith(new) and rows(runs.read(new, "master").select("order_item_id", "channel_name")) == before
    assert runs.remove_old() == [] and runs.has(new, "clean")


def test_deliveries_rewrite_only_their_months(spark, layers, tmp_path):
    t, lines, _ = layers
    layer = MonthlyLayer(spark, str(tmp_path), t["product_catalog"], t["channel_master"], t["exclusion_list"])
    assert layer.read().count() == 0
    orders = t["order_export"]
    # The second delivery brings a late line of February and one that is stored already.
    late = F.col("export_row").isin(0, 12)
    assert layer.deliver(1, orders.where(~F.col("export_row").isin(12)))
    first = {month: folder for month, folder, _ in layer.current()}
    assert layer.deliver(2, orders.where(late)) and not layer.deliver(2, orders.where(late)) and layer.deliver(3, orders.limit(0))
    second = {month: folder for month, folder, _ in layer.current()}
    assert set(second) == {"2025-01", "2025-02", "2025-03", UNDATED}
    assert {m for m in second if second[m] != first[m]} == {"2025-02"}
    assert rows(layer.read().select("order_item_id", "line_gmv")) == rows(lines.select("order_item_id", "line_gmv"))
    assert {r.year_month for r in layer.read("2025-02").collect()} == {"2025-02"}
    found = {(r.batch_no, r.year_month): (r.new_lines, r.stored_lines, r.gmv_before, r.gmv_after) for r in layer.restatements().collect()}
    d = Decimal
    assert found[2, "2025-02"] == (1, 8, d(600), d(700)) and found[1, "2025-03"] == (1, 1, d(0), d(0))
    assert len(found) == 4


def test_report_files_are_in_published_order(spark, layers, tmp_path):
    *_, m = layers
    names = ["monthly_trend", "channel_performance", "promotion_effect", "product_performance"]
    write_report_tables({name: getattr(reports, name)(m) for name in names}, str(tmp_path))
    for name, key in zip(names, ["year_month", "channel_id", "label", "gross_gmv"], strict=True):
        files = sorted((tmp_path / name).glob("*.parquet"))
        values = [r[key] for f in files for r in spark.read.parquet(str(f)).collect()]
        assert values == sorted(values, reverse=key == "gross_gmv") and len(values) > 1


def test_quantiles_keep_their_error_bound_in_months_and_years(spark):
    lines = spark.range(30_000).select(
        F.col("id").alias("export_row"), F.concat(F.lit("O"), "id").alias("order_id"), F.lit(True).alias("is_counted"), F.lit(True).alias("is_sale"),
        F.lit(None).cast("string").alias("promo_label"), F.lit(1).alias("quantity"), (F.pmod(F.xxhash64("id"), F.lit(9973)) + F.when(F.col("id") % 50 == 0, 10**6).otherwise(0)).cast("decimal(25,4)").alias("line_gmv"),
        F.when(F.col("id") % 7 > 0, "WEB").alias("channel_id"), F.format_string("2025-%02d", F.col("id") % 3 + 1).alias("year_month"),
    )
    values = {}
    for r in lines.where("channel_id is not null").select("year_month", F.col("line_gmv").cast("double").alias("v")).collect():
        values.setdefault(r.year_month, []).append(r.v)
        values.setdefault("2025", []).append(r.v)
    found = baskets.order_value_quantiles(lines).collect()
    assert {r.period for r in found} == set(values)
    for r in found:
        seen = values[r.period]
        assert r.orders == len(seen)
        for name, p in baskets.QUANTILES.items():
            assert r[name] in seen
            assert sum(v < r[name] for v in seen) <= (p + 0.01) * len(seen) and sum(v <= r[name] for v in seen) >= (p - 0.01) * len(seen)


def test_a_broken_report_fails_its_checks(layers):
    *_, m = layers
    sums = unrounded_reports(m)
    good = {r.check: r.holds for r in reconcile(sums).collect()}
    assert len(good) == 9 and good["gmv_product"] and good["margin_identity"] and not good["master_rows"]
    broken = sums["product_performance"].where("sku != 'P1'")
    assert {r.check for r in reconcile(sums | {"product_performance": broken}).collect() if good[r.check] and not r.holds} == {"gmv_product"}
