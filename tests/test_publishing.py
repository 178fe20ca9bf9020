"""Report files and the dashboard document with awkward contents, and exports that lack a column."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdeck.operators import sheets
from salesdeck.plans import jobs, reporting
from salesdeck.schemas import EXPORTS
from salesdeck.sources.tables import ExportSchemaError
from tests.conftest import as_multiset
from tests.fixtures import example_tables


def folder_of(spark, path, change=lambda name, df: df) -> str:
    tables = example_tables(spark)
    for name in EXPORTS:
        df = tables.get(name)
        df = spark.createDataFrame([], EXPORTS[name]) if df is None else df
        change(name, df).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_titles_with_line_breaks_and_quotes_survive_the_report_files(spark, tmp_path):
    title = 'two\nlines, "quoted" \\ back\\'
    rename = lambda name, df: df.withColumn("item_name", F.lit(title)) if "item_name" in df.columns else df
    folder = folder_of(spark, tmp_path / "in", rename)
    want = as_multiset(reporting.build_reports(spark, folder).collect())
    assert any(title in str(r[1]) for r in want)
    assert as_multiset(reporting.report_files(spark, folder).collect()) == want


def test_dashboard_document_without_counted_lines(spark, tmp_path):
    cancel = lambda name, df: df.withColumn("status", F.lit("canceled")) if name == "order_export" else df
    rows = reporting.dashboard_payload(spark, folder_of(spark, tmp_path / "in", cancel)).collect()
    assert {r.section for r in rows} >= {"kpi", "data_quality"}
    assert not [r for r in rows if r.section == "product"]


def test_a_renamed_column_stops_every_job(spark, tmp_path):
    rename = lambda name, df: df.withColumnRenamed("status", "state")
    with pytest.raises(ExportSchemaError, match="missing column status"):
        jobs.kpi_summary(spark, folder_of(spark, tmp_path / "in", rename))


def test_mean_order_value_is_rounded_once(spark, monkeypatch):
    """1,000 orders that total 14.9999 have a mean just under 0.015."""
    values = [Decimal("0.0150")] * 999 + [Decimal("0.0149")]
    orders = spark.createDataFrame([(v, None) for v in values], "gmv decimal(38,4), promo_label string")
    monkeypatch.setattr(sheets, "order_rollup", lambda master: master)
    assert [r.mean_gmv for r in sheets.mean_order_gmv_by_promo(orders).collect()] == [0.01]
