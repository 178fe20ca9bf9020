"""Physical plans: no Python evaluation, no pair-emitting joins, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesdeck.plans import jobs
from salesdeck.plans.months import by_month
from tests.conftest import data_root

REPORT_JOBS = [
    "kpi_summary", "monthly_trend", "product_performance", "channel_performance",
    "promotion_effect", "conversion_funnel", "data_quality", "order_rollup",
    "promo_period_performance", "daily_channel_grid", "approx_kpi_distinct_counts",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_and_no_pair_joins(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.001"))
    plan = plan_text(df)
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} uses {operator}"


def test_voucher_join_is_dropped_when_unused(spark):
    plan = plan_text(jobs.kpi_summary(spark, str(data_root() / "sf0.001")))
    assert "voucher_usage" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.flag_status(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<status:string,export_row:bigint>" in plan.replace("\n", " ")


@pytest.mark.parametrize("name, scans", [("build_master_lines", 0), ("attach_voucher", 0), ("gmv_bridge", 1), ("data_quality", 1)])
def test_clean_lines_are_written_once_for_jobs_that_use_them_twice(spark, name, scans):
    """Beyond the written clean lines, a plan reads the export only where it reports on raw rows."""
    plan = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert sum(line.startswith("Location") and "order_export" in line for line in plan.splitlines()) == scans


def test_stored_months_are_not_shuffled_again(spark):
    lines = spark.createDataFrame([("2024-01", 1), (None, 2)], "year_month string, n int")
    rows = by_month(lines, lines)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Union") < plan.index("Exchange")
    assert sorted(r.month for r in rows.collect()) == ["2024-01", "2024-01", "undated", "undated"]
