"""The reports of a fourteen-line export, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesdeck.operators import clean, master, reports, vouchers
from tests.fixtures import example_tables


@pytest.fixture(scope="module")
def layers(spark):
    t = example_tables(spark)
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    flagged = vouchers.clean_vouchers(t["voucher_usage"], lines)
    m = master.build_master_lines(lines, t["product_catalog"], t["channel_master"], t["voucher_usage"])
    return t, lines, flagged, m


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_first_export_row_wins(layers):
    _, lines, _, _ = layers
    got = {r["order_item_id"]: r["quantity"] for r in lines.collect()}
    assert len(got) == 13 and got["I1"] == 2


def test_kpi(layers):
    *_, m = layers
    (row,) = rows(reports.kpi_summary(m))
    assert row == (
        dt.date(2025, 1, 5), dt.date(2025, 3, 3), Decimal("3000.00"), Decimal("120.00"), Decimal("1580.00"),
        Decimal("680.00"), Decimal("560.00"), 18.7, 5, 3, 12, 600.0,
    )


def test_monthly_has_no_reversal_only_month(layers):
    *_, m = layers
    got = sorted(rows(reports.monthly_trend(m)))
    assert got == [
        ("2025-01", Decimal("2200.00"), 4, Decimal("2080.00"), Decimal("760.00"), 2),
        ("2025-02", Decimal("400.00"), 4, Decimal("-630.00"), Decimal("-270.00"), 3),
    ]


def test_product_is_not_net_of_returns(layers):
    *_, m = layers
    got = sorted(rows(reports.product_performance(m)))
    assert got == [
        ("P1", "Kettle", "Brew", 10, Decimal("1000.00"), Decimal("950.00"), Decimal("50.00"), Decimal("350.00"), 35.0),
        ("P2", "Grinder", "Grind", 2, Decimal("2000.00"), Decimal("1900.00"), Decimal("100.00"), Decimal("700.00"), 35.0),
    ]


def test_channel_is_net_of_returns_and_drops_unknown(layers):
    *_, m = layers
    got = sorted(rows(reports.channel_performance(m)))
    assert got == [
        ("MP", "Market", False, Decimal("1200.00"), Decimal("120.00"), Decimal("1080.00"), Decimal("360.00"), 2, 3, 30.0, 600.0),
        ("OWN", "Direct", True, Decimal("400.00"), Decimal("0.00"), Decimal("400.00"), Decimal("160.00"), 2, 4, 40.0, 200.0),
    ]


def test_promotion_uses_first_usable_label(layers):
    *_, m = layers
    got = sorted(rows(reports.promotion_effect(m)))
    assert got == [
        ("No Promotion", 4, Decimal("1800.00"), 9, 450.0),
        ("Promotion", 1, Decimal("1200.00"), 3, 1200.0),
    ]


def test_master_vouchers_follow_export_order(layers):
    *_, m = layers
    got = {r["order_item_id"]: r["voucher_id"] for r in m.collect()}
    assert m.count() == 13
    assert got["I1"] == got["I2"] == "V2"
    assert got["I5"] is None
