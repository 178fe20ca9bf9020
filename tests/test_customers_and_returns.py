"""Customer, return, campaign and channel funnel reports of the small example, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesdeck.operators import campaigns, clean, customers, master, reports, returns, vouchers
from tests.fixtures import ORDER_ROWS, _orders, example_tables


@pytest.fixture(scope="module")
def layers(spark):
    t = example_tables(spark)
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    return t, lines, master.build_master_lines(lines, t["product_catalog"], t["channel_master"], t["voucher_usage"]).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_funnel_per_channel(layers):
    t, _, m = layers
    assert rows(reports.channel_conversion_funnel(t["traffic_funnel"], m)) == [
        ("MP", 100, 40, 10, 0, 2, 60.0, 75.0, 100.0),
        ("OWN", 100, 10, 0, 0, 2, 90.0, 100.0, None),
        ("ZZ", 0, 0, 0, 0, 1, None, None, None),
    ]


def test_repeat_customers(layers):
    *_, m = layers
    assert rows(customers.repeat_customer_rate(m)) == [
        ("channel", "MP", 1, 1, 100.0), ("channel", "OWN", 1, 1, 100.0), ("channel", "ZZ", 1, 0, 0.0), ("shop", "", 3, 2, 66.7),
    ]
    assert rows(customers.repeat_customer_rate(m.limit(0))) == [("shop", "", 0, 0, 0.0)]


def test_retention(layers):
    *_, m = layers
    assert rows(customers.customer_retention(master.sales_population(m))) == [
        ("2025-01", 0, 2, 2, 100.0), ("2025-01", 1, 2, 1, 50.0), ("2025-02", 0, 1, 1, 100.0),
    ]


def test_retention_counts_months_across_years(spark):
    sales = spark.createDataFrame([("C", "2024-11"), ("C", "2025-02"), ("C", "2025-02"), (None, "2025-02"), ("D", None)], "customer_id string, year_month string")
    assert rows(customers.customer_retention(sales)) == [("2024-11", 0, 1, 1, 100.0), ("2024-11", 3, 1, 1, 100.0)]


def test_return_rate(layers):
    *_, m = layers
    assert rows(returns.return_rate_by_product(m)) == [
        ("P1", "Kettle", "Brew", 10, 3, 3, 30.0), ("P2", "Grinder", "Grind", 2, 1, 1, 50.0),
    ]


def test_only_open_returns_are_listed(spark, layers):
    t, lines, _ = layers
    assert rows(returns.reconcile_returns(lines)) == []
    more = [
        ("I20", "O20", "2025-03-01", "C1", "MP", "P1", "Kettle", 2, "100", "60", "returned", None),
        ("I21", "O21", "2025-03-01", "C1", "MP", "P1", "Kettle", 1, "100", "60", "returned", None),
        ("I22", "O21", "2025-03-02", "C1", "MP", "P1", "Kettle", -1, "90", "60", "reversal", None),
        ("I23", "O22", "2025-03-02", "C1", "MP", "P1", "Kettle", -1, "100", "60", "reversal", None),
    ]
    lines = clean.clean_order_lines(_orders(spark, ORDER_ROWS + more), t["product_catalog"], t["exclusion_list"])
    assert rows(returns.reconcile_returns(lines)) == [
        ("O20", "P1", 2, 0, 2, Decimal(200)), ("O21", "P1", 1, 1, 0, Decimal(10)), ("O22", "P1", 0, 1, -1, Decimal(-100)),
    ]


def test_campaigns_against_orders_without_one(layers):
    *_, m = layers
    assert rows(campaigns.campaign_scorecard(m)) == [
        ("", 4, 9, Decimal(1800), Decimal(690), 450.0, 38.3, 0.0), ("Payday", 1, 3, Decimal(1200), Decimal(360), 1200.0, 30.0, 166.7),
    ]
    (alone,) = rows(campaigns.campaign_scorecard(m.where("order_id = 'O1'")))
    assert alone[0] == "Payday" and alone[-1] is None


def test_vouchers(layers):
    t, lines, m = layers
    flagged = vouchers.clean_vouchers(t["voucher_usage"], lines)
    assert rows(campaigns.voucher_performance(flagged, t["order_export"], m)) == [
        ("V1", 3, 1, 1, 0, Decimal(0), Decimal(0)), ("V2", 1, 0, 0, 1, Decimal(1200), Decimal(360)),
    ]
