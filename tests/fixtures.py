"""A small shop export built in the tests, covering every cleaning rule.

All rows are made up for the tests. The third order row repeats line id I1 with
another quantity, so it shows which copy de-duplication keeps.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesdeck import schemas

ORDER_ROWS = [
    ("I1", "O1", "2025-01-05 10:00:00", "C1", "MP", "P1", "Kettle", 2, "100", "60", "delivered", None),
    ("I2", "O1", "05/01/2025 10:01  ", "C1", "MP", "P2", "Grinder", 1, "฿1,000", "600", "delivered", "Payday"),
    ("I1", "O1", "2025-01-05 10:00:00", "C1", "MP", "P1", "Kettle", 9, "100", "60", "delivered", None),
    ("I3", "O2", "2025-01-28 12:00:00", "C2", "OWN", "P2", "Grinder", 1, "1000", "600", "returned", None),
    ("I4", "O2", "2025-02-02 12:00:00", "C2", "OWN", "P2", "Grinder", -1, "1000", "600", "reversal", None),
    ("I5", "O3", "2025-02-10 09:00:00", "C3", "MP", "P1", "Kettle", 1, "100", "60", "canceled", "Payday"),
    ("I6", "O4", "2025-02-11 09:00:00", "STAFF", "OWN", "P1", "Kettle", 1, "100", "60", "delivered", None),
    ("I7", "O5", "2025-02-12 09:00:00", "C3", "MP", "P1", "Kettle", 1, "oops", "60", "delivered", None),
    ("I8", "O6", "2025-02-13 09:00:00", "C3", "MP", None, None, 1, "100", "60", "delivered", None),
    ("I9", "O7", "2025-02-14 09:00:00", "C3", "MP", "P9", "Ghost", 1, "100", "60", "delivered", None),
    ("I10", "O8", "2025-02-25 09:00:00", "C1", "MP", "P1", "Kettle", 3, "100", "60", "returned", None),
    ("I11", "O8", "2025-03-03 09:00:00", "C1", "MP", "P1", "Kettle", -3, "100", "60", "reversal", None),
    ("I12", "O9", "2025-02-26 09:00:00", "C4", "ZZ", "P1", "Kettle", 1, "100", "60", "delivered", None),
    ("I13", "O10", "31/02/2025 09:00", "C2", "OWN", "P1", "Kettle", 4, "100", "60", None, None),
]


def _orders(spark: SparkSession, rows=ORDER_ROWS) -> DataFrame:
    data = [
        (*r[:9], Decimal(r[9]) if r[9] is not None else None, r[10], r[11], i)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.ORDER_EXPORT)


def example_tables(spark: SparkSession) -> dict[str, DataFrame]:
    d = Decimal
    return {
        "order_export": _orders(spark),
        "product_catalog": spark.createDataFrame(
            [("P1", "Kettle", "Brew", "Acme", d("55"), d("100")), ("P2", "Grinder", "Grind", "Bolt", d("550"), d("1000"))],
            schemas.PRODUCT_CATALOG,
        ),
        "channel_master": spark.createDataFrame(
            [("MP", "Market", d("0.10"), "FALSE"), ("OWN", "Direct", d("0.00"), "TRUE")], schemas.CHANNEL_MASTER
        ),
        "exclusion_list": spark.createDataFrame([("STAFF", "test account")], schemas.EXCLUSION_LIST),
        "voucher_usage": spark.createDataFrame(
            [
                ("V2", "O1", "2025-01-05 11:00:00", "C1", 0),
                ("V1", "O1", "2025-01-05 10:00:00", "C1", 1),
                ("V1", "O3", "2025-02-10 09:00:00", "C3", 2),
                ("V1", "O99", "2025-02-11 09:00:00", "C9", 3),
            ],
            schemas.VOUCHER_USAGE,
        ),
        "traffic_funnel": spark.createDataFrame(
            [
                (dt.date(2025, 1, 5), "MP", 100, 40, 10, 0),
                (dt.date(2025, 1, 5), "OWN", 100, 10, 0, 0),
            ],
            schemas.TRAFFIC_FUNNEL,
        ),
    }


def write_example(spark: SparkSession, folder: str) -> str:
    """Write the example tables as Parquet exports into ``folder``."""
    for name, df in example_tables(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
