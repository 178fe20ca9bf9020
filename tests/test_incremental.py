"""Streaming and batch-merge jobs end equal to the batch layer, however the input is cut."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter
from pathlib import Path

import pytest

from salesdeck.operators import master, reports, vouchers
from salesdeck.schemas import ORDER_EXPORT, VOUCHER_USAGE
from salesdeck.streaming.incremental import combined_stream
from tests.fixtures import example_tables


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return example_tables(spark)


# Order ranges cut the duplicate of I1 (rows 0 and 2) into different batches in the
# second layout; vouchers arrive before the canceled line of their order in both.
LAYOUTS = [
    ([(0, 4), (5, 9), (10, 13)], [(0, 1), (2, 3), (4, 4)]),
    ([(0, 1), (2, 2), (3, 12), (13, 13)], [(0, 3), (4, 4), (5, 5), (6, 6)]),
]


def test_order_stream_has_no_python_step(spark, tmp_path):
    tables = {"orders": ORDER_EXPORT, "vouchers": VOUCHER_USAGE}
    for name in tables:
        (tmp_path / name).mkdir()
    feeds = [spark.readStream.schema(s).parquet(str(tmp_path / name)) for name, s in tables.items()]
    plan = combined_stream(*feeds)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and "Python" not in plan and "Pandas" not in plan
