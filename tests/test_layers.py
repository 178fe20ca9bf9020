"""Stored layers are replaced as a whole; CSV exports round-trip by header name."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesdeck.operators import clean, master
from salesdeck.sources.csv_exports import read_csv_export
from salesdeck.sources.layers import commit_run, new_run_id, read_layer, run_folder, save_layer, write_csv
from salesdeck.sources.tables import ExportSchemaError
from tests.fixtures import example_tables


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_layer_written_twice_reads_as_one_copy(spark):
    t = example_tables(spark)
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    root = tempfile.mkdtemp(prefix="layer-test-")
    save_layer(lines, root)
    save_layer(lines, root)
    back = read_layer(spark, root)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in lines.schema]
    assert multiset(back) == multiset(lines)


def test_layers_are_stored_with_zstandard(spark):
    files = list(Path(save_layer(spark.range(3), tempfile.mkdtemp(prefix="layer-test-"))).glob("*.parquet"))
    assert files and all(".zstd." in f.name for f in files)


def test_lines_meet_vouchers_before_they_carry_dimensions(spark):
    t = example_tables(spark)
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    built = master.build_master_lines(lines, t["product_catalog"], t["channel_master"], t["voucher_usage"])
    joins = re.findall(r"Join LeftOuter, \((\w+)#", built._jdf.queryExecution().optimizedPlan().toString())
    assert joins[:3] == ["channel_id", "sku", "order_id"]


def test_code_generated_for_cleaning_is_short_enough_to_compile(spark, capsys):
    t = example_tables(spark)
    lines = clean.clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        lines.explain("codegen")
    finally:
        spark.conf.set(adaptive, before)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets longer methods for ever.
    assert sizes and max(sizes) < 8000


def test_uncommitted_run_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="layer-test-")
    first = spark.range(3).withColumn("v", F.lit("old"))
    save_layer(first, root)
    # A run that stops before its commit marker leaves files nobody reads.
    spark.range(5).withColumn("v", F.lit("new")).write.parquet(run_folder(root, new_run_id()))
    assert sorted(r["v"] for r in read_layer(spark, root).collect()) == ["old"] * 3
    run_id = new_run_id()
    spark.range(2).withColumn("v", F.lit("newer")).write.parquet(run_folder(root, run_id))
    commit_run(spark, root, run_id)
    assert sorted(r["v"] for r in read_layer(spark, root).collect()) == ["newer"] * 2


def test_csv_export_binds_by_header_name(spark):
    t = example_tables(spark)
    orders = t["order_export"]
    folder = tempfile.mkdtemp(prefix="csv-test-")
    write_csv(orders.select(list(reversed(orders.columns))), f"{folder}/orders.csv")
    back = read_csv_export(spark, f"{folder}/orders.csv", "order_export")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in orders.schema]
    # Text with padding survives; the missing-value token 'oops' is ordinary text.
    assert multiset(back) == multiset(orders)


def test_csv_export_maps_missing_tokens_and_fails_on_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    rows = spark.createDataFrame([("C1", "NA"), ("C2", "ok"), ("N/A", "#N/A")], "customer_id string, reason string")
    write_csv(rows, f"{folder}/exclusion_list.csv")
    back = read_csv_export(spark, f"{folder}/exclusion_list.csv", "exclusion_list")
    assert sorted(back.collect(), key=str) == sorted([("C1", None), ("C2", "ok"), (None, None)], key=str)
    write_csv(rows.select("customer_id"), f"{folder}/short.csv")
    with pytest.raises(ExportSchemaError):
        read_csv_export(spark, f"{folder}/short.csv", "exclusion_list")
