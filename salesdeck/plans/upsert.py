"""Merge successive export batches into a stored clean layer.

Each batch is cleaned like the batch layer (the earliest export row wins within the
batch), then lines whose id is already stored are dropped, so a stored line keeps
its earlier row. The batch's new lines are written into their own attempt folder and
published by a commit marker; a rerun skips committed batches, and a batch stopped
half-way is redone in a fresh folder, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck.operators.clean import clean_order_lines
from salesdeck.streaming.state import BatchTables


def merge_export_batch(
    spark: SparkSession,
    layer_root: str,
    batch_no: int,
    batch: DataFrame,
    catalog: DataFrame,
    exclusions: DataFrame,
) -> bool:
    """Merge export batch ``batch_no`` into the layer; False when it was already merged."""
    tables = BatchTables(spark, layer_root)
    attempt = tables.begin(batch_no)
    if attempt is None:
        return False
    cleaned = clean_order_lines(batch, catalog, exclusions)
    stored = tables.read("clean", cleaned.schema).select("order_item_id")
    tables.write("clean", batch_no, attempt, cleaned.join(stored, "order_item_id", "left_anti"))
    tables.commit(batch_no, attempt)
    return True


def read_clean_layer(spark: SparkSession, layer_root: str) -> DataFrame:
    """The clean layer as merged so far (committed batches only)."""
    tables = BatchTables(spark, layer_root)
    parts = [f"{tables.root}/clean/b={b:012d}-{a}" for b, a in sorted(tables.committed().items())]
    return spark.read.parquet(*parts)
