"""Reading the exports and building the clean and master layers for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck.operators.clean import clean_order_lines
from salesdeck.operators.master import build_master_lines
from salesdeck.operators.vouchers import clean_vouchers
from salesdeck.session import new_work_dir
from salesdeck.sources import read_export, read_exports
from salesdeck.sources.layers import write_scratch


def exports(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """The named exports of ``folder``, schema-checked."""
    return read_exports(spark, folder, names)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order export."""
    return read_export(spark, folder, "order_export")


def clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer of the export folder."""
    t = exports(spark, folder, "order_export", "product_catalog", "exclusion_list")
    return clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"])


def written_clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer written once to the shared work folder.

    For jobs that use it on both sides of a join or several times: the orders are then read,
    de-duplicated and parsed once, and columns that the job does not use are not read back.
    """
    return write_scratch(clean_layer(spark, folder), new_work_dir(spark, "clean"))


def flagged_vouchers(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    """Voucher redemptions with their orphan flag."""
    clean = clean if clean is not None else clean_layer(spark, folder)
    return clean_vouchers(read_export(spark, folder, "voucher_usage"), clean)


def master_layer(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    """The master layer of the export folder."""
    t = exports(spark, folder, "product_catalog", "channel_master", "voucher_usage")
    clean = clean if clean is not None else clean_layer(spark, folder)
    return build_master_lines(clean, t["product_catalog"], t["channel_master"], t["voucher_usage"])
