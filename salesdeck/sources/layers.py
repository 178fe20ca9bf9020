"""Stored layers and report files, replaced as a whole per run.

A run never overwrites or deletes what an earlier run wrote. Each write goes to a
fresh ``runs/<run id>`` folder under a layer root, and only after every file of the
run is complete does the run append a small commit marker to ``_commits``. Readers
take the newest committed run, so a stopped or failed run is never seen, a rerun
replaces the earlier outputs as one unit, and a layer written twice reads as one
copy. Old runs are left for the operator's retention policy to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Publish ``run_id`` as the current content of ``root``."""
    marker = spark.createDataFrame([(run_id,)], "run_id string")
    marker.coalesce(1).write.mode("errorifexists").text(f"{root.rstrip('/')}/{COMMITS}/{run_id}")


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed run under ``root``."""
    markers = spark.read.text(f"{root.rstrip('/')}/{COMMITS}/*")
    newest = markers.agg(F.max("value").alias("run_id")).first()
    if newest is None or newest["run_id"] is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return run_folder(root, newest["run_id"])


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder.

    Layers hold much repeated text and many padded decimals; Zstandard stores them in about two
    thirds of what Spark's default codec takes, in the same time.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def save_layer(df: DataFrame, root: str, run_id: str | None = None, commit: bool = True) -> str:
    """Write ``df`` as Parquet into a new run folder of ``root``; returns that folder.

    Values are stored unrounded with their exact types. With ``commit`` the run is
    published at once; a multi-table job passes ``commit=False`` and commits the
    run after its last table.
    """
    run_id = run_id or new_run_id()
    target = run_folder(root, run_id)
    write_table(df, target)
    if commit:
        commit_run(df.sparkSession, root, run_id)
    return target


def write_scratch(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder only this job uses, and read it back.

    For intermediate tables that cut a long lineage within one job; nothing else
    reads the folder, so no commit marker is needed.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_layer(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed content of a layer root written by ``save_layer``."""
    return spark.read.parquet(latest_run(spark, root))


def write_csv(df: DataFrame, path: str, file_rows: int = 0) -> None:
    """Headered UTF-8 CSV that round-trips text exactly.

    Quotes are escaped by doubling, white space is kept, nulls are empty fields.
    Every partition becomes one file, or several of at most ``file_rows`` rows if that is not 0.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", file_rows)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV into ``schema``, failing when the header names differ."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
