"""Read the shop exports from a folder of Parquet tables, checked against their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.schemas import EXPORTS


class ExportSchemaError(ValueError):
    """An export lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of export ``name`` in order, failing on a missing or mistyped one."""
    declared = EXPORTS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ExportSchemaError(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name) for f in declared.fields])


def export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """One export table, ``<folder>/<name>.parquet``, with its declared columns.

    The stored schema is read first, from the files' footers, and a missing or mistyped
    column fails at once, before any job runs. Without ``validate`` the declared schema
    is given to the reader, and a missing column reads as null.
    """
    path = export_path(folder, name)
    if validate:
        return check_schema(spark.read.parquet(path), name)
    return spark.read.schema(EXPORTS[name]).parquet(path)


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str], validate: bool = True
) -> dict[str, DataFrame]:
    """Several export tables at once; with ``validate`` every schema is checked before any is used."""
    return {name: read_export(spark, folder, name, validate) for name in names}
