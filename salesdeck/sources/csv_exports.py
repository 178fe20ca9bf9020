"""Read the shop exports as headered CSV files, binding columns by header name.

Spark's CSV reader binds a supplied schema by position; exports whose columns come
in another order would be silently misread. Here every column is read as text,
looked up by its header name, missing-value tokens become null, and only then is
each column cast to its declared type. A missing column fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.schemas import EXPORTS
from salesdeck.sources.tables import ExportSchemaError

# Text that spreadsheet and pandas-based exporters write for a missing value.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "null", "NULL", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def missing_to_null(c: Column) -> Column:
    """Null when the text is one of the missing-value tokens, else the text unchanged."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One export from a headered CSV file or folder, typed as declared for ``name``."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    declared = EXPORTS[name]
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise ExportSchemaError(f"{name}: missing column(s) {', '.join(missing)}")
    return raw.select([missing_to_null(F.col(f.name)).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_csv_exports(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Several exports named ``<folder>/<name>.csv``; all columns are checked before use."""
    return {name: read_csv_export(spark, f"{folder.rstrip('/')}/{name}.csv", name) for name in names}
