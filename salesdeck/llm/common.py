"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.session import new_work_dir
from salesdeck.sources.layers import write_scratch

# Words are separated by runs of these ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, with a null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only its own tasks.
    """
    return write_scratch(df, new_work_dir(df.sparkSession, name))
