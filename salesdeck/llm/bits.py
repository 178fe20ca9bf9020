"""Bit sets over hashed keys as one-row tables of longs, built and read by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64


def bit_set(places: DataFrame, n_words: int) -> DataFrame:
    """One row ``bits`` (array of ``n_words`` longs) with every bit of ``places`` (place: long) set.

    Bits are merged map-side, so no task receives more than ``n_words`` rows per input task.
    """
    one = F.expr("shiftleft(1L, cast(place % 64 as int))")
    blank = places.sparkSession.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("part"))
    words = places.select(F.floor(F.col("place") / WORD).alias("word"), one.alias("part")).unionByName(blank)
    merged = words.groupBy("word").agg(F.bit_or("part").alias("part"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "part")))
    return merged.agg(in_order.alias("x")).select(F.col("x.part").alias("bits"))


def has_bit(bits: Column, place: Column) -> Column:
    word = F.get(bits, F.floor(place / WORD).cast("int"))
    return F.getbit(word, (place % WORD).cast("int")) == 1
