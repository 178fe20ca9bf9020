"""Joining rows to facts about their group when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large if it has over one in this many rows, so there are never more large groups than this.
SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows, ``size``.

    Large groups, fewer than ``SHARE``, are sent to the rows, so that no task receives all
    rows of one; the rest meets in a shuffle. ``groups`` is read more than once.
    """
    everything = groups.agg(F.coalesce(F.sum(size), F.lit(0)).alias("n")).first()["n"]
    is_large = F.col(size) * SHARE > everything
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    others = rows.join(F.broadcast(groups.where(is_large).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(small, key))
