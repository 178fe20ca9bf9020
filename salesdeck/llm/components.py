"""Connected components of a graph given as links, with alternating star steps.

Each round first connects all larger neighbours of a node to its smallest neighbour, then
the smaller ones, until every component is a star around its smallest node. The number of
rounds grows with the logarithm of a component's diameter. A node with very many links is
reduced map-side by the minimum, and its join partition can be split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import stored


def _fingerprint(links: DataFrame):
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def _star_round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long) that has a link to another.

    ``component`` is the smallest node reachable. Links from a node to itself, repeated
    links and either direction are accepted; no links give an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    before, now = None, _fingerprint(links)
    while now != before and now[0]:
        links = stored(_star_round(links), "links")
        before, now = now, _fingerprint(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
