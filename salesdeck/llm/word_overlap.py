"""Near duplicates by the overlap of their word runs: circulant MinHash, banding, exact check.

Two permutations give a whole signature. The first places every run of words on a circle, the
second is a table of values around it; for each further coordinate the table is moved on by one
place. So a signature is the minimum, coordinate by coordinate, over slices of one table.

Documents with the same set of runs are one node. Nodes that agree in a band of coordinates share
a bucket. The heaviest node of a bucket, the one with the most company, is compared with all
others there and then leaves it; that joins a large group of near-copies at a cost that grows with
its size. Buckets whose nodes are not in one component by then go on with more nodes at a time
until nothing is left to compare. Many documents that merely quote the same passage can share a
bucket, so four bits of each coordinate first tell which pairs are too far apart to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.components import components
from salesdeck.llm.hot_groups import join_groups
from salesdeck.llm.subwords import small_batches

# Texts with a similarity of 0.8 miss each other in all bands three times in a million.
BANDS, BAND_ROWS = 32, 5
CIRCLE = 1 << 20
# How many nodes of a bucket are compared with the others grows by this factor in each round.
MORE_EACH_ROUND = 1000

# The four lowest bits of every coordinate, sixteen to a long.
SKETCH_BITS, SKETCH_LONGS = 4, BANDS * BAND_ROWS // 16
# Linked pairs are lost to the sketch if it is this many standard deviations off: once in a million.
SKETCH_SPREAD = 5

SETS = "row long, doc_id long, n_shingles long, same binary, shingles array<long>, sketch array<long>, bands array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _circle() -> np.ndarray:
    """For every place on the circle, the table's values from there on, one for each coordinate."""
    table = np.random.default_rng(20).permutation(CIRCLE).astype(np.uint32)
    length = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([table, table[: length - 1]]), length)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``shingle`` words; a shorter text is one run."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxh3_64_intdigest(w) for w in words], np.uint64)
    n = min(shingle, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - n + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set for each coordinate."""
    places = (_mixed(shingles) >> np.uint64(44)).astype(np.int64)
    circle, least = _circle(), np.full(BANDS * BAND_ROWS, CIRCLE, np.uint32)
    for at in range(0, len(places), 1024):
        np.minimum(least, circle[places[at : at + 1024]].min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def sketch(least: np.ndarray) -> np.ndarray:
    """The lowest bits of a signature."""
    low = (least & 15).astype(np.uint8)
    return (low[0::2] | low[1::2] << 4).view("<u8")


def _sketches_allow(a: str, b: str, percent: int) -> Column:
    """Whether the share of equal coordinates does not rule out this similarity."""
    n, same = BANDS * BAND_ROWS, percent / 100 + (1 - percent / 100) / 2**SKETCH_BITS
    differ = F.lit(0)
    for i in range(SKETCH_LONGS):
        x = F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))
        x = x.bitwiseOR(F.shiftright(x, 2))
        x = x.bitwiseOR(F.shiftright(x, 1))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= int((1 - same) * n + SKETCH_SPREAD * (n * same * (1 - same)) ** 0.5)


def shingle_sets(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """For each document its set of runs, a digest ``same`` of that set, and the bands of its signature."""

    def lists(parts: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in small_batches(batches):
            sets = [shingle_set(x.as_py(), shingle) for x in batch.column("text")]
            least = [signature(x) for x in sets]
            yield pa.record_batch(
                [batch.column("row"), batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()), lists(sets), lists([sketch(x) for x in least]), lists([band_keys(x) for x in least])],
                ["row", "doc_id", "n_shingles", "same", "shingles", "sketch", "bands"],
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text")
    )
    return rows.mapInArrow(run, SETS)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""
    one = sets.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    near = both * 100 >= (F.size("x") + F.size("y") - both) * percent
    return pairs.distinct().join(one, "a").join(two, "b").where(near).select("a", "b")


def linked_nodes(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) over all links between nodes that share a bucket.

    ``buckets`` has a row (band, row, n_shingles, sketch) for each bucket of each node.
    """
    waiting = stored(buckets.withColumn("root", F.col("row")), "buckets")
    company = waiting.groupBy("band").agg(F.count("*").alias("company"))
    weights = waiting.join(company, "band").groupBy("row").agg(F.sum("company").alias("weight"))
    waiting = stored(waiting.join(weights, "row"), "buckets")
    # Written by itself the list of nodes is small, and Spark sends it to the sets rather than the sets to it.
    compared = stored(weights.select("row"), "nodes-with-company")
    sets = stored(sets.select("row", "shingles").join(compared, "row", "left_semi"), "sets-to-compare")
    heaviest = Window.partitionBy("band").orderBy(F.desc("weight"), "row")
    links, found, probes = None, None, 1
    while not waiting.isEmpty():
        asking = waiting
        if links is not None:
            # It is enough that the others ask the members of a bucket's largest component.
            members = waiting.groupBy("band", "root").agg(F.count("*").alias("n"))
            largest = members.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
            asking = waiting.join(largest, "band").where("root != largest")
        asking = asking.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= probes)
        asking = stored(asking.select("band", "row", "root", "n_shingles", "sketch"), "bucket-probes")
        a, b = asking.alias("a"), waiting.alias("b")
        less, more = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
        meet = (F.col("a.band") == F.col("b.band")) & (F.col("a.root") != F.col("b.root")) & (less * 100 >= more * percent)
        pairs = a.join(b, meet & _sketches_allow("a", "b", percent)).select(F.least("a.row", "b.row").alias("a"), F.greatest("a.row", "b.row").alias("b"))
        new = stored(_similar(pairs, sets, percent), "overlap-links")
        links = new if links is None else links.unionByName(new)
        found = stored(components(links), "overlap-components")

        rest = waiting.join(asking.select("band", "row"), ["band", "row"], "left_anti").drop("root")
        rest = rest.join(found, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("component", "row")).drop("node", "component")
        apart = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
        waiting = stored(rest.join(apart, "band", "left_semi"), "buckets")
        probes *= MORE_EACH_ROUND
    return found


def overlapping_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of distinct runs of ``shingle`` words share at least
    ``percent`` of their union. ``component_id`` is the smallest doc_id reachable over links, and
    the document with this id is kept. Words are lower-cased in A-Z only. A text with fewer words
    is one run; one without words (or null) is linked with nothing. Repeated rows stay repeated. A
    null id names a component only if it has no other. An empty table gives an empty result.
    """
    sets = stored(shingle_sets(docs, shingle, id_col, text_col), "shingle-sets")
    nodes = stored(
        sets.where("n_shingles > 0").groupBy("same").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "sets"
    )
    banded = sets.join(nodes.select("row"), "row", "left_semi").select("row", "n_shingles", "sketch", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    found = linked_nodes(banded.join(shared, "band"), sets, percent)
    if found is None:
        rooted = nodes.withColumn("root", F.col("row"))
    else:
        rooted = nodes.join(found, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("component", "row"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("same", "component_id", "n"), "overlap-groups")
    rows = sets.select("doc_id", "n_shingles", "same")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    linked = join_groups(rows.where("n_shingles > 0"), groups, "same", "n")
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone.select("doc_id", "n_shingles", "component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
