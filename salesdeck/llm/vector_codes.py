"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over integers, so results do not depend on how rows
are split. The parts live in partitions by (position, entry, salt). In each round the owners sum
up their resident members, and only parts that change to another entry travel. The salt spreads
an entry that very many parts choose over all partitions. Every other round is a checkpoint: each
round reads the one before twice, so without these the plan would double from round to round.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import stored
from salesdeck.llm.hot_groups import join_groups
from salesdeck.session import checkpoint_root

# Larger components are cut to this, so that squared distances fit into a long.
LARGEST = 2.0**26


def _whole_numbers(vector: Column, scale: int) -> Column:
    def number(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")

    return F.transform(vector, number)


def usable_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(row, vec_id, label, x): vectors without null or non-finite components, as whole numbers."""
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    rows = named.where(F.col("v").isNotNull() & sound)
    return rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", _whole_numbers(F.col("v"), scale).alias("x"))


def _nearest(codebooks: list[np.ndarray]) -> Column:
    """(error, entry): the least squared distance of ``part`` to an entry, and the first entry that has it.

    |x - c|^2 = |x|^2 + |c|^2 - 2xc, so an entry costs one product for each component.
    """
    width = max(book.shape[1] for book in codebooks)
    fields = ["square", *[f"c{i}" for i in range(width)]]
    rows = [[dict(zip(fields, [int((c * c).sum()), *(-2 * c).tolist()])) for c in book] for book in codebooks]
    kind = "array<array<struct<" + ", ".join(f"{f}: long" for f in fields) + ">>>"
    books = F.from_json(F.lit(json.dumps(rows)), kind)

    def relative(c: Column) -> Column:
        distance = c["square"]
        for i in range(width):
            product = F.get("part", F.lit(i)) * c[f"c{i}"]
            distance = distance + (product if all(i < book.shape[1] for book in codebooks) else F.coalesce(product, F.lit(0)))
        return distance

    return F.array_min(F.transform(F.get(books, F.col("position")), lambda c, i: F.struct(relative(c).alias("error"), i.alias("entry"))))


def _square(part: Column) -> Column:
    return F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)


def _updated(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the floored mean of its members; one without members stays.

    Each partition sums up its own members, and only these sums are shuffled.
    """
    width = max(book.shape[1] for book in codebooks)
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(width)]
    entries = members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums)
    new = [book.copy() for book in codebooks]
    for row in entries.collect():  # one row for each entry in use
        book = new[row["position"]]
        book[row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(book.shape[1])]
    return new


def learn_and_encode(parts: DataFrame, codebooks: list[np.ndarray], rounds: int) -> tuple[DataFrame, list[np.ndarray]]:
    """``parts`` (row, position, part, ...) with their final ``entry`` and ``error``, and the learned codebooks."""
    checkpoint_root(parts.sparkSession)  # names a folder on a single machine that has none
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home = ["position", "entry", "salt"]
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(tasks)).cast("int"))
    members = salted.withColumn("entry", _nearest(codebooks)["entry"]).repartition(tasks, *home)
    earlier = None
    for turn in range(rounds):
        if turn:
            judged = members.withColumn("next", _nearest(codebooks)["entry"])
            stay = judged.where("next = entry").drop("next")
            moved = judged.where("next != entry").withColumn("entry", F.col("next")).drop("next")
            members = stay.unionByName(moved.repartition(tasks, *home))
        members = members.checkpoint() if turn % 2 else members.persist(StorageLevel.MEMORY_AND_DISK)
        codebooks = _updated(members, codebooks)
        if earlier is not None:
            earlier.unpersist()
        earlier = members
    nearest = members.withColumn("found", _nearest(codebooks))
    error = F.col("found.error") + _square(F.col("part"))
    return nearest.withColumns({"entry": F.col("found.entry"), "error": error}).drop("found", "salt"), codebooks


def compress_vectors(
    vectors: DataFrame, n_parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    A component x counts as floor(scale * x). Vectors that are null or hold a null or non-finite
    component are left out, as are those of another length than the first by id. The codebook of a
    part position starts with that part of the ``entries`` smallest ids (null ids last); with fewer
    vectors it has fewer entries. ``code`` has two hex digits for each part, ``error`` is the sum of
    squared distances, ``label_error`` that of all vectors with the same label (nulls together).
    Repeated rows are encoded each. Without a usable vector the result is empty.
    """
    rows = stored(usable_vectors(vectors, scale, id_col, vector_col, label_col), "vectors")
    first = rows.where(F.size("x") > 0).orderBy(F.asc_nulls_last("vec_id"), "x").select("x").limit(entries).collect()
    length = len(first[0]["x"]) if first else 0
    start = [r["x"] for r in first if len(r["x"]) == length]
    edges = [length * i // n_parts for i in range(n_parts + 1)]
    codebooks = [np.array([x[a:b] for x in start], np.int64).reshape(len(start), b - a) for a, b in zip(edges, edges[1:], strict=False)]
    cut = F.array(*[F.struct(F.lit(i).alias("position"), F.slice("x", a + 1, b - a).alias("part")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
    parts = rows.where((F.size("x") == length) & (F.size("x") > 0)).select("row", "vec_id", "label", F.inline(cut))

    coded, codebooks = learn_and_encode(parts, codebooks, rounds) if start else (parts.withColumns({"entry": F.lit(0), "error": F.lit(0).cast("long")}), codebooks)
    digits = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda p: F.lpad(F.lower(F.hex(p["entry"])), 2, "0")), "")
    codes = stored(coded.groupBy("row", "vec_id", F.struct("label").alias("group")).agg(digits.alias("code"), F.sum("error").alias("error")), "vector-codes")
    same = codes.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    text = ",".join(str(x) for book in codebooks for x in book.ravel())
    return join_groups(codes, same, "group", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256")
    )
