"""Token ids of a corpus in files with random access to any token.

A segment holds about a million ids as directly addressable codes: the lowest byte of every
id, a bitmap of the ids that go on, then the next byte of those, and so on. A directory of
bit counts finds an id's place on the next level, so one id is read without decoding others.

Segments are rows of Parquet files in ascending document order, written by Spark's own
committer, so retried tasks leave no halves and any shared store will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import whole_text
from salesdeck.llm.subwords import ID_BYTES, small_batches, word_encoder

SEGMENT_TOKENS = 1 << 20
RANK_STEP = 512  # bits between two entries of a rank directory

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SCHEMA = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL)),
])
SEGMENTS = (
    "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        goes_on = rest > 255
        ones = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_STEP), dtype=np.int64)
        levels.append({
            "chunks": rest.astype(np.uint8).tobytes(),
            "more": np.packbits(goes_on, bitorder="little").tobytes(),
            "ranks": (np.cumsum(ones) - ones).astype("<u4").tobytes(),
        })
        rest = rest[goes_on] >> 8
    return levels


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        goes_on = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[goes_on] |= ids << 8
        ids = chunks
    return ids


def id_at(levels: list[dict[str, bytes]], at: int) -> int:
    """The id at one place of a segment, read without decoding the others."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][at] << (8 * depth)
        if not level["more"][at >> 3] >> (at & 7) & 1:
            break
        block = at // RANK_STEP
        bits = int.from_bytes(level["more"][block * RANK_STEP // 8 : (at >> 3) + 1], "little")
        before = bits & ((1 << (at % RANK_STEP)) - 1)
        at = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to the new ``folder`` in ascending id order.

    A null or empty text is its end id alone. Null document ids come first; rows that share
    an id follow each other in the order of their texts.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, parts, tokens, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            levels = to_levels(np.frombuffer(b"".join(parts), "<u4"))
            row = {
                "part": part, "before": before, "n_tokens": tokens,
                "doc_ids": doc_ids, "lengths": [len(x) // ID_BYTES for x in parts], "levels": levels,
            }
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in small_batches(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                tokens += len(parts[-1]) // ID_BYTES
                if tokens >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, parts, tokens, before = [], [], 0, before + tokens
        if parts:
            yield segment()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENTS).write.mode("errorifexists").option("compression", "zstd").parquet(folder)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments with ``first``, the number of ids in all earlier ones.

    Each segment knows the ids before it in its own part; the parts' totals, one row for
    each task that wrote, are added up and sent along.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return segments.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``ids`` are little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            ids = from_levels(row["levels"]).astype("<u4").tobytes()
            each = [ids[ID_BYTES * (e - n) : ID_BYTES * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), row["first"] + ends - lengths, lengths, pa.array(each, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    wanted = _segments(spark, folder).select("first", "doc_ids", "lengths", "levels")
    return wanted.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_token(spark: SparkSession, folder: str, position: int) -> int:
    """The id at ``position`` of the whole corpus."""
    here = (F.col("first") <= position) & (F.col("first") + F.col("n_tokens") > position)
    row = _segments(spark, folder).where(here).select("first", "levels").first()
    if row is None:
        raise IndexError(f"no token at position {position}")
    return id_at(row["levels"], position - row["first"])
