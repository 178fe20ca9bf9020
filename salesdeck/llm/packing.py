"""Packing of tokenised documents into sequences of a fixed length, best fit, in a tree.

Every partition packs its own pieces best-fit, longest first. Sequences that come out nearly
full are final; the others go on as single items to fewer partitions and are packed again.
By best fit at most one sequence of a partition is under half full, so what goes on shrinks
fast, and no task ever sees more than a fixed number of items.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.subwords import ID_BYTES, small_batches, word_encoder

ITEMS_PER_TASK = 25_000
NEARLY_FULL = 0.995


def cut_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, its end id included.

    Returns ``doc_id, piece, start, length, ids_crc32``. Only a document longer than
    ``capacity`` has more than one piece. A null or empty text is its end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = capacity * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                ids += end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, n, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each item its bin, its offset there and the bin's final fill."""
    place, offset, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_no = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_no = capacity, len(fills)
            fills.append(0)
        place[i], offset[i] = bin_no, fills[bin_no]
        fills[bin_no] += size
        if room > size:
            by_room[room - size].append(bin_no)
            rooms |= 1 << (room - size)
    return place, offset, np.array(fills, np.int64)[place]


def _pack_partitions(items: DataFrame, tasks: int, capacity: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("item", pa.int64()), ("size", pa.int64())]))
        if table.num_rows:
            item = table.column("item").to_numpy()
            place, offset, fill = best_fit(table.column("size").to_numpy(), capacity)
            first = np.zeros(place.max() + 1, np.int64)
            first[place[offset == 0]] = item[offset == 0]
            yield pa.record_batch([item, first[place], offset, fill], ["item", "bin", "offset", "fill"])

    return items.select("item", "size").repartition(tasks).mapInArrow(run, "item long, bin long, offset long, fill long")


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """(item, sequence_id, offset) for ``items`` (item: unique long, size: long, 1 to ``capacity``)."""
    levels, left = [], items.count()
    while True:
        tasks = ceil(left / ITEMS_PER_TASK) or 1
        level = stored(_pack_partitions(items, tasks, capacity), "packing")
        levels.append(level)
        items = level.where((F.col("offset") == 0) & (F.col("fill") < NEARLY_FULL * capacity)).select(
            F.col("bin").alias("item"), F.col("fill").alias("size")
        )
        before, left = left, items.count()
        # One task has seen all that was left, or hardly anything can still be joined.
        if tasks == 1 or left == 0 or (len(levels) > 1 and left > 0.98 * before):
            break
    placed = levels[0].select("item", F.col("bin").alias("sequence_id"), "offset")
    for level in levels[1:]:
        moved = level.select(F.col("item").alias("sequence_id"), "bin", F.col("offset").alias("shift"))
        placed = placed.join(moved, "sequence_id", "left").select(
            "item", F.coalesce("bin", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
        )
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Offsets in a sequence run without a gap from 0. Repeated rows and null ids are packed
    like any other row; an empty table gives an empty result.
    """
    pieces = stored(
        cut_documents(docs, tokenizer_file, capacity, end_id, id_col, text_col).withColumn("item", F.monotonically_increasing_id()),
        "pieces",
    )
    placed = pack(pieces.select("item", F.col("length").alias("size")), capacity)
    return pieces.join(placed, "item").drop("item")
