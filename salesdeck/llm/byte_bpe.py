"""Byte-level BPE of whole texts as a tree reduction, and its inverse.

A long text is halved until the parts are short, the parts are encoded, and neighbours are
joined on the way up. Only ids around the seam can change: a place where white space follows
another character always ends a match of the split pattern, whatever stands around it, so the
window between the last such place before the seam and the first one after it is encoded
again, and all ids outside are final. The window grows until both places are found.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import whole_text
from salesdeck.llm.subwords import small_batches

LEAF_CHARS = 8192
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.token = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        if len(text) <= leaf_chars:
            return self.leaf.encode_ordinary(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half], leaf_chars), text[half:], self.encode(text[half:], leaf_chars))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        window = 32
        while (cut := _last_cut(left, window)) is None:
            window *= 2
        window = 32
        while (end := _first_cut(right, window)) is None:
            window *= 2
        again = self.leaf.encode_ordinary(left[cut:] + right[:end])
        return left_ids[: self._ids_before(left_ids, left[cut:])] + again + right_ids[self._ids_of(right_ids, right[:end]) :]

    def _ids_of(self, ids: list[int], head: str) -> int:
        """How many of the first ids make up ``head``."""
        size, n = len(head.encode()), 0
        while size:
            size -= len(self.token[ids[n]])
            n += 1
        return n

    def _ids_before(self, ids: list[int], tail: str) -> int:
        size, n = len(tail.encode()), len(ids)
        while size:
            n -= 1
            size -= len(self.token[ids[n]])
        return n

    def decode(self, ids: list[int], leaf_ids: int = LEAF_CHARS) -> bytes:
        if len(ids) <= leaf_ids:
            return b"".join(map(self.token.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half], leaf_ids) + self.decode(ids[half:], leaf_ids)


def _is_cut(text: str, at: int) -> bool:
    return text[at] in " \n\t\r" and not text[at - 1].isspace()


def _last_cut(text: str, window: int) -> int | None:
    """The last sure match boundary in the last ``window`` characters; the start if the window covers the text."""
    for at in range(len(text) - 1, max(0, len(text) - window), -1):
        if _is_cut(text, at):
            return at
    return 0 if window >= len(text) else None


def _first_cut(text: str, window: int) -> int | None:
    for at in range(1, min(len(text), window)):
        if _is_cut(text, at):
            return at
    return len(text) if window >= len(text) else None


@lru_cache(maxsize=1)
def byte_bpe(rank_file: str) -> ByteBpe:
    """One encoder per Python worker, kept from task to task."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every row; ``ids`` are little-endian unsigned 32-bit integers, none for a null or empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in small_batches(batches):
            ids = [np.array(bpe.encode(x), "<u4") for x in batch.column("text").to_pylist()]
            sizes, codes = np.array([len(x) for x in ids], np.int64), pa.array([x.tobytes() for x in ids], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), sizes, codes], ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the column ``decoded``: the UTF-8 bytes of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(rank_file)
        for batch in small_batches(batches):
            texts = [bpe.decode(np.frombuffer(x, "<u4").tolist()) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
