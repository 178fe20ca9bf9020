"""Near duplicates by SimHash fingerprints, with candidates filtered along a ring of segments.

The 64 bits are cut into one segment more than the allowed number of differing bits and laid
in a ring. If two fingerprints differ in at most k bits, some segment starts a chain in which
the first l segments together differ in at most l - 1 bits, for every length l. The first two
budgets (0 and 1 bit) are part of the join key, so only pairs that meet them are ever joined;
the longer chains and the full distance are checked on what is left.

Equal fingerprints are one node, so copies cost nothing beyond their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.components import components

BITS = 64


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of UTF-8 text over its word shingles; a bit is set if over half of the hashes have it."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in spans], "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(x.as_py(), shingle) for x in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), np.array(codes, np.uint64).view(np.int64)], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): distinct fingerprints of ``fps`` (fp) that differ in at most ``max_bits`` bits (1 or more)."""
    n = max_bits + 1
    edges = [BITS * i // n for i in range(n + 1)]
    segments = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(n)]
    chains, probes, within = [], [], F.lit(False)
    differ = F.col("x").bitwiseXOR(F.col("y"))
    for i in range(n):
        second = (i + 1) % n
        cover = _signed(segments[i] | segments[second])
        chains.append(F.struct(F.lit(i).alias("chain"), F.lit(cover).alias("cover")))
        flips = [0] + [1 << b for b in range(edges[second], edges[second + 1])]
        probes += [(i, cover, _signed(f)) for f in flips]
        budget, reach = F.lit(True), segments[i] | segments[second]
        for length in range(3, n + 1):
            reach |= segments[(i + length - 1) % n]
            budget = budget & (F.bit_count(differ.bitwiseAND(F.lit(_signed(reach)))) <= length - 1)
        within = within | ((F.col("chain") == i) & budget)

    indexed = fps.select(F.col("fp").alias("x"), F.inline(F.array(*chains))).select("x", "chain", _masked("x").alias("key"))
    table = F.array(*[F.struct(F.lit(i).alias("chain"), F.lit(c).alias("cover"), F.lit(f).alias("flip")) for i, c, f in probes])
    # A pair that differs by one bit in the second segment meets where that bit is set.
    probing = (
        fps.select(F.col("fp").alias("y"), F.inline(table)).where(F.col("y").bitwiseAND(F.col("flip")) == 0)
        .select("y", F.col("chain").alias("chain_y"), F.col("y").bitwiseOR(F.col("flip")).bitwiseAND(F.col("cover")).alias("key_y"), "flip")
    )
    candidate = (
        (F.col("chain") == F.col("chain_y")) & (F.col("key") == F.col("key_y"))
        & ((F.col("flip") != 0) | (F.col("x") < F.col("y"))) & within & (F.bit_count(differ) <= max_bits)
    )
    # Spark's size estimate does not count the rows that inline adds, so by itself it would broadcast a side of any size.
    return indexed.hint("merge").join(probing, candidate).select(F.col("x").alias("a"), F.col("y").alias("b"))


def _masked(name: str) -> Column:
    return F.col(name).bitwiseAND(F.col("cover"))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id reachable over
    links of at most ``max_bits`` differing bits. Words are lower-cased in A-Z only. Texts
    without a word (null ones too) share fingerprint zero; a text shorter than a shingle is
    one shingle. Repeated rows stay repeated; a null id never names a component that has
    another id. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = components(close_pairs(nodes.select("fp"), max_bits))
    rooted = nodes.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
