"""Exact and near duplicates against brute force over small odd rows."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesdeck.llm import exact_dedup
from salesdeck.llm.components import components
from salesdeck.llm.exact_dedup import exact_duplicates
from salesdeck.llm.near_dedup import close_pairs, near_duplicates
from tests.llm.samples import documents, odd_texts


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("per_partition", [0.25, 1e-4])
def test_exact_duplicates_match_grouping_by_text(spark, monkeypatch, per_partition):
    """The second setting cuts every repeated text into pieces."""
    monkeypatch.setattr(exact_dedup, "PIECE_OF_PARTITION", per_partition)
    texts = odd_texts() + ["copy  of a text"] * 40 + ["copy of a text"] * 40
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(normal(t), []).append(i)
    want = {
        (i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert {tuple(r) for r in exact_duplicates(documents(spark, texts)).collect()} == want


def test_exact_duplicates_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [
        ("7", "7", 3, False), ("7", "7", 3, True), ("None", "7", 3, False), ("None", "None", 1, True),
    ]
    assert exact_duplicates(docs.limit(0)).count() == 0


def plain_simhash(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    codes = [plain_simhash(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (codes[i] ^ codes[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    want = {(i, f"{codes[i]:016x}", group[i]) for i in range(len(texts))}
    assert {tuple(r) for r in near_duplicates(documents(spark, texts), 3, 2).collect()} == want
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_close_pairs_lose_none(spark, max_bits):
    """A dense cloud of fingerprints around two centres, and some far away."""
    import random

    rng = random.Random(max_bits)
    codes = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))}
    for _ in range(300):
        code = rng.choice([0x0123456789ABCDEF, 0xFFFF0000FFFF0000])
        for _ in range(rng.randint(0, 4)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    signed = lambda x: x - 2**64 if x >> 63 else x
    want = {frozenset(map(signed, p)) for p in combinations(codes, 2) if (p[0] ^ p[1]).bit_count() <= max_bits}
    fps = spark.createDataFrame([(signed(c),) for c in codes], "fp long")
    assert {frozenset((r.a, r.b)) for r in close_pairs(fps, max_bits).collect()} == want


def test_close_pairs_are_not_gathered_in_one_process(spark):
    """Each fingerprint is looked up in some 70 places, which would be held whole to be broadcast."""
    plan = close_pairs(spark.range(100).select(F.col("id").alias("fp")), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_a_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame(chain + chain[:5] + [(1, i) for i in range(2, 30)] + [(500, 500), (30, 2)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(1, 31), 1)}
    assert components(links.where(F.lit(False))).count() == 0
