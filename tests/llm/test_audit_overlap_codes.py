"""Filter audit, word overlap and vector codes against brute force over small odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdeck.llm import word_overlap
from salesdeck.llm.filter_audit import audit_filters, failing_documents
from salesdeck.llm.hot_groups import join_groups
from salesdeck.llm.vector_codes import compress_vectors, learn_and_encode
from salesdeck.llm.word_overlap import overlapping_documents
from tests.llm.samples import documents, odd_texts, sentence

WORD = r"[^\x20\x09-\x0D]+"


def fails(rows):
    """For each row the letters of the filters it fails, straight from their definitions."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        bad = set()
        if len(words) < 50:
            bad.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            bad.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            bad.add("C")
        if re.search(r"[#$%&*|]", text):
            bad.add("D")
        if text in first and (doc_id is None or doc_id > first[text]):
            bad.add("E")
        out.append(bad)
    return out


def test_audit_follows_every_order(spark):
    rng = random.Random(3)
    texts = odd_texts() + [sentence(rng, 60).upper() + "#" * (i % 2) for i in range(4)] + ["same text"] * 5
    rows = [(i, t, ["a", None, "b"][i % 3]) for i, t in enumerate(texts)] + [(None, "same text", "b"), (None, "new", "b"), (3, "again", "c")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, row string").repartition(3)
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, len(texts), 2)] + [(4, 1, 1), (None, 1, 1), (6, None, None)]
    found = audit_filters(*failing_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}

    want, bad = set(), fails(rows)
    for part in ["a", "", "b", "c"]:
        here = [(r[0], b) for r, b in zip(rows, bad, strict=True) if (r[2] or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                failing = sum(name in b for _, b in here)
                steps.append((
                    part, order, step, len(left), len(gone), failing - len(gone), sum(b == {name} for _, b in here),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ))
        want |= {(*s, shapley[s[1][s[2] - 1]]) for s in steps}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert audit_filters(*failing_documents(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).count() == 0


def word_runs(text, n):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("shingle", [2, 5])
def test_overlap_matches_all_pairs(spark, monkeypatch, shingle):
    """A base text with many near-copies that are too far from each other, chains, and odd rows."""
    monkeypatch.setattr(word_overlap, "MORE_EACH_ROUND", 2)
    rng = random.Random(shingle)
    texts = odd_texts()
    for _ in range(3):
        base = sentence(rng, 120).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(1, 14 if shingle == 2 else 6)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.2 else base
    sets = [word_runs(t, shingle) for t in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    want = {(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert {tuple(r) for r in overlapping_documents(documents(spark, texts), shingle).collect()} == want


def test_overlap_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "A b  c"), (None, "d"), (9, None)], "doc_id long, text string")
    assert sorted(map(str, map(tuple, overlapping_documents(docs, 2).collect()))) == [
        "(7, 2, 7, True)", "(7, 2, 7, True)", "(9, 0, 9, True)", "(None, 1, None, True)", "(None, 2, 7, False)",
    ]
    assert overlapping_documents(docs.limit(0)).count() == 0


def plain_codes(rows, entries, rounds):
    """Lloyd's rounds over Python integers."""
    sound = sorted(((i, [math.floor(4096 * x) for x in v], lab) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[0])
    width = len(sound[0][1]) // 8
    parts = [[x[p * width : (p + 1) * width] for p in range(8)] for _, x, _ in sound]
    books = [[parts[i][p] for i in range(min(entries, len(parts)))] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[nearest(p, x[p])[1] for p in range(8)] for x in parts]
        for p in range(8):
            for e in range(len(books[p])):
                members = [x[p] for x, c in zip(parts, chosen, strict=True) if c[p] == e]
                if members:
                    books[p][e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    found = [[nearest(p, x[p]) for p in range(8)] for x in parts]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(sound, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    return {
        (i, "".join(f"{n:02x}" for _, n in f), e, by_label[label], digest) for (i, _, label), f, e in zip(sound, found, errors, strict=True)
    }


def test_vector_codes_match_plain_rounds(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(16)], [1, None, 2][i % 3]) for i in range(150)]
    rows += [(200, None, 1), (201, [math.nan] * 16, 1), (202, [None] + [0.5] * 15, 1), (203, [math.inf] * 16, 2), (204, rows[3][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    assert {tuple(r) for r in compress_vectors(vectors).collect()} == plain_codes(rows, 16, 6)
    few = [r for r in rows if r[0] in (1, 4, 7)]
    assert {tuple(r) for r in compress_vectors(vectors.where(F.col("vec_id").isin(1, 4, 7))).collect()} == plain_codes(few, 16, 6)
    assert compress_vectors(vectors.where("vec_id in (200, 201)")).count() == 0


def test_huge_components_and_other_lengths(spark):
    """Components too large for whole numbers are cut; a vector of another length than the first is left out."""
    vectors = spark.createDataFrame([(1, [1e300] * 8, 1), (2, [-1e300] * 8, 1), (3, [1.0] * 9, 1), (4, [], 1)], "vec_id long, embedding array<double>, label int")
    assert [(r.vec_id, r.error) for r in compress_vectors(vectors).orderBy("vec_id").collect()] == [(1, 0), (2, 0)]


def test_rounds_do_not_double_the_plan(spark):
    parts = spark.range(64).selectExpr("id as row", "0 as position", "array(cast(id as int)) as part")
    coded, _ = learn_and_encode(parts, [np.array([[0], [9]])], rounds=5)
    assert coded._jdf.queryExecution().executedPlan().toString().count("Exchange") < 10


def test_large_and_small_groups_meet_their_rows(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 2000, -1).otherwise(F.col("id")).alias("k"))
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    found = join_groups(rows, groups, "k", "n")
    assert found.count() == 5000 and found.where("n = 2000 and least = 0").count() == 2000
