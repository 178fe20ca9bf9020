"""Repeated lines against a plain comparison of all pairs of small made-up lines."""

from __future__ import annotations

import random
import re
from itertools import combinations

from salesdeck.llm import line_dedup
from salesdeck.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import documents, odd_texts, sentence


def edits(a, b):
    """Edit distance with a column of the usual table in the bits of two numbers: where it rises and where it falls."""
    every, at = (1 << len(a)) - 1, {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    up, down, n = every, 0, len(a)
    for y in b:
        same = at.get(y, 0)
        level = (((same & up) + up) ^ up) | same
        right, left = down | (~(level | up) & every), up & level
        n += (right >> len(a) - 1) - (left >> len(a) - 1)
        right, left, same = (right << 1 | 1) & every, left << 1 & every, same | down
        up, down = left | (~(same | right) & every), right & same
    return n


def plain(texts):
    spots = {}
    for d, t in enumerate(texts):
        for i, line in enumerate((t or "").split("\n")):
            norm = re.sub(r"[\W_]+", " ", line.lower()).strip(" ")
            if norm:
                spots[d, i] = norm
    norms = sorted(set(spots.values()))
    group = {n: n for n in norms}
    root = lambda n: n if group[n] == n else root(group[n])
    for a, b in combinations([n for n in norms if n.count(" ") >= 4], 2):
        most = 0.2 * max(len(a), len(b))
        if abs(len(a) - len(b)) <= most and edits(a, b) <= most:
            group[root(a)] = root(b)
    kept, result = set(), []
    for d, t in enumerate(texts):
        lines = []
        for i, line in enumerate((t or "").split("\n")):
            own = root(spots[d, i]) if (d, i) in spots else None
            if own is None or own not in kept:
                lines.append(line)
            kept.add(own)
        result.append(None if t is None else "\n".join(lines))
    return result


def test_repeated_lines_go_but_for_the_first(spark):
    rng = random.Random(11)
    base = sentence(rng, 60).split(" ")
    variants = []
    for _ in range(25):
        words = list(base)
        words[rng.randrange(60)] = rng.choice(["x", "so", "too"])
        variants.append(" ".join(words))
    notice = "All rights are reserved by the owner."
    texts = ["one\none\none", f"{notice}\nfirst text here stands alone\n{notice.upper()}", None, "", *variants,
             f"{variants[3]}\n\n{notice} \nlast", sentence(rng, 30), *[t for t in odd_texts() if t and len(t) < 2000]]
    docs = documents(spark, texts)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_dropped"]
    rows = {r.doc_id: r for r in found.collect()}
    want = plain(texts)
    assert {i: r.text for i, r in rows.items()} == dict(enumerate(want))
    for i, r in rows.items():
        assert r.lines_dropped == (texts[i] or "").count("\n") - (want[i] or "").count("\n") or want[i] == ""
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_come_out_alike(spark):
    line = "this line has quite some words"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line + "\nnew"), (None, line)], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.text, r.lines_dropped) for r in drop_repeated_lines(docs).collect())
    assert len(rows) == 4 and sum(r[2] for r in rows) in (2, 3)


def test_nearly_all_near_copies_are_found_at_any_length(spark):
    """Every made-up line comes twice, the second time with one word in fifteen replaced, left out or doubled."""
    rng = random.Random(8)
    texts = []
    for n in [5, 6, 7, 8, 10, 12, 13, 14, 16, 20, 30, 45, 60, 100] * 4:
        words = [w + "na" for w in sentence(rng, n).split(" ")]
        changed = list(words)
        for i in rng.sample(range(n), -(-n // 15)):
            changed[i] = rng.choice(["so", "", f"{words[i]} {words[i][:2]}"])
        one, two = " ".join(words), " ".join(" ".join(changed).split())
        if edits(one, two) <= 0.2 * max(len(one), len(two)):
            texts += [one, two]
    assert len(texts) > 80
    rows = drop_repeated_lines(documents(spark, texts)).collect()
    found, copies = {r.doc_id for r in rows if r.lines_dropped}, set(range(1, len(texts), 2))
    assert found <= copies and len(found) >= 0.95 * len(copies)


def test_copies_are_found_among_many_other_lines_with_the_same_phrase(spark):
    """Made-up lines that share most of their words; in a copy each of the remaining words has a letter changed."""
    rng = random.Random(3)
    phrase, texts = sentence(rng, 60), []
    for _ in range(14):
        words = ["".join(rng.choices("abcdefghijklm", k=12)) for _ in range(12)]
        texts += [f"{phrase} {' '.join(words)}", f"{phrase} {' '.join(w[:6] + 'z' + w[7:] for w in words)}"]
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == dict(enumerate(plain(texts)))
    assert [i for i, t in rows.items() if not t] and all(bool(t) == (i % 2 == 0) for i, t in rows.items())


def test_short_lines_go_if_all_words_are_the_same(spark):
    texts = ["All rights reserved\nPage 1 of 10\n---", "all rights reserved.\nPage 1 of 11\n---\n\nEnd", "END!\nPage 1 of 10"]
    rows = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("Page 1 of 11\n---\n\nEnd", 1), 2: ("", 2)}


def test_very_long_lines_are_compared_too(spark):
    rng = random.Random(9)
    words = rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=16_500)
    texts = [" ".join(words), " ".join([*words[:9000], "changed", *words[9001:]])]
    assert [r.lines_dropped for r in drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 1]


def test_only_links_leave_the_comparison_of_lines_left_apart(spark, monkeypatch):
    """Made-up lines under two common keys, each a component of its own; every third is a near copy of the one before."""
    rng, texts = random.Random(5), []
    for i in range(30):
        texts.append(texts[-1][:-3] + "zzz" if i % 3 == 2 else sentence(rng, 12))
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    rows = [(k, i, len(t), (-1, 60)) for k in (1, 2) for i, t in enumerate(texts)]
    sharing = spark.createDataFrame(rows, "key long, h long, chars int, rep struct<h: long, chars: int>")
    found = spark.createDataFrame([], "node long, component long")
    norms = spark.createDataFrame(list(enumerate(texts)), "h long, norm string")
    links = [tuple(sorted(r)) for r in line_dedup._links_apart(sharing, found, norms, 0.8).collect()]
    near = [(a, b) for a, b in combinations(range(30), 2) if edits(texts[a], texts[b]) <= int(0.2 * max(len(texts[a]), len(texts[b])) + 1e-9)]
    assert sorted(links) == near and len(near) >= 10
