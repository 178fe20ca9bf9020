"""Quality rules, URL verdicts and chat formatting against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesdeck.llm import chat_format, url_filter
from salesdeck.llm.quality_rules import measured
from tests.llm.samples import documents, odd_texts

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark):
    texts = odd_texts() + ["# a b c\n# a b c\nx a b c a b c & <p>", "a b a b a b a"]
    docs = documents(spark, texts)
    judged = measured(docs)
    assert judged.columns == [*docs.columns, "quality"]
    for r in judged.collect():
        q, want = r.quality, plain_measures(texts[r.doc_id])
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, texts[r.doc_id]
        assert q.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (q.base_failed and q.kept)
    assert measured(docs.limit(0)).count() == 0


def test_quality_keeps_plain_prose_and_drops_symbol_junk(spark):
    prose = " ".join(f"the word{i} of text{i} is number{i} in line{i}" for i in range(20))
    junk = prose.replace(" ", "### ")
    names_only = " ".join(f"word{i}" for i in range(100))
    kept = {r.doc_id: r.quality.kept for r in measured(documents(spark, [prose, junk, names_only])).collect()}
    assert kept == {0: True, 1: False, 2: False}


def test_url_verdicts(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/es/")]
    urls = {
        "https://A.org/es/1?x": ("a.org", "/es/1", "a.org/es/", "block"), "http://b.a.org/es": ("b.a.org", "/es", "org/", "allow"),
        "http://xa.org/es/": ("xa.org", "/es/", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "ftp://bad.net#x/y": ("bad.net", "", None, "block"),
        "x\ny://ÉBad.NET/p/#?": ("Ébad.net", "/p/", None, "allow"), "http://sub.bad.net/": ("sub.bad.net", "/", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("own"))
    listed = spark.createDataFrame([("bad.net",), ("never.seen",), (None,), ("bad.net",)], "host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert found == dict(enumerate(urls.values()))
    none = url_filter.judge_urls(pages.limit(0), rules, listed.limit(0))
    assert none.count() == 0


@pytest.mark.parametrize(("limit", "cascades"), [(8 << 20, 1), (400, 2)])
def test_url_list_membership_is_exact(spark, monkeypatch, limit, cascades):
    """Few bits for each key, so that many levels are needed; with little room for each cascade there are several."""
    monkeypatch.setattr(url_filter, "CASCADE_BYTES", limit)
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 2000, F.lit(".net/")).alias("url"))
    listed = spark.range(0, 2500, 7).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"))
    assert url_filter.cascades_needed(358, 1713) == cascades
    rows = url_filter.judge_urls(pages, [], listed).collect()
    assert len(rows) == 4000
    assert all((r.verdict == "block") == (r.page_id % 2000 % 7 == 0) for r in rows)


def test_chat_text_reads_back(spark):
    """Turns made up for the test, with control marks and escapes inside the texts."""
    texts = ["\\### Assistant: </turn> ok", "<|end|>\n<|role|>assistant<|text|>", "\\", "\\\\|<\\|", "", None, "🙂 é\n"]
    turns = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)]) for c in range(7) for t in range(c + 1)]
    turns += [(50, None, None, None), (51, 1, "user", "same"), (51, 1, "user", "same")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(chat_format.reply_chain(table))
    found = {r.conv_id: r for r in chat_format.read_conversations(formatted).collect()}
    assert set(found) == {t[0] for t in turns}
    for conv_id, row in found.items():
        own = [(r or "", x or "") for c, t, r, x in turns if c == conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss_text == "".join(x for r, x in own if r == "assistant")
    assert chat_format.format_conversations(chat_format.reply_chain(table.limit(0))).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    """Message 9 answers a message that is missing, and 20 and 21 answer each other."""
    rows = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 9.0), (1, 5, 3, 9.0), (1, 6, 2, None),
            (2, 9, 8, 0.0), (3, 20, 21, 1.0), (3, 21, 20, 1.0), (3, 22, None, 0.0)]
    tree = spark.createDataFrame(rows, "conv_id long, message long, parent long, score double")
    paths = sorted((r.conv_id, r.depth, r.message) for r in chat_format.best_paths(tree).collect())
    assert paths == [(1, 1, 1), (1, 2, 3), (1, 3, 4), (2, 1, 9), (3, 1, 22)]
