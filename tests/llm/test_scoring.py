"""The language model: gradients, one score for each token, base line and held-out texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from math import isclose, log10
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salesdeck.llm import attention, lm_scoring
from salesdeck.llm.lm_scoring import score_documents
from tests.conftest import data_root
from tests.llm.samples import documents, odd_texts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def small_model():
    rng = np.random.default_rng(2)
    weights = attention.first_weights() + rng.normal(0, 0.1, len(attention.first_weights())).astype(np.float32)
    of_id = rng.permutation(np.arange(40_000) % attention.CLASSES)
    counts = attention.counts_of(of_id, rng.integers(0, 5, (attention.CLASSES + 1, attention.CLASSES)).astype(float))
    texts = [rng.integers(0, len(of_id), n) for n in (1, 63, 64, 65, 200, 112, 113)]
    return weights, counts, texts


def test_gradient_matches_differences():
    weights, counts, texts = small_model()
    batch = attention.windows(texts)
    wide = weights.astype(np.float64)
    _, g = attention.gradient(wide, counts, batch)
    for i in np.random.default_rng(3).choice(len(wide), 60, replace=False):
        step = np.zeros_like(wide)
        step[i] = 1e-4
        change = attention.gradient(wide + step, counts, batch)[0] - attention.gradient(wide - step, counts, batch)[0]
        assert isclose(change / 2e-4, g[i], rel_tol=1e-2, abs_tol=1e-6)


def test_every_token_is_scored_once_and_sees_no_later_one():
    weights, counts, texts = small_model()
    batch = attention.windows(texts)
    assert sorted(batch.at[batch.fresh].tolist()) == list(range(sum(map(len, texts))))
    assert (batch.targets[batch.fresh][np.argsort(batch.at[batch.fresh])] == np.concatenate(texts)).all()
    whole = attention.log10_of_classes(weights, counts, batch)
    head = attention.log10_of_classes(weights, counts, attention.windows([texts[4][:150]]))
    start = sum(map(len, texts[:4]))
    assert np.allclose(whole[start : start + 150], head, atol=1e-4)


def test_probabilities_of_all_classes_add_up_to_one():
    """The next class after one text's start, over one id of each class."""
    weights, counts, texts = small_model()
    one_of_each = np.unique(counts.of_id[:40_000], return_index=True)[1]
    after = [np.append(texts[1][:20], i) for i in one_of_each]
    last = attention.log10_of_classes(weights, counts, attention.windows(after)).reshape(-1, 21)[:, -1]
    assert isclose((10**last).sum(), 1, rel_tol=1e-4)


def test_classes_share_out_all_probability():
    of_id, share = attention.classes_of(np.random.default_rng(1).zipf(1.3, 5000).clip(0, 10**6).astype(float))
    assert np.allclose(np.bincount(of_id, 10**share, attention.CLASSES), 1)


def test_rounds_together_learn_from_every_token_once(spark, monkeypatch):
    learned = []

    class Recorder:
        def __init__(self, weights, counts):
            self.weights, self.seen = weights, 0

        def learn(self, batch):
            learned.append(int(batch.fresh.sum()))

    monkeypatch.setattr(attention, "Trainer", Recorder)
    texts = [np.zeros(n, "<u2").tobytes() for n in [700] * 500 + [1, 64, 65]]
    for turn in range(lm_scoring.ROUNDS):
        rows = MagicMock()
        lm_scoring._trained(rows, np.zeros(1), None, turn)
        task = rows.select.return_value.mapInArrow.call_args.args[0]
        list(task(iter([pa.record_batch([pa.array(texts, pa.binary())], ["ids"])])))
    assert sum(learned) == sum(len(t) // 2 for t in texts)


def test_base_line_of_odd_texts(spark):
    texts = odd_texts()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + [""] for t in texts]
    out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for t, o in zip(tokens, out, strict=True) if not o for w in t)
    total = sum(counts.values())
    rows = score_documents(documents(spark, texts), WORDS).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_documents(documents(spark, texts).where(F.lit(False)), WORDS).count() == 0


def test_model_beats_the_base_line_on_held_out_texts(spark):
    docs = spark.read.parquet(str(data_root() / "sf0.1" / "documents.parquet"))
    sums = score_documents(docs, WORDS).where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert sums["model"] > sums["base"]
