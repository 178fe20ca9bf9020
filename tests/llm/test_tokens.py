"""Tokenising operators against the tokenizer libraries, and packing against its own rules."""

from __future__ import annotations

import base64
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdeck.llm import packing, token_files
from salesdeck.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents
from salesdeck.llm.subwords import WordEncoder
from tests.conftest import data_root
from tests.llm.samples import documents, odd_texts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library_ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(WORDS).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_encoder_equals_the_library(spark):
    sample = spark.read.parquet(str(data_root() / "sf0.001" / "documents.parquet")).select("text").collect()
    texts = odd_texts() + [r.text for r in sample]
    for limit in (500_000, 50):
        found = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(WORDS, limit).encode([(t or "").encode() for t in texts])]
        assert found == library_ids(texts)


def test_words_from_pieces_equal_the_library():
    """Random words, made up for the test, of letters, contractions, digits, marks and control strings."""
    rng = random.Random(5)
    letters = "aZ'sStTdDmMlLrRvVeE09.,!-<|>ßÀÿ÷×éÉ\x1c\x7f\x85\xa0İıſµªº²½ǅΣς中٣\u0301~`"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(20_000)] + ["<|endoftext|>", "a<|endoftext|>b", "DON'T"]
    found = WordEncoder(WORDS, 5000).encode([w.encode() for w in words])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == library_ids(words)


@pytest.mark.parametrize("segment", [1 << 20, 700])
def test_token_files_give_back_every_id(spark, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", segment)
    texts = odd_texts()
    folder = tempfile.mkdtemp(prefix="token-files-") + "/new"
    token_files.write_token_files(documents(spark, texts), folder, WORDS)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    want = [[*ids, 1] for ids in library_ids(texts)]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == want
    starts = np.cumsum([0] + [len(x) for x in want])
    assert [r.start for r in rows] == starts[:-1].tolist()
    flat = sum(want, [])
    for at in (0, 1, len(flat) // 2, len(flat) - 1):
        assert token_files.read_token(spark, folder, at) == flat[at]
    with pytest.raises(IndexError):
        token_files.read_token(spark, folder, len(flat))


def test_codes_are_addressable_at_every_place():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65535, 65536, 2**32 - 1, 40000], 3000).astype(np.uint32)
    levels = token_files.to_levels(ids)
    assert (token_files.from_levels(levels) == ids).all()
    assert [token_files.id_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert token_files.to_levels(ids[:0]) == []


@pytest.mark.parametrize("per_task", [25_000, 15])
def test_packing_keeps_every_piece_without_gaps(spark, monkeypatch, per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", per_task)
    texts, capacity = odd_texts() * 6, 512
    rows = packing.pack_documents(documents(spark, texts), WORDS, capacity).collect()
    ids = [[*x, 1] for x in library_ids(texts)]
    pieces = {(i, n, n * capacity, len(x[at : at + capacity]), zlib.crc32(np.array(x[at : at + capacity], "<u4").tobytes()))
              for i, x in enumerate(ids) for n, at in enumerate(range(0, len(x), capacity))}
    assert {tuple(r)[:5] for r in rows} == pieces and len(rows) == len(pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(map(len, ids))
    assert len(sequences) <= total / capacity * 1.05 + 1
    assert packing.pack_documents(documents(spark, texts).limit(0), WORDS, capacity).count() == 0


def test_byte_bpe_equals_the_library_and_decodes_back(spark):
    import tiktoken

    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts, bpe = odd_texts(), ByteBpe(RANKS)
    for text in texts:
        for leaf in (1, 3, 40, 8192):
            if len(text or "") < 3000 or leaf >= 40:
                assert bpe.encode(text or "", leaf) == library.encode_ordinary(text or "")
    rows = decode_documents(encode_documents(documents(spark, texts), RANKS), RANKS).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens * 4 == len(r.ids) and bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert len(rows) == len(texts)
    assert encode_documents(documents(spark, texts).where(F.lit(False)), RANKS).count() == 0
