"""Rows made up for the tests: odd texts, copies and near copies."""

from __future__ import annotations

import random

SYLLABLES = "ka to mi re son da lu pe vi gor".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    long_text = "\n".join(sentence(rng, 40) for _ in range(120))
    base = sentence(rng, 400)
    near = base.split(" ")
    near[200] = "changed"
    return [
        None, "", " ", "\n\n\t", "one", "One", "two words", "two  words", " two words", "a\x0bb\x0cc", "x" * 5000,
        "Ünïcode ÉÈ 東京 🙂 ‘quoted’ it's", "a\x1cb\xa0c d", "line\r\nline\r\nline", long_text, long_text, long_text.upper(),
        base, base, " ".join(near), base + " more", "spam spam spam spam " * 30, "<|endoftext|> <|startoftext|> </s>",
        "\\### <|end|> \\", "é é ȅ", "12345 67890 3.14", "   lead", "trail   ", "ΑΣ ΣΑΣ İstanbul ſ K",
    ]


def documents(spark, texts: list[str | None]):
    """Documents with an extra column whose name the operators use themselves."""
    rows = [(i, t, "xx", "src", len(t or ""), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, item string").repartition(3)
