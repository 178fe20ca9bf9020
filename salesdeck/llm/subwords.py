"""Subword ids of whole texts with a word-level BPE vocabulary.

The vocabulary drops white space and never merges across it, so a text's ids are those of
its words in turn. Each worker encodes a distinct word once and remembers its ids.

Most words consist of ASCII characters and Latin letters with accents. The vocabulary lower-cases
them and cuts them into runs of letters, single digits and runs of other characters, each encoded
alone. Doing the same here lets words that differ in case or punctuation share the work; all
other words go through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse

import pyarrow as pa

ID_BYTES = 4
ACCENTED = "ß-öø-ÿ"
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^a-z0-9{ACCENTED}\n]+")
SPECIAL = "<|"  # starts the vocabulary's control tokens


class WordEncoder:
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers; remembers up to ``max_words`` words."""

    def __init__(self, tokenizer_file: str, max_words: int = 900_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The vocabulary writes each byte as one character.
        letters = filter(str.isalpha, map(chr, range(0xDF, 0x100)))
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.pieces: dict[str, bytes] = {}
        self.generation = max_words // 2
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # words in use move on from here, the others go

    def _learn(self, new: set[bytes]) -> None:
        if len(self.known) + len(new) > self.generation:
            self.known, self.older = {}, self.known
        again = set(filter(self.older.__contains__, new))
        self.known.update((w, self.older[w]) for w in again)
        plain, other = [], []
        for word in new - again:
            text = word.decode()
            (plain if PLAIN.fullmatch(text) and SPECIAL not in text else other).append(text)
        self.known.update(self._from_pieces(plain))
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w.encode(), array("I", e.ids).tobytes()) for w, e in zip(other, found, strict=True))

    def _from_pieces(self, words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        lower = "\n".join(words).lower()
        if len(self.pieces) > self.generation:
            self.pieces = {}
        model = self.tokenizer.model
        for piece in set(filterfalse(self.pieces.__contains__, PIECES.findall(lower))):
            spelled = piece if piece.isascii() else piece.translate(self.spelling)
            self.pieces[piece] = array("I", [t.id for t in model.tokenize(spelled)]).tobytes()
        for word, text in zip(words, lower.split("\n"), strict=bool(words)):
            yield word.encode(), b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        distinct = set().union(*split)
        # Subtracting the keys would walk through all of them.
        if new := set(filterfalse(self.known.__contains__, distinct)):
            if len(self.known) + len(new) > self.generation:
                new = distinct  # a new generation starts, which needs all words at hand
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer_file)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that results of long texts never pile up."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
