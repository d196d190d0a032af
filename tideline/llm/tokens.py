"""Texts to token ids with the tokenizers library, one distinct word at a time.

The word-level vocabularies that this module serves drop white space and never let a token cross it, so the
ids of a text are the ids of its blank-separated words in a row.  Natural text repeats its words, and looking a
word up costs a hundredth of encoding it; each Python worker therefore keeps the words it has met.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Where a worker process keeps its vocabularies between tasks (Spark reuses workers).
_SHELF = "tideline_worker_vocabularies"


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_PUNCTUATION = string.punctuation.encode()
#: Blank-separated words of lower-case Latin letters alone.
_LETTER_WORDS = re.compile(r"(?<![^ ])[a-zß-öø-ÿ]++(?![^ ])")


def _byte_letters() -> dict[int, int]:
    """The printable character by which byte-level vocabularies name each byte; a blank stays a blank."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others) if b != 32}


def _ends_piece(word: bytes) -> bool:
    """Whether the word ends in a digit or a Latin letter, so that punctuation behind it stays apart."""
    last = word[-1:]
    return last.isalnum() or word[-2:-1] == b"\xc3" and last not in b"\x97\xb7"


class WordEncoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids, with a bounded memory of words.

    New words first lose the punctuation behind them, since most are known words before a comma.  What is left is
    mostly a word of Latin letters alone: such a word is one piece to the tokenizer and goes straight to its
    vocabulary; punctuation behind it is always a piece of its own.
    """

    def __init__(self, definition: str, most_words: int = 900_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._pieces = self._tokenizer.model.tokenize
        self._byte_letters = _byte_letters()
        self._most_words = most_words
        self._known: dict[bytes, bytes] = {}

    def _ids(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode those of the words that are all letters."""
        text = b" ".join(words).decode("utf-8", "replace").lower()
        distinct = list(set(_LETTER_WORDS.findall(text)))
        spelled = " ".join(distinct).encode().decode("latin-1").translate(self._byte_letters).split(" ")
        found = {t: array("I", [p.id for p in self._pieces(s)]).tobytes() for t, s in zip(distinct, spelled)}
        self._known.update((w, found[t]) for w, t in zip(words, text.split(" ")) if t in found)

    def _learn(self, words: list[bytes]) -> None:
        known = self._known
        bare = [w.rstrip(_PUNCTUATION) for w in words]
        self._learn_letters(list(set(bare).difference(known)))
        behind = [(w, b, w[len(b):]) for w, b in zip(words, bare) if len(b) < len(w) and b in known and _ends_piece(b)]
        marks = list({m for _, _, m in behind})
        ids = dict(zip(marks, self._ids(marks)))
        known.update((w, known[b] + ids[m]) for w, b, m in behind)
        rest = [w for w in words if w not in known]
        known.update(zip(rest, self._ids(rest)))

    def encode(self, texts: list[bytes], end: int | None = None) -> list[bytes]:
        """Ids of each text, followed by ``end`` if given, as little-endian unsigned 32-bit integers."""
        if len(self._known) > self._most_words:
            self._known.clear()
        known, last = self._known, b"" if end is None else np.array([end], "<u4").tobytes()
        split = [t.split() for t in texts]
        new = set(chain.from_iterable(split)).difference(known)
        if new:
            self._learn(list(new))
        return [b"".join(map(known.__getitem__, words)) + last for words in split]


def read_definition(path: str) -> str:
    """The tokenizer file's text, read where the job is started and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def worker_encoder(key: str, definition: str) -> WordEncoder:
    """This worker process's encoder for a tokenizer, made on first use and kept for later tasks."""
    shelf = sys.modules.setdefault(_SHELF, ModuleType(_SHELF)).__dict__
    if key not in shelf:
        shelf[key] = WordEncoder(definition)
    return shelf[key]


def text_parts(batch: pa.RecordBatch, most: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """A batch in parts of about ``most`` bytes of its binary column ``text``, with the texts of each part."""
    for a, b in portions(pc.binary_length(batch["text"]).to_numpy(), most):
        part = batch.slice(a, b - a)
        yield part, part["text"].to_pylist()


def portions(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut a row of items into runs whose sizes add up to about ``most`` (one item at least)."""
    if not len(sizes):
        return []
    turn = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    edges = [0, *turn.tolist(), len(sizes)]
    return list(zip(edges, edges[1:]))
