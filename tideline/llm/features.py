"""Hashed n-gram indicators of whole texts, and naive Bayes log-count ratios over them.

A text's features are the distinct buckets that its n-grams fall into.  Everything works on the
text's UTF-8 bytes as one array, so a text of a million characters costs a few array passes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.power(_BASE, np.arange(256, dtype=np.uint64))

#: Byte classes for word features: 1 letters, digits and all of UTF-8 beyond ASCII; 2 punctuation; 0 white space.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[:33] = 0
_CLASS[127] = 0
_CLASS[128:] = 1
for _lo, _hi in ((48, 58), (65, 91), (97, 123)):
    _CLASS[_lo:_hi] = 1


def text_bytes(text: str | None, lower: bool = True) -> np.ndarray:
    """The UTF-8 bytes of a text (null: empty), lower-cased unless told otherwise."""
    text = text or ""
    return np.frombuffer((text.lower() if lower else text).encode("utf-8", "replace"), np.uint8)


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit hashes over ``2 ** bits`` buckets."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class Indicators:
    """Removes repeats from bucket numbers without sorting; one instance serves many texts."""

    def __init__(self, bits: int):
        self.bits = bits
        self._last = np.zeros(1 << bits, np.int32)

    def distinct(self, buckets: np.ndarray) -> np.ndarray:
        order = np.arange(len(buckets), dtype=np.int32)
        self._last[buckets] = order
        return buckets[self._last[buckets] == order]


def character_ngrams(data: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Buckets of all byte n-grams of the given sizes, repeats included."""
    out, grams = [], data.astype(np.uint64)
    for n in range(1, max(sizes) + 1):
        if n > 1:
            if len(data) < n:
                break
            grams = grams[:-1] * _BASE + data[n - 1:]
        if n in sizes and len(grams):
            out.append(bucket(grams + np.uint64(n), bits))
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def token_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per token: a run of word bytes or a run of punctuation."""
    kind = _CLASS[data]
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    edge = edge[edge < len(data)]
    starts = edge[kind[edge] > 0]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # White space adds nothing, so the sum from one start to the next covers the token alone.
    body = data[starts[0]:]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    terms = (body.astype(np.uint64) + np.uint64(1)) * _POWERS[np.minimum(place, 255)]
    return np.add.reduceat(np.where(kind[starts[0]:] > 0, terms, np.uint64(0)), starts - starts[0])


def word_ngrams(data: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Buckets of all token n-grams from one token up to ``longest``, repeats included.

    N-grams are taken twice: with the tokens themselves, and with marks that only say whether a token
    repeats the one before it, so that stuttering text looks alike in every language.
    """
    tokens = token_hashes(data)
    repeats = (tokens[1:] == tokens[:-1]).astype(np.uint64) + np.uint64(1)
    out = []
    for stream, salt in ((tokens, 0), (repeats, 17)):
        grams = stream
        for n in range(1, longest + 1):
            if len(stream) < n:
                break
            if n > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint64(31))) * _MIX + stream[n - 1:]
            out.append(bucket(grams + np.uint64(salt), bits))
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of how much likelier the positive class is to hold it than the other class."""
    counts = []
    for wanted in (True, False):
        chosen = [r for r, y in zip(rows, positive) if bool(y) is wanted]
        held = np.bincount(np.concatenate(chosen), minlength=size) if chosen else np.zeros(size)
        counts.append((held + smoothing) / (len(chosen) + 2 * smoothing))
    return np.log(counts[0] / counts[1]).astype(np.float32)
