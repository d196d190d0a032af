"""Words of many texts at once, as hashes: a few array passes instead of a step per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed in one go.  A longer text is cut at a gap between words, a longer word wherever the limit falls.
_REACH = 1 << 20
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(_REACH, _BASE, np.uint64)))
_INVERSES = np.cumprod(np.append(np.uint64(1), np.full(_REACH, pow(_BASE, -1, 1 << 64), np.uint64)))

#: 0 for bytes between words; letters, digits and everything beyond ASCII count, A-Z as a-z.
_LETTER = np.zeros(256, np.uint8)
for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _LETTER[_byte] = _byte
_LETTER[65:91] = np.arange(97, 123)


def sliding_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` values (half a million at most)."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    if len(values) > _REACH:
        step = _REACH - size + 1
        return np.concatenate([sliding_hashes(values[i:i + _REACH], size)
                               for i in range(0, len(values) - size + 1, step)])
    sums = np.append(np.uint64(0), np.cumsum(values * _POWERS[:len(values)]))
    return (sums[size:] - sums[:-size]) * _INVERSES[:len(values) - size + 1]


@dataclass(frozen=True)
class Words:
    """Words of joined texts: their hashes, where they start and end in the bytes, and which text they are of."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, by its first word; zero where a run would leave its text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(size):
            total = (total ^ (total >> np.uint64(32))) * _MIX + self.hashes[i:i + count]
        total = (total ^ (total >> np.uint64(29))) * _MIX | np.uint64(1)
        return np.where(self.text[:count] == self.text[size - 1:], total, np.uint64(0))


def hashed_words(texts: list[bytes]) -> tuple[bytes, Words]:
    """Join texts and hash their words; equal words have equal hashes, whatever the case of A to Z."""
    data = b"\n".join(texts)
    places = np.cumsum([0] + [len(t) + 1 for t in texts])
    found, first = [], 0
    while first < len(data):
        last = first + _REACH
        if last < len(data):
            gap = np.flatnonzero(_LETTER[np.frombuffer(data, np.uint8, _REACH, first)] == 0)
            last = first + int(gap[-1]) + 1 if len(gap) else last
        letters = _LETTER[np.frombuffer(data, np.uint8, min(last, len(data)) - first, first)]
        edges = np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum(letters * _POWERS[:len(letters)]))
        hashes = (sums[ends] - sums[starts]) * _INVERSES[starts]
        found.append((hashes ^ (hashes >> np.uint64(32)), starts + first, ends + first))
        first = last
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return data, Words(hashes, starts, ends, np.searchsorted(places, starts, "right") - 1)
