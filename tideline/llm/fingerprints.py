"""Fingerprints that tell how little editing turns one text into another (Order MinHash), in built-in functions alone.

Plain MinHash compares the sets of words two texts use.  Here each cell of a fingerprint hashes a few word runs in the
order in which the text has them, and repeated runs count separately, so moved passages and repeats show.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scripts written without blanks (Thai to Khmer, kana, Han, and Han beyond the first plane); each character is a word.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
#: A run's hash and its position share one integer, which is cheap to sort.  No text has more words than these bits count.
_POSITION = (1 << 30) - 1
_POWERS = [1 << i for i in reversed(range(31))]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _longest(powers: Column, limit: Column, holds: Callable[[Column], Column]) -> Column:
    """The greatest n from 1 to ``limit`` for which ``holds(n)``, found by halving; 0 if there is none."""
    return F.aggregate(powers, F.lit(0), lambda n, p: F.when((n + p <= limit) & holds(n + p), n + p).otherwise(n))


def _words(text: Column) -> Column:
    spaced = F.array_remove(F.split(text, r"\s+"), "")
    return F.when((F.octet_length(text) > F.length(text)) & text.rlike(f"[{_UNSPACED}]"),
                  F.regexp_extract_all(text, F.lit(rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]"), F.lit(0))).otherwise(spaced)


def order_minhash(text: Column, run: int = 2, picked: int = 2, cells: int = 64) -> Column:
    """A text's fingerprint: ``cells`` integers below 65536, for texts of any length.

    Runs of ``run`` words (fewer at the end) are numbered by occurrence and hashed to places on a ring.  Each cell has
    a point on the ring, takes the ``picked`` runs that follow it most closely, puts them back into the order of the
    text and hashes them.  Equal texts have equal fingerprints; a null text counts as empty, and all empty texts agree.
    """

    keep_hash, keep_position = F.lit(~_POSITION), F.lit(_POSITION)

    def placed(code: Column, position: Column) -> Column:
        return code.bitwiseAND(keep_hash).bitwiseOR(position)

    def run_places(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda word, i: placed(
            F.xxhash64(word, *(F.get(words, i + k) for k in range(1, run))), i)))

    def ring(places: Column) -> Column:
        """Move every repeated run to a place of its own, which depends on how many came before; add the points."""
        powers = F.filter(F.lit(_POWERS), lambda p: p <= F.size(places))

        def own_place(place: Column, i: Column) -> Column:
            def repeats(n: Column) -> Column:
                return F.get(places, i - n).bitwiseAND(keep_hash) == place.bitwiseAND(keep_hash)

            moved = placed(F.xxhash64(place.bitwiseAND(keep_hash), _longest(powers, i, repeats)),
                           place.bitwiseAND(keep_position))
            return F.when(repeats(F.lit(1)), moved).otherwise(place)

        points = [((2 * i + 1) * (1 << 63) // cells - (1 << 63)) | _POSITION for i in range(cells)]
        return F.sort_array(F.concat(F.transform(places, own_place), F.array(*map(F.lit, points))))

    def fingerprint(places: Column) -> Column:
        def is_point(place: Column) -> Column:
            return place.bitwiseAND(keep_position) == keep_position

        def cells_of(runs: Column, points: Column) -> Column:
            def cell(at: Column, number: Column) -> Column:
                following = [F.get(runs, (at - number + i) % F.greatest(F.size(runs), F.lit(1))) for i in range(picked)]
                in_text = F.sort_array(F.array(*(F.struct(p.bitwiseAND(keep_position), p.bitwiseAND(keep_hash))
                                                for p in following)))
                return F.xxhash64(F.transform(in_text, lambda p: p["col2"])).bitwiseAND(F.lit(65535)).cast("int")

            return F.transform(points, cell)

        at = F.filter(F.transform(places, lambda p, i: F.when(is_point(p), i)), lambda i: i.isNotNull())
        return _let(F.filter(places, lambda p: ~is_point(p)), lambda runs: cells_of(runs, at))

    return _let(_let(_let(_words(F.coalesce(text, F.lit(""))), run_places), ring), fingerprint)


def likeness(one: Column, two: Column) -> Column:
    """The share of cells in which two fingerprints agree, from 0 to 1."""
    same = F.filter(F.zip_with(one, two, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.size(one)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, four to a cell."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda c: F.lpad(F.hex(c), 4, "0")), ""))
