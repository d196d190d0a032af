import hashlib
import math
import re
from zlib import crc32

from tests.llm.rows import ODD, prose, table
from tideline.llm.importance import ngram_hashes, resampled

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_buckets(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(g.encode()) % 10_000 for g in grams]


def plain_resampled(rows, target):
    held = [(i, *plain_buckets(t)) for i, t in rows]
    counts, wanted = [0] * 10_000, [0] * 10_000
    for _, _, buckets in held:
        for b in buckets:
            counts[b] += 1
    for text in target:
        for b in plain_buckets(text)[1]:
            wanted[b] += 1
    total, aim, out = sum(counts), sum(wanted), []
    for i, n_words, buckets in held:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((counts[b] + 1) * (aim + 10_000))))
                 for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))])
    enough = sorted((-r[4], r[0]) for r in out if r[1] >= 20)
    ranks = {i: n for n, (_, i) in enumerate(enough[:25 * len(enough) // 100], 1)}
    return sorted((i, n, w, s, ranks.get(i)) for i, _, n, w, s in out)


def test_draw_equals_a_word_by_word_version(spark):
    rows = [r for r in {i: t for i, t in ODD if i}.items()]
    rows += [(i, prose(i % 60, 15 + i % 90)) for i in range(20, 200)]
    target = [prose(i, 40) for i in range(0, 60, 7)] + [None, ""]
    got = resampled(table(spark, rows), table(spark, list(enumerate(target))).select("text", "row")).collect()
    expected = plain_resampled(rows, target)
    assert sorted(map(tuple, got)) == expected
    assert sum(r[4] is not None for r in expected) > 30


def test_repeated_rows_nulls_and_empty_tables(spark):
    got = resampled(table(spark, ODD), table(spark, [])).collect()
    assert len(got) == len(ODD)
    assert {(r.n_features, r.weight) for r in got if r.doc_id in (3, 4, 5)} == {(0, 0)}
    assert resampled(table(spark, []), table(spark, ODD)).count() == 0


def test_long_texts_are_hashed_in_parts_without_losing_a_run():
    text = prose(1, 900).encode()
    for longest in (1, 2, 3):
        whole = [h for hashes in ngram_hashes(text, longest) for h in hashes.tolist()]
        parts = [h for hashes in ngram_hashes(text, longest, reach=50) for h in hashes.tolist()]
        assert sorted(parts) == sorted(whole) and len(whole) == sum(900 - n for n in range(longest))
