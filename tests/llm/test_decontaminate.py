import numpy as np

from tests.llm.rows import ODD, prose, table
from tideline.llm.decontaminate import benchmark_passages, greedy_tiles
from tideline.llm.words import hashed_words


def slow_tiles(doc, item, least):
    """Greedy tiles by trying every pair of places."""
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]
                       and free_doc[a + n] and free_item[b + n]):
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < least:
            return tiles
        tiles.append(best)
        free_doc[a:a + n] = [False] * n
        free_item[b:b + n] = [False] * n


def test_tiles_cover_as_much_as_the_slow_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        item = rng.integers(0, 6, 30).astype(np.uint64)
        doc = np.concatenate([rng.integers(0, 6, 20), item[15:], rng.integers(0, 6, 9), item[:15]]).astype(np.uint64)
        got, slow = greedy_tiles(doc, item, 3), slow_tiles(doc.tolist(), item.tolist(), 3)
        assert got[0][0] == slow[0][0]
        for n, a, b in got:
            assert (doc[a:a + n] == item[b:b + n]).all()
        assert len({p for n, _, b in got for p in range(b, b + n)}) == sum(n for n, _, _ in got)


def test_words_hash_alike_wherever_they_stand():
    data, words = hashed_words([b"One two, THREE", b"", b"three_two one " + b"y" * 1_500_000, b"two"])
    found = [data[a:b].lower() for a, b in zip(words.starts, words.ends)]
    assert found[:6] == [b"one", b"two", b"three", b"three", b"two", b"one"] and found[-1] == b"two"
    seen = {}
    for word, number in zip(found, words.hashes.tolist()):
        assert seen.setdefault(word, number) == number
    assert len(set(seen.values())) == len(seen)
    assert words.text[:6].tolist() == [0, 0, 0, 2, 2, 2] and words.text[-1] == 3


def test_whole_and_reordered_passages_are_found(spark):
    items = [(i, prose(100 + i, 60)) for i in range(5)] + [(None, prose(99, 40)), (6, None), (7, ""), (8, "too short")]
    words = items[1][1].split()
    moved = " ".join(words[40:] + ["meanwhile"] + words[:20] + ["and"] + words[20:40])
    rows = ODD + [
        (21, f"{prose(1, 50)} {items[0][1].upper()} {prose(2, 50)}"), (22, f"{prose(3, 40)}. {moved}"), (22, moved),
        (23, " ".join(words[:30]) + " " + prose(4, 100)), (24, prose(5, 500)), (None, items[2][1]),
        (25, f"{items[3][1]}\n{items[4][1]}"), (26, prose(6, 2000) + " " + items[5][1]), (27, "too short")]
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, item string")
    found = benchmark_passages(table(spark, rows), bench).collect()
    assert sorted((str(r.doc_id), str(r.item_id)) for r in found) == sorted(
        [("21", "0"), ("22", "1"), ("22", "1"), ("None", "2"), ("25", "3"), ("25", "4"), ("26", "None")])
    whole = next(r for r in found if r.doc_id == 21)
    assert whole.coverage == 1 and [tuple(t) for t in whole.tiles] == [(60, 50, 0)]
    assert benchmark_passages(table(spark, []), bench).count() == 0
    assert benchmark_passages(table(spark, rows), bench.limit(0)).count() == 0
