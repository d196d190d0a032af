import random

import numpy as np
import xxhash

from tests.llm.rows import ODD, prose, table
from tideline.llm.components import connected_components
from tideline.llm.embeddings import linked_vectors
from tideline.llm.simhash import near_duplicates, similar_fingerprints


def roots(nodes, links):
    """Lowest node reachable from each node, by repeated relabelling."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if (low[a], low[b]) != (m, m):
                low[a] = low[b] = m
                changed = True
    return low


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, 500 + i) for i in range(1, 300)]
    rng = random.Random(3)
    mixed = [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(200)]
    links = chain + star + mixed + [(7, 7), (-5, 9), (-5, 9)]
    rng.shuffle(links)
    df = spark.createDataFrame([*links, (None, 4)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in roots({n for x in links for n in x}, links).items() if n in linked}
    assert connected_components(df.limit(0), "a", "b").count() == 0


def test_all_close_fingerprints_are_found_once(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(6):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for distance in (3, 4):
        got = sorted((r.one, r.two) for r in similar_fingerprints(df, distance).collect())
        assert got == sorted((a, b) for a in signed for b in signed
                             if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [words[i:i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(9), [r for r in ODD if r[0] not in (7, 8)]
    for group in range(8):
        words = prose(group, 220).split()
        for copy in range(12):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(len(words))] = "swapped"
            rows.append((1000 - 20 * group - copy, " ".join(changed)))
    prints = [plain_simhash(t) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    groups = roots(range(len(rows)), near)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[groups[i]] = min(doc, lowest.get(groups[i], doc))
    expected = sorted((str(d), prints[i], str(lowest.get(groups[i]))) for i, (d, _) in enumerate(rows))
    got = near_duplicates(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint & (1 << 64) - 1, str(r.component_id)) for r in got) == expected
    assert near_duplicates(table(spark, [])).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    rng, rows = np.random.default_rng(2), []
    for centre in range(12):
        base = rng.standard_normal(24)
        for _ in range(15):
            rows.append((rng.permutation(10_000)[0].item(), (base + 0.14 * rng.standard_normal(24)).tolist(), centre % 3))
    rows += [rows[0], rows[1], (None, rows[2][1], rows[2][2]), (20_001, None, 1), (20_002, [0.0] * 24, 1),
             (20_003, [float("nan")] * 24, 1), (20_004, [None] * 24, 1), (20_005, rows[3][1], None), (20_006, [], 1),
             (20_007, [1.0, 0.0], 1), (20_008, [1e300, 1e299], 1), (20_009, [5.0], 1)]

    def linked(a, b):
        if None in (a[1], b[1], a[2], b[2]) or a[2] != b[2] or len(a[1]) != len(b[1]) or not a[1]:
            return False
        x, y = (np.array(v[1], float) for v in (a, b))
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        x, y = x / np.abs(x).max(), y / np.abs(y).max()
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93

    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    assert len(links) > 300
    groups, lowest = roots(range(len(rows)), links), {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            lowest[groups[i]] = min(row[0], lowest.get(groups[i], row[0]))
    count = np.bincount(np.array(links).ravel(), minlength=len(rows)).tolist()
    expected = sorted((str(r[0]), count[i], lowest[groups[i]], r[0] == lowest[groups[i]]) for i, r in enumerate(rows))
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, node string")
    for tile_rows in (2048, 10):
        got = linked_vectors(df, tile_rows=tile_rows).collect()
        assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in got) == expected
    assert linked_vectors(df.limit(0)).count() == 0
