import bisect
import re
import struct

import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, prose, table
from tideline.llm.fingerprints import as_text, likeness, order_minhash

LOW = (1 << 30) - 1
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff"


def hashed(*values):
    """Spark's xxhash64 of strings, bigints and (in a pair) an int, as a signed number."""
    seed = 42
    for v in values:
        data = v.encode() if isinstance(v, str) else struct.pack("<i" if isinstance(v, bool) or abs(v) < 1 << 30 else "<q", v)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text, run=2, picked=2, cells=64):
    words = re.findall(rf"[^ \t\n\x0b\f\r{UNSPACED}]+|[{UNSPACED}]", text or "")
    seen, ring = {}, []
    for i in range(len(words)):
        code = hashed(*words[i:i + run]) & ~LOW
        times = seen[code] = seen.get(code, -1) + 1
        ring.append((hashed(code, times) & ~LOW if times else code) | i)
    ring.sort()
    out = []
    for c in range(cells):
        first = bisect.bisect(ring, ((2 * c + 1) * (1 << 63) // cells - (1 << 63)) | LOW)
        chosen = [ring[(first + k) % len(ring)] for k in range(picked)] if ring else []
        out.append(hashed(*(p & ~LOW for p in sorted(chosen, key=lambda p: (p & LOW, p)))) & 65535)
    return out


def test_fingerprints_equal_a_word_by_word_version(spark):
    rows = ODD + [(50 + i, prose(i, 1 + i * i)) for i in range(12)] + [(70, "la la la la"), (71, "a b a b a b c"), (72, "東京に行く and back")]
    got = table(spark, rows).select("text", order_minhash(F.col("text")).alias("cells")).collect()
    assert all(len(r.cells) == 64 for r in got)
    for r in got:
        if (r.text or "").split():
            assert r.cells == plain_fingerprint(r.text), r.text[:50]
    assert len({tuple(r.cells) for r in got if not (r.text or "").split()}) == 1


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    words = prose(3, 600).split()
    versions = {"same": words, "few": [w if i % 60 else "changed" for i, w in enumerate(words)], "half": words[:300] + prose(4, 300).split(),
                "turned": [w for i in range(0, 600, 3) for w in reversed(words[i:i + 3])], "other": prose(5, 600).split()}
    rows = spark.createDataFrame([(k, " ".join(words), " ".join(v)) for k, v in versions.items()], "name string, a string, b string")
    near = {r.name: r.near for r in rows.select("name", likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("near")).collect()}
    assert near["same"] == 1 > near["few"] > near["half"] > near["other"] and near["turned"] < 0.1 and near["other"] < 0.05


def test_text_form_and_empty_tables(spark):
    text = table(spark, [(1, "one two three")]).select(as_text(order_minhash(F.col("text"))).alias("f")).first().f
    assert re.fullmatch("[0-9a-f]{256}", text)
    assert table(spark, []).select(order_minhash(F.col("text"))).count() == 0
