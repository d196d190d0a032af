import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, prose, table
from tideline.llm.packing import OpenWindows, best_fit_decreasing, crc32, pack_documents
from tideline.llm.token_files import decoded_ids, encode_ids, open_codes, read_token_files, write_token_files
from tideline.llm.tokens import WordEncoder, read_definition, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


@lru_cache
def whole_text_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def plain_ids(tokenizer: str, text: str | None) -> list[int]:
    return whole_text_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids + [2]


TEXTS = ["— a—. — a1, a1 a1.. × ×! é é; it's 'sat 'sat, don't. H\u0331 e\u0301. İ, ŒUVRE. œuvre !! ß? 10.5% 10.5 \u00a0x. ！. ！"] + ["K\u212a ſ ﬁ, Straße. ÿ; ÷, a÷, —, —; ——.", "<\u0338 a<\u0338 a, A. a"] + [t for _, t in ODD] + [prose(i, 50 * i) for i in range(1, 40)]


def test_word_by_word_equals_whole_texts(tokenizer):
    encoder = WordEncoder(read_definition(tokenizer), most_words=100)
    for _ in range(2):
        for text, got in zip(TEXTS, encoder.encode([(t or "").encode() for t in TEXTS], 2)):
            assert np.frombuffer(got, "<u4").tolist() == plain_ids(tokenizer, text)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_codes_give_any_id_alone(size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 1 << 32, size) >> rng.integers(0, 32, size)).astype(np.uint32)
    codes = open_codes(encode_ids(ids))
    assert len(codes) == size and (codes.all() == ids).all()
    assert [codes[i] for i in range(0, size, 7)] == ids[::7].tolist()
    with pytest.raises(IndexError):
        codes[size]


def test_token_files_round_trip(spark, tokenizer, scratch_dir):
    rows = ODD + [(100 - i, prose(i, 20 * i)) for i in range(60)]
    write_token_files(table(spark, rows).repartition(7), tokenizer, f"{scratch_dir}/tokens")
    back = (read_token_files(spark, f"{scratch_dir}/tokens").withColumn("ids", decoded_ids("codes"))
            .orderBy("start").collect())
    assert [r.doc_id for r in back] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    place = 0
    for r in back:
        assert (r.start, r.n_tokens) == (place, len(r.ids) // 4)
        place += r.n_tokens
    expected = sorted((i or -1, np.array(plain_ids(tokenizer, t), "<u4").tobytes()) for i, t in rows)
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in back) == expected


def test_an_empty_table_makes_empty_files(spark, tokenizer, scratch_dir):
    write_token_files(table(spark, []), tokenizer, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert pack_documents(table(spark, []), tokenizer).count() == 0


def test_tightest_window_is_taken():
    rng, free, rooms = np.random.default_rng(0), OpenWindows(64), []
    for step in range(2000):
        if rng.random() < 0.5:
            room = int(rng.integers(1, 64))
            free.put(step, room)
            rooms.append(room)
        else:
            length = int(rng.integers(1, 65))
            best = min((r for r in rooms if r >= length), default=None)
            got = free.take(length)
            assert (got and got[1]) == best
            if best:
                rooms.remove(best)


def test_windows_are_gapless_and_little_is_padded():
    lengths = np.random.default_rng(1).integers(1, 4097, 3000)
    spots, offsets, opened = best_fit_decreasing(lengths, 4096)
    for spot in range(opened):
        inside = np.flatnonzero(spots == spot)
        inside = inside[np.argsort(offsets[inside])]
        assert (offsets[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
        assert lengths[inside].sum() <= 4096
    assert opened <= 1.01 * lengths.sum() / 4096 + 1


def test_every_id_is_packed_once(spark, tokenizer):
    rows = [(i, t) for i, t in ODD if i not in (8, 9)] + [(20 + i, prose(i, 300)) for i in range(50)]
    pieces = (pack_documents(table(spark, rows), tokenizer, window=512, block_tokens=20_000)
              .withColumn("crc", crc32("ids")).collect())
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p.crc == zlib.crc32(p.ids) and p.length == len(p.ids) // 4
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 512
    for doc, parts in by_doc.items():
        texts = [t for i, t in rows if i == doc]
        whole = sorted((p.start, bytes(p.ids)) for p in parts)
        if len(texts) == 1:
            assert b"".join(ids for _, ids in whole) == np.array(plain_ids(tokenizer, texts[0]), "<u4").tobytes()
        else:
            assert len(parts) == len(texts)
