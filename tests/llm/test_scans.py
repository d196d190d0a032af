import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import ODD, prose, table
from tideline.llm.licenses import _GATE, PHRASES, license_mentions, outermost, signature_rules
from tideline.llm.secrets import findings_known_by_form, judged_secrets, secret_candidates

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_phrases(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_word_by_word_search(spark):
    texts = ["Released under the MIT License.", "permit license; MIT-license mit LICENSE", "cc by, CC-BY; acc by ccby cc  by",
             "the gnu\n\ngeneral *public* license gnu general public licenses", "éapache license apache license", "cc", "by"]
    rows = ODD + list(enumerate(texts, 50)) + [(80, prose(1, 50_000) + " Apache License, Version 2.0")]
    got = license_mentions(table(spark, rows)).collect()
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(((r.doc_id, r.n_words, [(p.word, p.label) for p in r.phrases]) for r in got), key=key) == sorted(
        ((i, *plain_phrases(t)) for i, t in rows), key=key)
    assert license_mentions(table(spark, [])).count() == 0


def test_signatures_name_the_most_telling_license(spark):
    cases = {"SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "licensed under the GNU Lesser General Public License": "lgpl",
             "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Permission is hereby granted, free of charge, to any person "
             "obtaining a copy": "mit", "see https://www.apache.org/licenses/LICENSE-2.0": "apache",
             "License: MIT": "mit", "license: gpl-3.0": "gpl", '{"license": "mit"}': "mit", "license='Apache-2.0'": "apache",
             "SPDX-License-Identifier:MIT": "mit", "the OpenRAIL terms": "openrail", "Mozilla Public License v2.0": "mpl",
             "a limited amount of prose": None, "the committee met": None}
    got = license_mentions(table(spark, list(enumerate(cases)))).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in got} == {
        i: {label} if label else set() for i, label in enumerate(cases.values())}
    assert len(signature_rules()) > 200
    assert outermost([(2, 5, 9), (1, 0, 9), (3, 0, 20), (4, 30, 40), (5, 8, 12)]) == [(1, 0, 9), (5, 8, 12), (4, 30, 40)]


def test_line_breaks_between_words_hide_no_license(spark):
    cases = {"Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Permission to use, copy, modify, and/or distribute this software": "isc",
             "Redistribution and use in source and binary forms": "bsd", "released into the public domain": "public-domain",
             "All rights reserved": "proprietary", "proprietary and confidential": "proprietary", "under CC BY 4.0": "cc-by",
             "Creative Commons Zero": "cc0", "Open RAIL": "openrail"}
    got = license_mentions(table(spark, [(i, t.replace(" ", "\n  ")) for i, t in enumerate(cases)])).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in got} == {i: {label} for i, label in enumerate(cases.values())}


def test_every_text_that_a_rule_matches_is_searched():
    for rule in signature_rules():
        @settings(max_examples=8, derandomize=True, database=None, deadline=None)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def searched(text):
            for spaced in (text, re.sub(rb"\s+", b"\n  ", text)):
                assert rule.keyword in spaced and _GATE.search(spaced), (rule, spaced)

        searched()


def test_secrets_are_told_from_numbers(spark):
    # Keys, passwords and numbers made up for the test.
    rows = list(ODD)
    for i in range(60):
        key, number = f"{i * 7919:05x}" * 8, f"{i * 104729 + 10 ** 15}"
        rows += [(100 + i, f'{prose(i, 9)} token = "{key}" {prose(i, 3)} {number} {key[:18]}'),
                 (200 + i, f"{number} {prose(i, 5)}"), (300 + i, f"é password={key[:17]}9 x")]
    df = table(spark, rows)
    found = secret_candidates(df, path="score")
    texts = {i: t for i, t in rows}
    for r in found.collect():
        assert r.doc_id in (None, 9) or texts[r.doc_id][r.start:r.start + len(r.finding)] == r.finding
    judged = judged_secrets(found, findings_known_by_form(found)).collect()
    assert all(r.secret for r in judged if r.doc_id and 300 <= r.doc_id < 360)
    assert not any(r.secret for r in judged if r.doc_id and 200 <= r.doc_id < 260)
    none = secret_candidates(df.limit(0))
    assert judged_secrets(none, findings_known_by_form(none)).count() == 0
    alike = findings_known_by_form(found).where(F.col("label") == 1)
    assert judged_secrets(found, alike).where("not secret").count() == 0


def test_named_values_of_any_form_are_judged(spark):
    # Passwords and settings made up for the test.
    cases = {'password = "hunter2"': "hunter2", "DB_PASSWORD=Tr!cky#9$x": "Tr!cky#9$x", "pwd: s3cr@t!, then": "s3cr@t!",
             'passphrase: "correct horse battery staple"': "correct horse battery staple", "api_key='only-letters'": "only-letters",
             '{"user": "kim", "password":"a\\"b c"}': 'a\\"b c', "Server=db;Password=p;w,d;User=kim": "p;w,d",
             "BACKUP_2024_PASSWORD_1   =   kiwi": "kiwi", "token = " + "ä!" * 20_000: "ä!" * 20_000, "password=ab\"c.": 'ab"c'}
    nothing = ['password = ""', "the password is long", "author: Kim", "a = b", "password:\nuser: kim", "12:30 or x = 5"]
    ordinary = [(200 + i, f"{prose(i, 9)} {i * 104729 + 10 ** 15} {prose(i, 5)} token = None, secret=${{SECRET_{i}}}") for i in range(60)]
    rows = list(enumerate(cases)) + [(100 + i, t) for i, t in enumerate(nothing)] + ordinary
    found = secret_candidates(table(spark, rows))
    judged = judged_secrets(found, findings_known_by_form(found)).collect()
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.start + len(r.finding)] == r.finding for r in judged)
    assert {i: v for i, v in enumerate(cases.values())} == {r.doc_id: r.finding for r in judged if r.doc_id < 100 and r.secret}
    assert not [r for r in judged if 100 <= r.doc_id < 200] and not [r for r in judged if r.doc_id >= 200 and r.secret]


def test_overlaps_are_resolved_like_a_check_of_every_pair():
    rng = random.Random(6)
    for _ in range(300):
        found = [(rng.randrange(6), a, a + rng.randint(1, 12)) for a in rng.choices(range(40), k=rng.randrange(25))]
        kept = []
        for rule, a, b in sorted(found):
            if not any((x <= a and b <= y) or (a <= x and y <= b) for _, x, y in kept):
                kept.append((rule, a, b))
        assert outermost(found) == sorted(kept, key=lambda f: f[1])


def test_a_hundred_thousand_mentions_take_no_time():
    found = [(i % 7, 10 * i, 10 * i + 8) for i in range(100_000)]
    assert len(outermost(found)) == 100_000
