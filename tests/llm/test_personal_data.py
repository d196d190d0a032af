import re

import numpy as np

from tests.llm.rows import ODD, prose, table
from tideline.llm.personal_data import KINDS, labeler_reliabilities, learn_spans, luhn, matches, redactor, span_finder

# All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_matches(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c.isdigit())
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_fixed_patterns_equal_their_plain_form():
    rng = np.random.default_rng(6)
    parts = ["a@b.c", "@", ".", "_", "x", "1", "23", "255.1.2.3", "256.1.1.1", "+", " ", "-", "(", ")", "é", "日",
             "4111 1111 1111 1111", "4111111111111112", "+49 30 1234567", "0001.2.3.4", "a.b@c-d.e.f_g@h.i", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 12)))
        assert sorted(matches(text), key=lambda s: (s[1], KINDS.index(s[0]))) == plain_matches(text), text


def test_endless_runs_take_no_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" * 100_000, "a@" * 100_000):
        list(matches(text))


def test_reliable_labelers_prevail():
    rng = np.random.default_rng(8)
    truth = rng.random(4000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.55])
    said = np.where(rng.random((4000, 4)) < right, truth[:, None], ~truth[:, None]) + 1
    said[rng.random(said.shape) < 0.2] = 0
    patterns, which, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    chance = labeler_reliabilities(patterns, counts)
    assert ((chance[which] > 0.5) == truth).mean() > 0.93


def test_spans_and_redaction_in_a_table(spark):
    rows = ODD + [(30 + i, f"{prose(i, 20)} call +49 30 12345{i:02d} or mail é{i}@mail.example.com ok") for i in range(40)] \
        + [(90 + i, f"{prose(i, 20)} phone 030 5550 12{i:02d}, {prose(i, 5)}") for i in range(20)] + [(120, "write to kim [at] mail [dot] org")]
    df = table(spark, rows)
    model = learn_spans(df)
    got = df.select("doc_id", "text", span_finder(spark, model)(df.text).alias("s"),
                    redactor(spark, model)(df.text).alias("clean")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id == 8:  # one word of 300,000 letters, on which the plain patterns take hours
            assert r.s["all"] == [] and r.clean == r.text
            continue
        fixed = [tuple(s) for s in r.s.fixed]
        assert fixed == plain_matches(r.text or "") and set(fixed) <= {tuple(s) for s in r.s["all"]}
        assert (r.clean is None) == (r.text is None) and not plain_matches(r.clean or "")
    assert sum(len(r.s["all"]) > len(r.s.fixed) for r in got) >= 20
    empty = learn_spans(table(spark, []))
    assert df.limit(0).select(redactor(spark, empty)(df.text)).count() == 0


def test_the_words_before_a_number_decide_between_equal_forms(spark):
    for phones, orders in ((20, 80), (80, 20)):
        rows = [(i, f"{prose(i, 9)} phone 030{1234567 + i} {prose(i, 3)}") for i in range(phones)] \
            + [(100 + i, f"{prose(i, 9)} order 030{1234567 + i} {prose(i, 3)}") for i in range(orders)]
        df = table(spark, rows)
        got = df.select("doc_id", redactor(spark, learn_spans(df))(df.text).alias("clean")).collect()
        assert {r.doc_id for r in got if "<number>" in r.clean} == set(range(phones))
