"""License mentions in texts: ordered signature rules with a keyword gate and suppression of contained matches."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tokens import portions

#: Phrases that count wherever their words stand in a row, and the label each gives.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"),
           ("mit license", "mit"))

#: License families: label, how texts name it (a pattern of words), its SPDX identifiers, where its text is published.
FAMILIES = (
    ("gpl", r"(?:gnu )?(?:gpl|general public licen[sc]e)", r"gpl-[0-9.]+(?:-only|-or-later|\+)?", r"gnu\.org/licenses/gpl"),
    ("lgpl", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[sc]e)", r"lgpl-[0-9.]+(?:-only|-or-later|\+)?", r"gnu\.org/licenses/lgpl"),
    ("agpl", r"(?:gnu )?(?:agpl|affero general public licen[sc]e)", r"agpl-[0-9.]+(?:-only|-or-later|\+)?", r"gnu\.org/licenses/agpl"),
    ("gfdl", r"(?:gnu )?(?:gfdl|free documentation licen[sc]e)", r"gfdl-[0-9.]+(?:-only|-or-later)?", r"gnu\.org/licenses/fdl"),
    ("apache", r"apache(?: software)? licen[sc]e", r"apache-[0-9.]+", r"apache\.org/licenses"),
    ("mit", r"(?:mit|expat|x11) licen[sc]e", r"(?:mit|mit-0|x11)", r"opensource\.org/licenses/mit"),
    ("bsd", r"(?:new |modified |simplified |[234]-clause )?bsd(?: [234]-clause)? licen[sc]e", r"(?:bsd-[0-9]-clause|0bsd)", r"opensource\.org/licenses/bsd"),
    ("isc", r"isc licen[sc]e", r"isc", r"opensource\.org/licenses/isc"),
    ("mpl", r"mozilla public licen[sc]e", r"mpl-[0-9.]+", r"mozilla\.org/(?:en-us/)?mpl"),
    ("epl", r"eclipse public licen[sc]e", r"epl-[0-9.]+", r"eclipse\.org/legal/epl"),
    ("cddl", r"common development and distribution licen[sc]e", r"cddl-[0-9.]+", r"opensource\.org/licenses/cddl"),
    ("eupl", r"european union public licen[sc]e", r"eupl-[0-9.]+", r"joinup\.ec\.europa\.eu/[\w/]*eupl"),
    ("cc-by", r"(?:cc(?: |-)by|creative commons attribution)", r"cc-by-[0-9.]+", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", r"(?:cc(?: |-)by-sa|creative commons attribution-sharealike)", r"cc-by-sa-[0-9.]+", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-nc", r"(?:cc(?: |-)by-nc|creative commons attribution-noncommercial)", r"cc-by-nc-[0-9.]+", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nd", r"(?:cc(?: |-)by-nd|creative commons attribution-noderiv(?:ative)?s)", r"cc-by-nd-[0-9.]+", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nc-sa", r"(?:cc(?: |-)by-nc-sa|creative commons attribution-noncommercial-sharealike)", r"cc-by-nc-sa-[0-9.]+", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", r"(?:cc(?: |-)by-nc-nd|creative commons attribution-noncommercial-noderiv(?:ative)?s)", r"cc-by-nc-nd-[0-9.]+", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("cc0", r"(?:cc0|creative commons zero)", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero"),
    ("unlicense", r"the unlicense", r"unlicense", r"unlicense\.org"),
    ("wtfpl", r"(?:wtfpl|do what the fuck you want to public licen[sc]e)", r"wtfpl", r"wtfpl\.net"),
    ("boost", r"boost software licen[sc]e", r"bsl-1\.0", r"boost\.org/license"),
    ("zlib", r"zlib(?:/libpng)? licen[sc]e", r"zlib", r"zlib\.net/zlib_license"),
    ("artistic", r"(?:perl )?artistic licen[sc]e", r"artistic-[0-9.]+", r"perlfoundation\.org/artistic"),
    ("ms-pl", r"microsoft public licen[sc]e", r"ms-pl", r"opensource\.org/licenses/ms-pl"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", r"ms-rl", r"opensource\.org/licenses/ms-rl"),
    ("psf", r"(?:python software foundation|psf) licen[sc]e", r"(?:psf|python)-2\.0", r"python\.org/psf/license"),
    ("php", r"php licen[sc]e", r"php-3\.[0-9]+", r"php\.net/license"),
    ("ruby", r"ruby licen[sc]e", r"ruby", r"ruby-lang\.org/[\w/]*license"),
    ("postgresql", r"postgresql licen[sc]e", r"postgresql", r"postgresql\.org/about/licence"),
    ("openssl", r"openssl licen[sc]e", r"openssl", r"openssl\.org/source/license"),
    ("ofl", r"(?:sil )?open font licen[sc]e", r"ofl-[0-9.]+", r"scripts\.sil\.org/ofl"),
    ("odbl", r"open (?:data commons open )?database licen[sc]e", r"odbl-1\.0", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", r"open data commons attribution licen[sc]e", r"odc-by-1\.0", r"opendatacommons\.org/licenses/by"),
    ("pddl", r"public domain dedication and licen[sc]e", r"pddl-1\.0", r"opendatacommons\.org/licenses/pddl"),
    ("busl", r"business source licen[sc]e", r"busl-1\.1", r"mariadb\.com/bsl"),
    ("sspl", r"server side public licen[sc]e", r"sspl-1\.0", r"mongodb\.com/licensing/server-side"),
    ("elastic", r"elastic licen[sc]e", r"elastic-2\.0", r"elastic\.co/licensing/elastic-license"),
    ("openrail", r"(?:creativeml )?open ?rail(?:[+-]*m)?", r"openrail(?:[+-]*m)?", r"huggingface\.co/spaces/[\w/-]*license"),
)

#: How a license is declared: rule name, pattern around a family's name, identifier or address, confidence, keyword.
STATEMENTS = (
    ("tag", r"spdx-license-identifier: ?{spdx}", 1.0, "spdx"),
    ("grant", r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{name}", 0.95, "under"),
    ("version", r"{name},? v(?:ersion |er\. ?|\.? ?)[0-9]+(?:\.[0-9]+)*", 0.9, ""),
    ("address", r"{url}", 0.9, "."),
    ("field", r"licen[sc]e[\"']? ?[:=] ?[\"']?(?:{spdx}|{name})", 0.85, "licen"),
    ("mention", r"{name}", 0.6, ""),
)

#: Statements that belong to no family, in order of preference.
OTHER_RULES = (
    ("proprietary", r"all rights reserved", 0.5, "reserved"),
    ("public-domain", r"(?:dedicated to|released into|in) the public domain", 0.8, "domain"),
    ("proprietary", r"proprietary and confidential", 0.8, "proprietary"),
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", 0.95, "granted"),
    ("isc", r"permission to use, copy, modify, and/?(?:or)? distribute this software", 0.85, "permission"),
    ("bsd", r"redistribution and use in source and binary forms", 0.95, "redistribution"),
)

#: Texts without any of these hold no match of any rule.
_GATE = re.compile(rb"licen[sc]|spdx|cc(?:\s+|-)by|cc0|gpl|gfdl|creative\s+commons|public\s+domain|wtfpl|open\s*rail|\.org/|"
                   rb"\.net/|\.com/|\.co/|\.eu/|all\s+rights\s+reserved|proprietary\s+and|permission\s|redistribution\s+and")

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_IN_WORD = rb"[0-9a-z\x80-\xff]"
_GAP = rb"[^0-9a-z\x80-\xff]+"


@dataclass(frozen=True)
class Rule:
    """A signature; of two matches where one contains the other, the rule that comes first wins."""

    label: str
    name: str
    pattern: re.Pattern
    confidence: float
    keyword: bytes


def _any_blanks(pattern: str) -> str:
    """The pattern with any white space where it has a blank, and any or none where the blank is optional."""
    return pattern.replace(" ?", r"\s*").replace(" ", r"\s+")


def signature_rules() -> list[Rule]:
    """All rules, the most telling first: every statement about every family, then the rest."""
    made = [(label, name, pattern.format(spdx=spdx, name=words, url=url), sure, keyword)
            for name, pattern, sure, keyword in STATEMENTS for label, words, spdx, url in FAMILIES]
    made += [(label, "statement", pattern, sure, keyword) for label, pattern, sure, keyword in OTHER_RULES]
    made.sort(key=lambda r: -r[3])
    return [Rule(label, name, re.compile(rb"(?<!%s)(?:%s)(?![0-9a-z\x80-\xff-])" % (_IN_WORD, _any_blanks(pattern).encode())
                                         if name != "address" else pattern.encode()), sure, keyword.encode())
            for label, name, pattern, sure, keyword in made]


def phrase_patterns() -> list[tuple[str, re.Pattern]]:
    """Patterns for the phrases; each begins with plain letters, which the search looks for first."""
    return [(label, re.compile(_GAP.join(w.encode() for w in phrase.split()) + rb"(?!%s)" % _IN_WORD))
            for phrase, label in PHRASES]


def outermost(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Resolve overlaps of (rule, start, end): a match goes if an earlier rule's match contains or equals it, or if
    it contains one of an earlier rule that isn't less sure."""
    kept: list[tuple[int, int, int]] = []  # none holds another, so those that start later also end later
    starts: list[int] = []
    for rule, a, b in sorted(found):
        before, after = bisect_right(starts, a), bisect_left(starts, a)
        if not (before and kept[before - 1][2] >= b or after < len(kept) and kept[after][2] <= b):
            starts.insert(before, a)
            kept.insert(before, (rule, a, b))
    return kept


DETECTIONS = "array<struct<label: string, rule: string, start: int, end: int, confidence: double>>"
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("confidence", pa.float64())]))


def license_mentions(documents: DataFrame) -> DataFrame:
    """Find license statements in every text.

    Returns one row per row given: ``doc_id``, ``n_words``, ``phrases`` (label and first word's number of every
    place where the words of one of ``PHRASES`` stand in a row) and ``detections`` (label, rule, start and end in the
    UTF-8 text, confidence) of the signature rules.  Words are runs of ASCII letters and digits and of anything
    beyond ASCII.  Null and empty texts have no words and no detections; repeated rows and null ids are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, phrases = signature_rules(), phrase_patterns()

        def places(text: bytes, starts: np.ndarray) -> list[dict]:
            hits = [(m.start(), label) for label, pattern in phrases for m in pattern.finditer(text)
                    if not m.start() or not _WORD[text[m.start() - 1]]]
            return [{"label": label, "word": int(np.searchsorted(starts, at))} for at, label in sorted(hits)]

        def detections(text: bytes) -> list[dict]:
            found = [(number, *m.span()) for number, rule in enumerate(rules) if rule.keyword in text
                     for m in rule.pattern.finditer(text)]
            return [{"label": rules[r].label, "rule": rules[r].name, "start": a, "end": b,
                     "confidence": rules[r].confidence} for r, a, b in outermost(found)]

        for batch in batches:
            texts = [t.lower() for t in batch["text"].to_pylist()]
            for a, b in portions(np.array([len(t) for t in texts]), 1 << 20):
                part = texts[a:b]
                data = b"\n".join(part)
                inside = _WORD[np.frombuffer(data, np.uint8)]
                starts = np.flatnonzero(inside & ~np.append(False, inside[:-1])[:len(inside)])
                at = np.cumsum([0] + [len(t) + 1 for t in part])
                edges = np.searchsorted(starts, at)
                told = [bool(_GATE.search(t)) for t in part]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(np.diff(edges)),
                     pa.array([places(t, starts[x:y] - z) if g or b"cc" in t else [] for t, x, y, z, g in
                               zip(part, edges, edges[1:], at, told)],
                              pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                     pa.array([detections(t) if g else [] for t, g in zip(part, told)], _FOUND)],
                    ["doc_id", "n_words", "phrases", "detections"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(scan, "doc_id bigint, n_words bigint, phrases array<struct<label: string, word: bigint>>, "
                              f"detections {DETECTIONS}"))
