"""Personal data in texts: fixed patterns, and a span classifier learnt from labelers that vote.

No one marks personal data by hand here.  Small labelers (patterns, word lists, surroundings) vote on every candidate
span, expectation-maximisation estimates how far each can be trusted, and the resulting probabilities train the
classifier that decides about spans the fixed patterns leave open.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import materialize

#: Kinds in the order in which spans that start together are listed.  The last two only the classifier finds.
KINDS = ("email", "ip", "card", "phone", "number", "contact")

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Look-behinds and possessive repeats keep these linear on endless runs of letters or digits.
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HERE = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_CONTACT = re.compile(r"(?<![\w.])[\w.]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?[(\[]dot[)\]] ?[\w-]{1,64})+")
_DIGIT = re.compile("[0-9]")

#: Words that announce personal data, and words that announce other numbers, in the corpus's languages.
CONTACT_WORDS = ("phone", "tel", "telefon", "teléfono", "téléphone", "call", "mobile", "handy", "móvil", "fax", "mail",
                 "email", "e-mail", "correo", "courriel", "contact", "kontakt", "contacto", "whatsapp", "card", "visa",
                 "karte", "tarjeta", "carte", "iban", "account", "konto", "cuenta", "compte", "passport", "ssn")
OTHER_WORDS = ("version", "isbn", "issn", "doi", "page", "seite", "página", "eur", "usd", "order", "article", "total",
               "serial", "build", "commit", "hash", "id", "token", "key", "no", "nr", "figure", "table", "population")
_CONTACT_BEFORE = re.compile(rf"(?i)\b(?:{'|'.join(CONTACT_WORDS)})\b[^\n]{{0,12}}$")
_OTHER_BEFORE = re.compile(rf"(?i)\b(?:{'|'.join(OTHER_WORDS)})\b[^\n]{{0,6}}$")

#: Dialling codes of countries; a number that starts with 00 and one of them is dialled from abroad.
COUNTRY_CODES = (1, 7, 20, 27, 30, 31, 32, 33, 34, 36, 39, 40, 41, 43, 44, 45, 46, 47, 48, 49, 51, 52, 53, 54, 55, 56, 57, 58, 60,
                 61, 62, 63, 64, 65, 66, 81, 82, 84, 86, 90, 91, 92, 93, 94, 95, 98, 351, 352, 353, 354, 358, 359, 370, 371, 372,
                 380, 385, 386, 420, 421, 852, 880, 886, 961, 962, 965, 966, 971, 972, 974)
_ABROAD = re.compile(rf"00[ -]?(?:{'|'.join(map(str, COUNTRY_CODES))})[ .()-]*[0-9]")

#: How many values each feature of a span has; a linear weight is learnt for each.
FEATURES = (len(KINDS), 25, 8, 11, 4, 4, 2, 2)
LABELERS = 8


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches in a row; right after one, the next may start in the middle of a run of letters."""
    match = _EMAIL.search(text)
    while match:
        yield match
        match = _EMAIL_HERE.match(text, match.end()) or _EMAIL.search(text, match.end())


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every match of the fixed patterns that passes its kind's check."""
    if "@" in text:
        for m in _emails(text):
            yield "email", m.start(), m.end()
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()


Span = tuple[str, int, int]


def spans_and_candidates(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that the fixed patterns settle, and open candidates that touch none of them, by start."""
    settled = sorted(matches(text), key=lambda s: (s[1], KINDS.index(s[0])))
    loose = []
    if _DIGIT.search(text):
        loose += [("number", m.start(), m.end()) for m in _NUMBER.finditer(text)]
    if "at]" in text or "at)" in text:
        loose += [("contact", m.start(), m.end()) for m in _CONTACT.finditer(text)]
    open_, i, reach = [], 0, 0
    for kind, a, b in sorted(loose, key=lambda s: (s[1], -s[2])):
        while i < len(settled) and settled[i][1] < b:
            reach, i = max(reach, settled[i][2]), i + 1
        if a >= reach:
            open_.append((kind, a, b))
            reach = b
    return settled, open_


def votes(text: str, span: Span) -> list[int]:
    """Each labeler's vote on a span: 2 personal, 1 not personal, 0 no opinion."""
    kind, a, b = span
    body, before, after = text[a:b], text[max(0, a - 40):a], text[b:b + 12]
    digits = _digits(body)
    return [
        2 if kind in ("email", "phone", "contact") or kind == "card" and luhn(digits) else
        1 if kind == "number" and not 9 <= len(digits) <= 15 else 0,                            # pattern: form and length
        2 if re.search(r"[0-9]{3}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{2,4}", body) else 0,             # pattern: grouped digits
        2 if _CONTACT_BEFORE.search(before) else 0,                                             # word list: announced
        1 if _OTHER_BEFORE.search(before) else 0,                                               # word list: something else
        1 if re.search(r"[\w=\"'/#$€]$", before) or re.match(r"[\w\"'/%€]", after) else 0,      # surroundings: inside a token
        1 if re.search(r"[0-9][\s|,;]*$", before) or re.match(r"[\s|,;]*[0-9]", after) else 0,  # surroundings: a row of numbers
        1 if digits and len(set(digits)) < 3 else 0,                                            # pattern: a placeholder
        2 if _ABROAD.match(body) else 0,                                                        # gazetteer: a country's code
    ]


def features(text: str, span: Span) -> list[int]:
    """A span's features, as one small number each (see ``FEATURES``)."""
    kind, a, b = span
    digits, before = _digits(text[a:b]), text[max(0, a - 40):a]

    def beside(c: str) -> int:
        return 0 if not c or c.isspace() else 1 if c.isalnum() else 2 if c in "=\"'/#_" else 3

    return [KINDS.index(kind), min(len(digits), 24), min(len(re.findall(r"[ ().-]+", text[a:b])), 7),
            min(len(set(digits)), 10), beside(text[a - 1:a] if a else ""), beside(text[b:b + 1]),
            int(bool(_CONTACT_BEFORE.search(before))), int(bool(_OTHER_BEFORE.search(before)))]


def _code(values: list[int], sizes: tuple[int, ...]) -> int:
    code = 0
    for value, size in zip(values, sizes):
        code = code * size + value
    return code


def _decode(codes: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    columns = []
    for size in reversed(sizes):
        columns.append(codes % size)
        codes = codes // size
    return np.stack(columns[::-1], axis=1)


def labeler_reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    ``patterns`` has a row per distinct set of votes.  Each labeler has its own chances of saying yes, no or
    nothing for personal and for other spans; they start from the majority of votes and are smoothed.
    """
    said = np.stack([patterns == v for v in range(3)], axis=2).astype(float)
    chance = 1 / (1 + np.exp(-2.0 * (said[:, :, 2].sum(1) - said[:, :, 1].sum(1))))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - chance), counts * chance])
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        rates = np.einsum("cp,plv->clv", weights, said) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        scores = np.log(prior)[:, None] + np.einsum("plv,clv->cp", said, np.log(rates))
        chance = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -35, 35)))
    return chance


def fit_spans(rows: np.ndarray, share: np.ndarray, counts: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic weights, one per feature value, for spans of which ``share`` is personal data, by Newton steps."""
    starts = np.cumsum((0, *FEATURES[:-1]))
    inputs = np.zeros((len(rows), sum(FEATURES)))
    inputs[np.arange(len(rows))[:, None], rows + starts] = 1
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -35, 35)))
        slope = inputs.T @ (counts * (chance - share)) + weights
        curve = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class SpanModel:
    """Decides which open candidates are personal data."""

    weights: np.ndarray

    def accepts(self, text: str, span: Span) -> bool:
        """A candidate needs a labeler that speaks for it, whatever the few examples of a small table taught."""
        if 2 not in votes(text, span):
            return False
        starts = np.cumsum((0, *FEATURES[:-1]))
        return float(self.weights[np.array(features(text, span)) + starts].sum()) > 0

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans from the fixed patterns, and all spans."""
        settled, candidates = spans_and_candidates(text)
        more = [s for s in candidates if self.accepts(text, s)]
        return settled, sorted(settled + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else settled


def learn_spans(documents: DataFrame) -> SpanModel:
    """Learn the span classifier from every text in ``documents`` (column ``text``); nulls are passed over.

    The executors count how often each set of votes and each set of features occurs.  Both are small
    numbers, so what reaches the driver doesn't grow with the documents.  Repeated rows count each time.  Without any span, no candidate is accepted.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes_, features_ = [], []
            for text in batch["text"]:
                text = text.as_py()
                for spans in spans_and_candidates(text):
                    for span in spans:
                        votes_.append(_code(votes(text, span), (3,) * LABELERS))
                        features_.append(_code(features(text, span), FEATURES))
            yield pa.RecordBatch.from_arrays([pa.array(votes_, pa.int32()), pa.array(features_, pa.int32())],
                                             ["votes", "features"])

    seen = materialize(documents.select("text").where("text is not null").mapInArrow(vote, "votes int, features int")
                       .groupBy("votes", "features").count())
    patterns = seen.groupBy("votes").agg(F.sum("count").alias("count")).orderBy("votes").toArrow()
    if not patterns.num_rows:
        return SpanModel(np.full(sum(FEATURES), -1.0))
    codes = patterns["votes"].to_numpy()
    chance = labeler_reliabilities(_decode(codes, (3,) * LABELERS), patterns["count"].to_numpy())
    known = documents.sparkSession.createDataFrame(list(zip(codes.tolist(), chance.tolist())), "votes int, chance double")
    spans = (seen.join(F.broadcast(known), "votes").groupBy("features")
             .agg(F.sum("count").alias("count"), F.sum(F.col("count") * F.col("chance")).alias("personal"))
             .orderBy("features").toArrow())
    counts = spans["count"].to_numpy()
    return SpanModel(fit_spans(_decode(spans["features"].to_numpy(), FEATURES), spans["personal"].to_numpy() / counts,
                               counts))


SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def span_finder(spark: SparkSession, model: SpanModel) -> Callable[[Column], Column]:
    """A column function giving a text's spans: ``fixed`` from the patterns alone, ``all`` with the classifier's.

    Starts and ends count code points; ends are exclusive.  Null counts as an empty text.
    """
    weights = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf(f"struct<fixed: {SPANS}, all: {SPANS}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def rows(spans: list[Span]) -> list[dict]:
            return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

        fitted = SpanModel(weights.value)
        for texts in batches:
            found = [fitted.spans(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array([rows(f[i]) for f in found], _SPANS) for i in (0, 1)],
                                             ["fixed", "all"])

    return find


def redactor(spark: SparkSession, model: SpanModel) -> Callable[[Column], Column]:
    """A column function that puts ``<kind>`` in place of every span; null stays null."""
    weights = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = SpanModel(weights.value)

        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for kind, a, b in fitted.spans(text)[1] if text else []:
                if a >= at:
                    parts += [text[at:a], f"<{kind}>"]
                at = max(at, b)
            return "".join(parts) + text[at:] if parts else text

        for texts in batches:
            yield pa.array([clean(t.as_py()) for t in texts], pa.string())

    return redact
