"""Text quality: naive Bayes support vectors over word n-grams."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from tideline.llm.features import word_ngrams
from tideline.llm.linear import fit_classifier, scorer


def quality_scorer(documents: DataFrame, labels: DataFrame, longest: int = 3, bits: int = 20, cost: float = 3.0,
                   max_rows: int = 8000) -> Callable[[Column], Column]:
    """Learn text quality and return a column function that scores a text from 0 (junk) to 1 (good).

    Word n-gram indicators are scaled by the log-count ratio of the two classes, then a linear hinge-loss
    model is fitted by dual coordinate descent.  ``documents`` has ``doc_id`` and ``text``, ``labels`` has
    ``doc_id`` and ``quality`` (0 or 1; nulls are passed over); at most ``max_rows`` labelled rows are used,
    and none with a text of over 100,000 characters.
    Null texts count as empty; an empty text gets a score like any other, repeated rows
    get equal scores, and long texts are scored whole.
    """
    buckets = partial(word_ngrams, longest=longest, bits=bits)
    return scorer(documents.sparkSession,
                  fit_classifier(documents, labels, "quality", buckets, bits, cost, max_rows=max_rows))
