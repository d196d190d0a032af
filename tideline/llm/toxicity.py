"""Toxic text: a linear classifier over character n-grams."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from tideline.llm.features import character_ngrams
from tideline.llm.linear import fit_classifier, scorer


def toxicity_scorer(documents: DataFrame, labels: DataFrame, sizes: tuple[int, ...] = (5,), bits: int = 18,
                    cost: float = 3.0, max_rows: int = 8000) -> Callable[[Column], Column]:
    """Learn which texts are toxic and return a column function that scores a text from 0 (clean) to 1 (toxic).

    Features are the byte n-grams that a text holds, each scaled by how much likelier toxic texts are to hold
    it (the naive Bayes log-count ratio).  ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``
    and ``toxic`` (0 or 1; nulls are passed over); at most ``max_rows`` labelled rows are used,
    and none with a text of over 100,000 characters.  Null texts
    count as empty; an empty text gets a score like any other, repeated rows get equal scores, and long texts are scored whole.
    """
    buckets = partial(character_ngrams, sizes=sizes, bits=bits)
    return scorer(documents.sparkSession,
                  fit_classifier(documents, labels, "toxic", buckets, bits, cost, max_rows=max_rows))
