"""Small document tables for the tests, made up here."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tos", "vu", "ash", "el", "dro", "pin"]


def prose(seed: int, words: int) -> str:
    """Made-up prose: reproducible, and unlike any other seed's."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


#: Rows that real tables hold now and then: nulls, repeats, empty, blank and very long texts.
ODD = [(None, prose(1, 30)), (3, None), (3, None), (4, ""), (5, " \t\n"), (6, "one"), (7, prose(2, 30_000)),
       (8, "x" * 300_000), (9, "Ünïcode straße 日志 " * 9), (9, "Ünïcode straße 日志 " * 9), (10, "a | b || c <|endoftext|> '|'")]

SCHEMA = "doc_id bigint, text string, score string, start int, length string, row string"


def table(spark, rows):
    """A documents table with extra columns whose names operators might want for themselves."""
    return spark.createDataFrame([(i, t, "s", 1, "l", "r") for i, t in rows], SCHEMA)
