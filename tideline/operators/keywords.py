"""Words that set a text apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.aggregates import top_ranked
from tideline.session import materialize


def keywords(lines: DataFrame, file: str, text: str, most: int = 10) -> DataFrame:
    """``(file, rank, word, occurrences, score)``: the ``most`` words of each file that score highest.

    Words stand between spaces and tabs.  A word that occurs n times in a file and stands in f of F files scores
    n * ln(F / f) there, to six decimals; words that score nothing are left out, and ties go by the word.
    """
    files = lines.select(file).distinct().count()
    words = lines.select(file, F.explode(F.split(text, "[ \t]+")).alias("word")).where("word <> ''")
    counts = materialize(words.groupBy(file, "word").agg(F.count(F.lit(1)).alias("occurrences")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") < files)
    scored = (counts.join(spread, "word")
              .withColumn("score", F.round(F.col("occurrences") * F.ln(F.lit(files) / F.col("_files")), 6))
              .where(F.col("score") > 0))
    ranked = top_ranked(scored, [file], [F.desc("score"), F.asc("word")], most)
    return ranked.select(file, "rank", "word", "occurrences", "score")
