"""A raw corpus made ready for training, in stages that each read what the one before kept.

``STAGES`` lists the stages in order; each takes the session, the documents and the folder of the other tables.
All but the last return documents with the columns that came in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontaminate import without_benchmark
from tideline.llm.packing import pack_documents
from tideline.llm.personal_data import learn_spans, redactor
from tideline.llm.quality import quality_scorer
from tideline.llm.simhash import one_of_each_group
from tideline.llm.tokens import tokenizer_path
from tideline.session import shared_folder
from tideline.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3; it learns from the labels of those that came in."""
    score = quality_scorer(docs, _table(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) >= 0.3)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (four-word shingles, four differing bits)."""
    return one_of_each_group(docs, shingle=4, distance=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, _table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    redacted = docs.withColumn("text", redactor(spark, learn_spans(docs))(F.col("text")))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece, with its token ids."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each stage keeps is written to the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
