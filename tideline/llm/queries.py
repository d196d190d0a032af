"""The operators of this subpackage applied to whole tables, with the parameters they run with in production.

Every function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontaminate import benchmark_passages
from tideline.llm.embeddings import linked_vectors
from tideline.llm.importance import resampled
from tideline.llm.licenses import license_mentions
from tideline.llm.packing import crc32, pack_documents
from tideline.llm.personal_data import learn_spans, span_finder
from tideline.llm.quality import quality_scorer
from tideline.llm.secrets import findings_known_by_form, judged_secrets, secret_candidates
from tideline.llm.simhash import near_duplicates
from tideline.llm.token_files import decoded_ids, new_token_path, read_token_files, write_token_files
from tideline.llm.tokens import tokenizer_path
from tideline.llm.toxicity import toxicity_scorer
from tideline.session import materialize
from tideline.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Whether a document belongs to the fifth whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with the share they hold and the matching passages."""
    return benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: each document's place, size and checksum."""
    path = new_token_path(spark)
    write_token_files(read(spark, data_dir, "documents"), tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                crc32(decoded_ids("codes")).alias("ids_crc32"))


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learnt from the labels outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    score = toxicity_scorer(documents, read(spark, data_dir, "labels").where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from the labels outside the held-out fifth."""
    documents = read(spark, data_dir, "documents")
    score = quality_scorer(documents, read(spark, data_dir, "labels").where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens: where each piece went, and its checksum."""
    return (pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at four differing bits or fewer."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label at a cosine of 0.93 or more."""
    return linked_vectors(read(spark, data_dir, "embeddings"))


def _listed(spans: str) -> Column:
    """Spans as text: kind, start and end of each."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, a checksum of the fixed patterns' spans, and all spans."""
    documents = read(spark, data_dir, "documents")
    find = span_finder(spark, learn_spans(documents))
    found = documents.select("doc_id", find(F.col("text")).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans.fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(_listed("spans.fixed"), 256).alias("base_sha256"), _listed("spans.all").alias("spans"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license statements in every document: phrases by word, and the labels of all signature rules."""
    found = license_mentions(read(spark, data_dir, "documents"))
    phrases, words = F.col("phrases.label"), F.col("phrases.word")

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(phrases).alias("base_labels"),
        labels(F.concat(phrases, F.col("detections.label"))).alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("detections.confidence"), F.transform(phrases, lambda _: F.lit(0.9)))),
                   F.lit(0.0)).alias("score"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the documents that look like credentials, and judge which ones are.

    The forest learns from the findings whose form settles what they are.
    """
    candidates = materialize(secret_candidates(read(spark, data_dir, "documents"), path="source"))
    return judged_secrets(candidates, findings_known_by_form(candidates))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those worded like the benchmark being likelier to be drawn."""
    return resampled(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
