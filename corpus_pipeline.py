"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the directory of the corpus tables, which supply labels and benchmark items. Every stage except the
last preserves the columns of ``docs``, including extra columns with any name. Stage logic depends only
on ``doc_id`` and ``text``, and every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.decontamination import drop_leaks
from candleworks.llm.inputs import read_table
from candleworks.llm.markov import build_labelled_samples, train_randomness_model
from candleworks.llm.packing import pack_best_fit
from candleworks.llm.quality import train_quality_model
from candleworks.llm.secret_scan import SecretScanner
from candleworks.llm.simhash import SimHash
from candleworks.llm.tokens import token_pieces
from candleworks.scratch import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents.

    Each row is classified independently on its full text. Null text is treated as empty.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are reduced to one.
    Texts with no words, including nulls, form a single cluster.
    """
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item anywhere in their text. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept; null texts and texts without secrets are unchanged."""
    return SecretScanner(
        train_randomness_model(build_labelled_samples(docs))
    ).redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids``, their checksum and its position in a packed sequence.

    Every row is a separate document regardless of its id. Null or empty text yields only the end-of-document token.
    """
    return pack_best_fit(token_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
