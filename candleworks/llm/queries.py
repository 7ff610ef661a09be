"""Predefined queries that take ``(spark, data_dir)``. Each applies one operator to its entire input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.columns import assign_fold
from candleworks.llm.decontamination import find_leaks
from candleworks.llm.inputs import read_table
from candleworks.llm.language import train_language_model
from candleworks.llm.license_templates import BASE_PHRASES, NOTICES
from candleworks.llm.licenses import LicenseIndex
from candleworks.llm.markov import build_labelled_samples, train_randomness_model
from candleworks.llm.packing import pack_best_fit
from candleworks.llm.quality import MIN_SCORE, train_quality_model
from candleworks.llm.secret_scan import PATTERN_KINDS, SecretScanner
from candleworks.llm.sentence_spans import SentenceSpans
from candleworks.llm.simhash import SimHash
from candleworks.llm.spotsigs import SpotSigs
from candleworks.llm.tokens import token_pieces
from candleworks.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    label_pages_by_content,
    classify_urls,
)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = train_language_model(documents.where(~is_held_out))
    return documents.select(
        "doc_id", model.predict(F.col("text")).alias("best")
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best.lang").alias("lang_pred"),
        "best.score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4) == 2
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark items, and which ones."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares, with the count and positions of base phrase matches."""
    documents = read_table(spark, data_dir, "documents")
    scanned = LicenseIndex(documents, BASE_PHRASES + NOTICES).scan(documents)

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, by a similarity of 0.8 between sets of spot signatures."""
    return SpotSigs().near_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's cleaned text and how much was removed."""
    return SentenceSpans().remove_repeats(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by URL rule, falling back to the content labels of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, label_pages_by_content(pages), URL_RULES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document, with counts and a SHA-256 digest of the pattern-matched spans.

    A pattern's span covers its whole match, so an assignment's span starts at the key name.
    """
    documents = read_table(spark, data_dir, "documents")
    scanner = SecretScanner(train_randomness_model(build_labelled_samples(documents)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return scanner.scan(documents, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
