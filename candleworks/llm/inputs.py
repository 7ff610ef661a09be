"""Schemas and reader for the corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
