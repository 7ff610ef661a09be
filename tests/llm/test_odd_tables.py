"""Test every document operator and pipeline stage on edge-case rows and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candleworks.llm.decontamination import find_leaks
from candleworks.llm.inputs import CORPUS_SCHEMAS
from candleworks.llm.language import train_language_model
from candleworks.llm.licenses import LicenseIndex
from candleworks.llm.markov import build_labelled_samples, train_randomness_model
from candleworks.llm.packing import pack_best_fit
from candleworks.llm.quality import train_quality_model
from candleworks.llm.secret_scan import SecretScanner
from candleworks.llm.sentence_spans import SentenceSpans
from candleworks.llm.simhash import SimHash
from candleworks.llm.spotsigs import SpotSigs
from candleworks.llm.tokens import token_pieces
from corpus_pipeline import STAGES
from tests.llm.corpora import generate_text
from tests.support import make_dataframe, collect_sorted_rows

# Input column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = """
    key _key fingerprint group component_id root node a b rank hash spans kept cut cleaned signatures terms leaks _leaks
    quality features score scan length piece offset sequence_id _number _redacted sample words count
    _right_0 again dotted.name
""".split()

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, generate_text("no id", 60), "en", "web", 1),
    (1, None, "en", "web", 0),
    (2, "", None, "web", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, "\x00😀\u0301 漢字", "de", "web", None),
    *[(5, generate_text("repeated", 60), "en", "web", 1)] * 2,
    (5, generate_text("same id", 60), "en", "web", 1),
    (6, generate_text("long", 200_000), "en", "web", 1),
    (7, "x" * 1_500_000, "de", "web", 1),
    (-(2**63), generate_text("least id", 60), "en", "web", 1),
    (2**63 - 1, generate_text("greatest id", 60), "en", "web", 1),
]

OPERATORS = {
    "language": lambda docs: docs.select(
        "doc_id", train_language_model(docs).predict(F.col("text"))
    ),
    "quality": lambda docs: docs.select(
        "doc_id",
        train_quality_model(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
        ).score(F.col("text")),
    ),
    "decontamination": lambda docs: find_leaks(
        docs, docs.where("doc_id < 6").selectExpr("doc_id AS item_id", "text")
    ),
    "packing": lambda docs: pack_best_fit(token_pieces(docs)).where("piece = 0"),
    "licenses": lambda docs: LicenseIndex(docs).scan(docs),
    "spot signatures": lambda docs: SpotSigs().near_duplicates(docs),
    "sentence spans": lambda docs: SentenceSpans().remove_repeats(docs),
    "simhash": lambda docs: SimHash().groups(docs),
    "secrets": lambda docs: SecretScanner(
        train_randomness_model(build_labelled_samples(docs))
    ).scan(docs),
}


@pytest.fixture(
    scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"]
)
def table(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    # The invalid UTF-8 bytes are synthetic test data.
    df = make_dataframe(spark, CORPUS_SCHEMAS["documents"], request.param)
    df = df.union(
        df.where("doc_id = 4").withColumn(
            "text", F.lit(b"not \xff\xc3 UTF-8").cast("string")
        )
    )
    df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_doc_ids(df):
    return Counter(df.toArrow()["doc_id"].to_pylist())


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(table, name):
    assert count_doc_ids(OPERATORS[name](table)) == count_doc_ids(table)


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stage_preserves_schema_and_passthrough_columns(spark, sample_dir, table, name):
    result_df = dict(STAGES)[name](spark, table, sample_dir)
    assert result_df.dtypes == table.dtypes
    assert Counter(collect_sorted_rows(result_df.drop("text", "n_chars"))) <= Counter(
        collect_sorted_rows(table.drop("text", "n_chars"))
    )
    assert count_doc_ids(result_df) <= count_doc_ids(table)


def test_final_stage_packs_every_row(spark, sample_dir, table):
    _, pack = STAGES[-1]
    assert count_doc_ids(
        pack(spark, table, sample_dir).where("piece = 0 AND sequence_id IS NOT NULL")
    ) == count_doc_ids(table)
