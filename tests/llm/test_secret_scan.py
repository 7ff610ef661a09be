"""Test secret scanning against Python regular expressions, and the Markov models on held-out strings.

All credentials in this file are fake.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from itertools import product

import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.inputs import read_table
from candleworks.llm.markov import (
    ALPHABET,
    build_labelled_samples,
    train_randomness_model,
)
from candleworks.llm.secret_scan import SecretScanner
from tests.llm.corpora import collect_by_id, documents, generate_text
from tests.support import make_dataframe, physical_plan, collect_sorted_rows

IDENTIFIERS = [
    "getElementsByTagNameAndClass",
    "AbstractSingletonProxyFactoryBean",
    "maximum_number_of_retries_allowed",
    "DEFAULT_CONNECTION_TIMEOUT_SECONDS",
    "usr/local/share/documentation",
    "state-of-the-art-language-models",
    "internationalization",
    "convert_utf8_to_base64_string",
]


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return SecretScanner(
        train_randomness_model(
            build_labelled_samples(read_table(spark, sample_dir, "documents"))
        )
    )


def by_pattern(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, scanner, texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_by_id(scanner.scan(documents(spark, texts)), "spans")
    ]


def test_pattern_spans_match_python_regex(spark, scanner):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "api_key",
        "token",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["abc", "AKIA", "0123456789AB", "0a1b2c3d4e5f"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(200)),
    ]
    texts += [
        "token=abcde",
        "token=abcdef",
        "f" * 23,
        "f" * 24,
        "AKIA" + "7" * 15,
        "AKIA" + "7" * 24,
    ]
    texts += ["token=" + "f" * 24, "token=AKIA" + "7" * 16]
    findings = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_spans(spark, scanner, texts)
    ]
    assert findings == list(map(by_pattern, texts))


def test_detects_and_redacts_all_secrets_in_long_text(spark, scanner):
    text = "é token=abcdef " * 20_000
    assert scan_spans(spark, scanner, [text]) == [by_pattern(text)]
    assert collect_by_id(
        scanner.redact_documents(documents(spark, [text])), "text"
    ) == ["é token=[REDACTED] " * 20_000]


def test_distinguishes_random_keys_from_identifiers(spark, scanner):
    rng = random.Random(1)
    alphabets = [
        ALPHABET[:-2],
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    findings = scan_spans(
        spark, scanner, [f"use {token} here" for token in IDENTIFIERS + keys]
    )
    assert findings[: len(IDENTIFIERS)] == [[]] * len(IDENTIFIERS)
    assert sum(("random", 4, 36) in spans for spans in findings) >= 0.97 * len(keys)


@pytest.mark.parametrize("length", [12, 16, 19])
def test_detects_short_random_keys(spark, scanner, length):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(300)
    ]
    findings = scan_spans(spark, scanner, [f"Bearer {key}" for key in keys])
    assert findings.count([("random", 7, 7 + length)]) >= 0.9 * len(keys)


def test_redacts_short_key_but_not_identifiers_or_timestamps(spark, scanner):
    clean_text = "getElementById XMLHttpRequest MAX_BUFFER_SIZE x86_64-linux-gnu acknowledgement 2024-01-15T10:30:00"
    # The key is a fake test credential.
    redacted_df = scanner.redact_documents(
        documents(spark, [f"pwd=q7Zk2VxR9mWb4JtY {clean_text}"])
    )
    assert collect_by_id(redacted_df, "text") == [f"pwd=[REDACTED] {clean_text}"]


def test_score_is_mean_transition_log_ratio(spark):
    rows = [
        ("ab" * 500, True),
        ("aa" * 500, False),
        (None, True),
        ("ba" * 500, None),
        ("a é", True),
    ]
    model = train_randomness_model(
        make_dataframe(spark, "sample string, is_random boolean", rows)
    )
    log_ratios = dict(zip(product(ALPHABET, repeat=2), model.log_ratios, strict=True))
    ab = log_ratios["a", "b"]
    aa = log_ratios["a", "a"]
    ba = log_ratios["b", "a"]
    assert ab > 0 > aa
    scores = collect_by_id(
        documents(spark, ["aaba", "a", "", None]).withColumn(
            "score", model.score(F.col("text"))
        ),
        "score",
    )
    assert scores == [pytest.approx((aa + ab + ba) / 3), 0, 0, None]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark, scanner):
    clean_text = generate_text(0, 50)
    rows = [
        (0, f"😀 secret = {'ab12' * 8}, then AKIA{'Q7' * 8}", 0),
        (1, clean_text, -1),
        (2, None, None),
        (3, "", 0),
    ]
    redacted_df = scanner.redact_documents(
        make_dataframe(
            spark, "doc_id long, text string, n_chars long", rows
        ).repartition(2)
    )
    assert collect_sorted_rows(redacted_df) == [
        (0, "😀 secret = [REDACTED], then [REDACTED]", 38),
        *rows[1:],
    ]
    assert not re.search("Python|Pandas|Arrow", physical_plan(redacted_df))


def test_sample_corpus_findings_match_python_regex(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rows = (
        queries.secret_findings(spark, sample_dir).join(corpus_df, "doc_id").collect()
    )
    assert len(rows) == corpus_df.count() and any(row.spans for row in rows)
    for row in rows:
        spans = by_pattern(row.text, whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_assignment_findings_span_name_through_end_of_value(spark, tmp_path):
    # These are fake test credentials.
    cases = [
        (None, 0, 0, 0, ""),
        ("password = abcde", 0, 0, 0, ""),
        ("token=abcdef", 1, 0, 0, "assign:0:12"),
        ('😀é {"API_Key" : "abc.def"}', 1, 0, 0, "assign:5:24"),
        ("my_secret='" + "f" * 24 + "'", 1, 0, 1, "assign:3:35,hex:11:35"),
        (
            "passwd:AKIA" + "Q" * 16 + " token=abcdef",
            2,
            1,
            0,
            "assign:0:27,access:7:27,assign:28:40",
        ),
        ("0" * 23 + "apikey=abcdef", 1, 0, 1, "hex:0:24,assign:23:36"),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (_, *counts, expected_spans) in zip(rows, cases, strict=True):
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random:")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
