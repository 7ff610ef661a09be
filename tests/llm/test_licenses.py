"""Test license scanning on synthetic notices and against a brute-force phrase search."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from candleworks.llm import queries
from candleworks.llm.inputs import read_table
from candleworks.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from candleworks.llm.licenses import LicenseIndex
from tests.llm.corpora import collect_by_id, documents, generate_text


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def base_places(text):
    tokens = tokenize_words(text)
    phrases = {phrase.label: tokenize_words(phrase.text) for phrase in BASE_PHRASES}
    candidates = product(range(len(tokens)), phrases)
    return [
        (i, label)
        for i, label in candidates
        if tokens[i : i + len(phrases[label])] == phrases[label]
    ]


def matches(spark, texts, *templates):
    corpus_df = documents(spark, texts)
    return collect_by_id(LicenseIndex(corpus_df, *templates).scan(corpus_df), "matches")


def labels(spark, texts):
    return [
        {match["label"] for match in doc_matches}
        for doc_matches in matches(spark, texts)
    ]


def test_finds_all_phrase_occurrences_within_document_boundaries(spark):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "apache LICENSE,",
        "version 2.0",
        "version",
    ]
    fragments += ["cc", "CC-BY", "nc", "ncé", "K"]
    texts = [
        None,
        "",
        "under the",
        "mit license",
        *(" ".join(rng.choices(fragments, k=300)) for _ in range(40)),
    ]
    actual = [
        [(match["start"], match["label"]) for match in doc_matches]
        for doc_matches in matches(spark, texts, BASE_PHRASES)
    ]
    assert actual == list(map(base_places, texts))
    assert {label for occurrences in actual for _, label in occurrences} == {
        "mit",
        "apache-2",
        "cc-by-nc",
    }


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(i, 20)}\n# {notice.text}\n{generate_text(-i, 20)}"
        for i, notice in enumerate(NOTICES)
    ]
    assert labels(spark, texts) == [{notice.label} for notice in NOTICES]


def test_edited_notice_matches_only_with_key_phrases(spark):
    notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    edited = notice.replace(
        "with or without", "whether with any or without any"
    ).replace("following", "next")
    negated = notice.replace("are permitted", "are not permitted")
    fragmented = f" {generate_text(0, 12)} ".join(notice.split(","))
    (match,), *other_matches = matches(spark, [edited, negated, fragmented])
    assert (match["label"], match["score"]) == ("bsd", pytest.approx(20 / 21))
    assert other_matches == [[], []]


def test_detects_notice_at_end_of_long_text(spark):
    assert labels(spark, [generate_text(0, 300_000) + " All rights reserved"]) == [
        {"all-rights-reserved"}
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        LicenseIndex(documents(spark, []), [LicenseTemplate("empty", "...")])


def test_sample_corpus_findings_match_brute_force(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    rows = (
        queries.license_findings(spark, sample_dir).join(corpus_df, "doc_id").collect()
    )
    assert len(rows) == corpus_df.count() and any(row.n_base for row in rows)
    for row in rows:
        occurrences = base_places(row.text)
        starts = [start for start, _ in occurrences]
        expected_labels = {label for _, label in occurrences}
        assert (row.n_words, row.n_base) == (
            len(tokenize_words(row.text)),
            len(occurrences),
        )
        assert row.base_labels == ",".join(sorted(expected_labels))
        assert (row.first_word, row.last_word) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert expected_labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
