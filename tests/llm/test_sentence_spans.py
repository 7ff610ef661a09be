"""Test span deduplication on worked examples and against a sequential reference implementation."""

from __future__ import annotations

import random

from candleworks.llm import queries
from candleworks.llm.inputs import read_table
from candleworks.llm.sentence_spans import SentenceSpans
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    make_documents_with_ids,
    words,
)
from tests.support import collect_sorted_rows


def cleaned(spark, texts):
    return collect_by_id(
        SentenceSpans().remove_repeats(documents(spark, texts)), "text"
    )


def test_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    sentence_pool = [f"Ünï {generate_text(i, 5)}" for i in range(7)]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(150)]
    seen, expected = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        if len(sentences) < 3:
            duplicate_indices |= {0, 1} if tuple(sentences) in seen else set()
            seen.add(tuple(sentences))
        for i in range(len(sentences) - 2):
            span = tuple(sentences[i : i + 3])
            duplicate_indices |= {i, i + 1, i + 2} if span in seen else set()
            seen.add(span)
        expected.append(
            "".join(
                f"{sentence} "
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    assert (
        cleaned(
            spark,
            ["".join(f"{sentence} " for sentence in sentences) for sentences in corpus],
        )
        == expected
    )


def test_keeps_first_occurrence_ignoring_case_and_whitespace(spark):
    passage = generate_text("passage", 56)
    unique_texts = [generate_text(i, 16) for i in range(4)]
    reformatted = passage.upper().replace(". ", ".\n").replace(" ", "  ")
    texts = [
        f"{unique_texts[0]} {passage} {unique_texts[1]}",
        f"{unique_texts[2]}\n{reformatted}\n{unique_texts[3]}",
    ]
    result_df = SentenceSpans().remove_repeats(documents(spark, texts))
    assert collect_sorted_rows(result_df) == [
        (0, texts[0], 0, 0),
        (1, f"{unique_texts[2]}\n{unique_texts[3]}", 1, len(reformatted) + 1),
    ]


def test_removes_duplicate_passage_within_document(spark):
    passage = generate_text("passage", 24)
    filler = generate_text("between", 8)
    assert cleaned(spark, [f"{passage} {filler} {passage}"]) == [f"{passage} {filler} "]


def test_deduplicates_long_sentence_but_not_short_phrases(spark):
    long_sentence = generate_text("long", 60, sentence_words=60)
    phrases = "Yes. No. Thank you. Good night."
    texts = [
        f"{generate_text(i, 16)}\n{long_sentence}\n{generate_text(-i, 16)} {phrases}"
        for i in (1, 2)
    ]
    assert cleaned(spark, texts) == [
        texts[0],
        texts[1].replace(f"{long_sentence}\n", ""),
    ]


def test_removes_duplicates_not_aligned_to_sentence_boundaries(spark):
    def generate_phrase(seed, count):
        return " ".join(words(seed, count))

    passages = [
        (
            generate_phrase(i, 50)
            if i % 2
            else f"{generate_phrase(i, 25)}. {generate_phrase(-i, 25)}"
        )
        for i in range(1, 40)
    ]
    contexts = [
        [
            (generate_phrase((variant, i), i), generate_phrase((i, variant), 30))
            for i in range(1, 40)
        ]
        for variant in "ab"
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for pairs in contexts
        for passage, (prefix, suffix) in zip(passages, pairs)
    ]
    actual = cleaned(spark, texts)
    assert actual[:39] == texts[:39]
    for text, deduplicated, (prefix, suffix) in zip(
        texts[39:], actual[39:], contexts[1]
    ):
        assert (
            deduplicated.startswith(prefix)
            and deduplicated.endswith(suffix)
            and len(deduplicated.split()) <= len(text.split()) - 40
        )


def test_empties_duplicates_except_rows_with_lowest_non_null_id(spark):
    text = generate_text("copied", 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (3, text),
        (3, text),
        (4, None),
        (6, ""),
    ]
    result_df = (
        SentenceSpans()
        .remove_repeats(make_documents_with_ids(spark, rows))
        .select("doc_id", "text")
    )
    assert collect_sorted_rows(result_df) == [
        (None, ""),
        (3, text),
        (3, text),
        (4, None),
        (5, ""),
        (5, ""),
        (6, ""),
    ]


def test_deduplicates_texts_shorter_than_one_span(spark):
    short_texts = [
        "Hello",
        generate_text("three", 11, sentence_words=4),
        generate_text("two", 18, sentence_words=9),
    ]
    duplicates = [text.upper().replace(" ", "\n") for text in short_texts]
    unaffected = [
        f"{short_texts[1]} More.",
        f"{generate_text('host', 24)} {short_texts[1]}",
        " ",
        " ",
    ]
    result_df = SentenceSpans().remove_repeats(
        documents(spark, short_texts + duplicates + unaffected)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df.where("doc_id BETWEEN 3 AND 5"))
    ] == [("", 1, len(t)) for t in duplicates]
    assert collect_by_id(result_df, "text") == [*short_texts, "", "", "", *unaffected]


def test_keeps_one_occurrence_of_high_frequency_passage(spark):
    passage = generate_text("frequent", 24)
    unique_texts = [generate_text(i, 24) for i in range(6000)]
    actual = cleaned(spark, [f"{passage} {text}" for text in unique_texts])
    assert actual == [f"{passage} {unique_texts[0]}", *unique_texts[1:]]


def test_removes_long_cross_document_duplicates_from_sample_corpus(spark, sample_dir):
    def find_docs_with_duplicates(texts):
        seen, doc_indices = set(), set()
        for doc_index, text in enumerate(texts):
            tokens = text.split()
            ngram_hashes = {
                hash(tuple(tokens[start : start + 50]))
                for start in range(len(tokens) - 49)
            }
            doc_indices |= set() if seen.isdisjoint(ngram_hashes) else {doc_index}
            seen |= ngram_hashes
        return doc_indices

    assert find_docs_with_duplicates(
        collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    )
    assert not find_docs_with_duplicates(
        collect_by_id(queries.texts_without_repeats(spark, sample_dir), "text")
    )
