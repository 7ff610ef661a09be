"""Test latent retrieval against dense linear algebra, and leak detection on synthetic documents."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.llm import queries
from candleworks.llm.alignment import lcs_length
from candleworks.llm.decontamination import LeakSettings, drop_leaks, find_leaks
from candleworks.llm.inputs import read_table
from candleworks.llm.latent import TERM_TYPE, Passages, fit_latent_space
from tests.llm.corpora import collect_by_id, documents, generate_text, words
from tests.support import make_dataframe

BENCHMARK_ITEMS = [words(("item", i), 20 + i % 30) for i in range(60)]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_dataframe(
        spark,
        "item_id long, text string",
        [(i, " ".join(item)) for i, item in enumerate(items)],
    )


def make_contaminated_text(seed, passage):
    return " ".join(
        [
            generate_text((seed, "before"), 30 + seed),
            *passage,
            generate_text((seed, "after"), 40),
        ]
    )


def find_leaked_items(spark, texts, items_df, **options):
    report_df = find_leaks(documents(spark, texts), items_df, LeakSettings(**options))
    return [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_by_id(report_df, "leaks")
    ]


def perturb_item(item, seed):
    """Replace every fifth word and swap the first two, preserving the trailing answer."""
    perturbed = [
        f"other{seed}x{i}" if i % 5 == 2 and i < len(item) - 6 else word
        for i, word in enumerate(item)
    ]
    perturbed[0], perturbed[1] = perturbed[1], perturbed[0]
    return perturbed


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_dynamic_programming(pattern, text):
    table = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, a in enumerate(pattern):
        for j, b in enumerate(text):
            table[i + 1, j + 1] = (
                table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
            )
    assert lcs_length(pattern, text) == table[-1, -1]


def test_passage_products_match_dense_count_matrix():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 20, size).astype(TERM_TYPE) for size in (0, 3, 8, 9, 700)]
    passages = Passages(texts, 4, 20)
    windows = [
        texts[i][start : start + 8]
        for i, start in zip(passages.owner, passages.first_word)
    ]
    counts = np.array(
        [np.bincount(window[window > 0], minlength=20) for window in windows]
    )
    right = rng.normal(size=(20, 3))
    left = rng.normal(size=(len(counts), 3))
    total = np.zeros((20, 3))
    right[0] = 0
    passages.add_transposed_times(total, left)
    assert passages.times(right) == pytest.approx(counts @ right, abs=1e-4)
    assert total == pytest.approx(counts.T @ left, abs=1e-3)


def test_randomized_svd_spans_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    texts = [
        (1 + 10 * (i % 4) + rng.integers(0, 10, 16)).astype(TERM_TYPE)
        for i in range(200)
    ]
    corpus_df = make_dataframe(
        spark, "terms binary", [(terms.tobytes(),) for terms in texts]
    ).repartition(3)
    space = fit_latent_space(
        corpus_df, Passages(texts, 8, 41), width=41, rank=4, corpus_passes=3
    )
    counts = np.array([np.bincount(terms, minlength=41) for terms in texts])
    assert space.idf[1:] == pytest.approx(
        np.log(202 / ((counts > 0).sum(axis=0) + 0.5))[1:], rel=1e-5
    )
    exact_vectors = np.linalg.svd(counts * space.idf).Vh[:4, 1:]
    assert np.linalg.svd(
        exact_vectors @ (space.projection[1:] / space.idf[1:, None])
    ).S == pytest.approx(1, abs=1e-3)


def test_detects_copies_at_any_offset_without_false_positives(spark):
    contaminated = [
        make_contaminated_text(
            i, [word.upper() + "," for word in item] if i % 2 else item
        )
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean = [None, "", *(generate_text(("clean", i), 400) for i in range(200))]
    leaked_ids = find_leaked_items(spark, contaminated + clean, benchmark(spark))
    assert leaked_ids == [[i] for i in range(len(BENCHMARK_ITEMS))] + [[]] * len(clean)


def test_flags_paraphrase_only_when_answer_is_present(spark):
    with_answer = [
        make_contaminated_text(i, perturb_item(item, i))
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    without_answer = [
        make_contaminated_text(i, perturb_item(item, i)[:-6])
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    reversed_order = [
        make_contaminated_text(i, item[::-1]) for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    leaked_ids = find_leaked_items(
        spark, with_answer + without_answer + reversed_order, benchmark(spark)
    )
    assert leaked_ids == [[i] for i in range(len(BENCHMARK_ITEMS))] + [[]] * 2 * len(
        BENCHMARK_ITEMS
    )


def test_answer_column_overrides_trailing_words(spark):
    question = words("question", 30)
    answer = "forty two"
    items_df = make_dataframe(
        spark,
        "item_id long, text string, answer string",
        [(7, " ".join(question), answer)],
    )
    texts = [
        make_contaminated_text(0, [*perturb_item(question, 0), suffix])
        for suffix in (answer, "no idea")
    ]
    assert (
        find_leaked_items(
            spark, texts + [generate_text(i, 300) for i in range(50)], items_df
        )
        == [[7]] + [[]] * 51
    )


def test_detects_excerpt_of_long_item_at_end_of_long_text(spark):
    item = words("long item", 400)
    texts = [
        generate_text(0, 200_000) + " " + " ".join(item[100:130]),
        *(generate_text(i, 300) for i in range(1, 50)),
    ]
    assert (
        find_leaked_items(spark, texts, benchmark(spark, [item])) == [[0]] + [[]] * 49
    )


def test_detects_leaks_when_vocabulary_exceeds_max_columns(spark):
    texts = [make_contaminated_text(i, item) for i, item in enumerate(BENCHMARK_ITEMS)]
    assert find_leaked_items(spark, texts, benchmark(spark), max_columns=512) == [
        [i] for i in range(len(BENCHMARK_ITEMS))
    ]


def test_detects_verbatim_leaks_regardless_of_cosine_similarity(spark):
    items = [
        *BENCHMARK_ITEMS,
        words("short", 5),
        words("longer", 12),
        BENCHMARK_ITEMS[0][:16] + words("twin", 20),
    ]
    excerpts = [
        make_contaminated_text(i, item[3:16]) for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    full_copies = [" ".join(items[60]), make_contaminated_text(0, items[61])]
    # The last two texts would match only if an excerpt could cross a document boundary.
    too_short = [
        " ".join(part)
        for part in (
            BENCHMARK_ITEMS[29][:12],
            BENCHMARK_ITEMS[28][:7],
            BENCHMARK_ITEMS[28][7:14],
        )
    ]
    corpus_df = documents(
        spark, excerpts + full_copies + too_short, partitions=1
    ).sortWithinPartitions("doc_id")
    report_df = find_leaks(
        corpus_df, benchmark(spark, items), LeakSettings(min_cosine=2)
    )
    leaked_ids = [
        [leak["item_id"] for leak in leaks]
        for leaks in collect_by_id(report_df, "leaks")
    ]
    assert leaked_ids == [[0, 62], *([i] for i in range(1, 62)), [], [], []]


def test_maintains_recall_with_thousands_of_items(spark):
    items = [words(("many", i), 15 + i % 30) for i in range(2000)]
    sampled_ids = range(0, 2000, 13)
    verbatim = [make_contaminated_text(i % 32, items[i][1:14]) for i in sampled_ids]
    perturbed = [
        make_contaminated_text(i % 32, perturb_item(items[i], i)) for i in sampled_ids
    ]
    leaked_ids = find_leaked_items(spark, verbatim + perturbed, benchmark(spark, items))
    assert leaked_ids[: len(sampled_ids)] == [[i] for i in sampled_ids]
    assert sum(
        leaks == [i] for i, leaks in zip(sampled_ids, leaked_ids[len(sampled_ids) :])
    ) >= 0.98 * len(sampled_ids)


def test_handles_duplicate_null_and_empty_items(spark):
    text = " ".join(BENCHMARK_ITEMS[0])
    rows = [(1, text), (1, text), (None, text), (2, None), (3, "..."), (4, "")]
    items_df = make_dataframe(spark, "item_id long, text string", rows)
    assert find_leaked_items(spark, [text, "..."], items_df) == [[None, 1], []]
    assert find_leaked_items(spark, [text], items_df.limit(0)) == [[]]


def test_searches_large_benchmark_in_chunks(spark):
    texts = [
        make_contaminated_text(i, BENCHMARK_ITEMS[i] + BENCHMARK_ITEMS[i + 30])
        for i in range(30)
    ] + [generate_text("clean", 300)]
    expected = [[i, i + 30] for i in range(30)] + [[]]
    assert (
        find_leaked_items(spark, texts, benchmark(spark), part_bytes=8000) == expected
    )
    clean_df = drop_leaks(
        documents(spark, texts), benchmark(spark), LeakSettings(part_bytes=16000)
    )
    assert collect_by_id(clean_df, "text") == texts[30:]


def test_detects_all_brute_force_matches_in_sample_corpus(spark, large_sample_dir):
    def extract_ngrams(text, n):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(n))))

    items = [
        row.text for row in read_table(spark, large_sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, large_sample_dir, "documents").collect()
    }
    item_ngrams = set().union(*(extract_ngrams(item, 13) for item in items))
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not item_ngrams.isdisjoint(extract_ngrams(text, 13))
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, large_sample_dir)
        .where("contaminated")
        .collect()
    }
    assert expected_ids and flagged_ids >= expected_ids
    assert len(flagged_ids - expected_ids) <= 0.001 * len(texts)
