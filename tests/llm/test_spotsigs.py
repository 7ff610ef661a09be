"""Tests for SpotSigs signatures and near-duplicate matching against a brute-force Python reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.inputs import read_table
from candleworks.llm.spotsigs import SpotSigs, pruned_jaccard
from tests.llm.corpora import (
    collect_by_id,
    documents,
    least_reachable,
    generate_text,
    words,
)
from tests.support import make_dataframe, physical_plan


def chains(text, spots=SpotSigs()):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = [
        i for i, token in enumerate(tokens) if token in spots.anchors
    ] or range(len(tokens))

    def build_chain(start):
        content_tokens = (
            tokens[i]
            for i in range(start + 1, len(tokens))
            if tokens[i] not in spots.anchors
        )
        next_tokens = [
            next(content_tokens, None)
            for _ in range(spots.chain_length * spots.spot_distance)
        ]
        return (
            tokens[start],
            *next_tokens[spots.spot_distance - 1 :: spots.spot_distance],
        )

    return set(map(build_chain, anchor_positions))


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def cluster_by_similarity(texts, threshold):
    signatures = list(map(chains, texts))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(signatures)), 2)
        if not signatures[a].isdisjoint(signatures[b]) or not signatures[a]
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if jaccard(signatures[a], signatures[b]) >= threshold
    ]
    return list(least_reachable(range(len(signatures)), edges).values())


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(("the", "of"), chain_length=3, spot_distance=2)]
)
def test_signature_overlaps_match_reference_implementation(spark, spots):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["The", "of", "cat,", "DOG", "émeu", "7"], k=size))
        for size in range(40)
    ]
    texts += [None, "...", "no anchor here", "the", "the the the"]
    actual = list(
        map(
            set,
            collect_by_id(
                documents(spark, texts).withColumn(
                    "set", spots.signatures(F.col("text"))
                ),
                "set",
            ),
        )
    )
    expected = [chains(text, spots) for text in texts]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


def test_signatures_ignore_navigation_boilerplate(spark):
    article = generate_text(0, 100) + " Final words."
    documents_df = documents(
        spark, [article, f"Home | News | Login\n{article}\nContact | Privacy"]
    )
    signatures_df = documents_df.withColumn("set", SpotSigs().signatures(F.col("text")))
    article_signatures, page_signatures = collect_by_id(signatures_df, "set")
    assert article_signatures == page_signatures != []
    assert not re.search("Python|Pandas|Arrow", physical_plan(signatures_df))


def test_pruned_jaccard_skips_only_pairs_below_threshold(spark):
    sizes = [(small, large) for large in range(31) for small in range(large + 1)]
    rows = [
        (i, list(range(small)), list(range(large)))
        for i, (small, large) in enumerate(sizes)
    ]
    pairs_df = make_dataframe(spark, "doc_id long, a array<long>, b array<long>", rows)
    actual = collect_by_id(
        pairs_df.withColumn("near", pruned_jaccard(F.col("a"), F.col("b"), 0.8)), "near"
    )
    exact_similarities = [small / large if large else 1.0 for small, large in sizes]
    assert actual == [value if value >= 0.8 else 0 for value in exact_similarities]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_near_duplicate_clusters_match_brute_force(spark, threshold):
    rng, texts = random.Random(1), [None, "", "..."]
    for seed in range(12):
        tokens = words(seed, 40 + 15 * seed)
        for _ in range(60 if seed == 0 else 6):
            for i in rng.sample(range(len(tokens)), rng.choice([0, 1, 3, 9])):
                tokens[i] = words(rng.random(), 1)[0]
            texts.append(" ".join(tokens) + " is a shared footer of all pages")
    expected = cluster_by_similarity(texts, threshold)
    assert 12 < len(set(expected)) < len(texts)
    assert (
        collect_by_id(
            SpotSigs().near_duplicates(documents(spark, texts), threshold), "class_id"
        )
        == expected
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    assert collect_by_id(
        queries.spot_signature_classes(spark, sample_dir), "class_id"
    ) == cluster_by_similarity(texts, 0.8)
