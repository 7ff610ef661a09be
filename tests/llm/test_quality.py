"""Test the boosted trees, text statistics and quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candleworks.llm import queries
from candleworks.llm.boosting import Booster
from candleworks.llm.columns import sample_training_rows
from candleworks.llm.inputs import read_table
from candleworks.llm.quality import compute_text_statistics, train_quality_model
from tests.llm.corpora import collect_by_id, documents, generate_text
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_two_feature_interaction():
    rows = np.random.default_rng(1).uniform(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    forest = Booster().fit(rows[:2000], labels[:2000])
    assert np.mean((forest.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(2).integers(0, 6, (200, 3)).astype(float)
    forest = Booster(trees=5, depth=3).fit(rows, (rows.sum(axis=1) > 7).astype(int))

    def predict_reference(row):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probability(rows) == pytest.approx(
        [predict_reference(row) for row in rows]
    )


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array([None, "Go go go go.\nÉté 42\n\nÉté 42", ""])
    )
    assert all(values[0] == values[2] == 0 for values in statistics.values())
    expected = {
        "characters": 27,
        "capitals": 3 / 27,
        "digits": 4 / 27,
        "words": 8,
        "sentence_ends": 1 / 8,
        "stutters": 2 / 8,
        "repeated_words": 4 / 8,
        "repeated_trigrams": 0,
        "words_per_line": 8 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_filters_out_spam_and_keeps_prose(spark):
    def generate_corpus(seed):
        return [
            generate_text((seed, i), 40 + i) if i % 2 else f"#{i} $$ buy " * (5 + i)
            for i in range(80)
        ]

    noisy_labels = [(None, 1), (3, None), (999, 0), (0, 1)]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [*((i, i % 2) for i in range(80)), *noisy_labels]
    )
    model = train_quality_model(documents(spark, generate_corpus("train")), labels_df)
    assert (
        collect_by_id(
            model.keep_good(documents(spark, generate_corpus("test"))), "text"
        )
        == generate_corpus("test")[1::2]
    )


def test_accepts_all_texts_without_training_examples(spark):
    corpus_df = documents(spark, ["Some words.", None, ""])
    model = train_quality_model(corpus_df, make_dataframe(spark, LABELS_SCHEMA, []))
    assert (
        collect_by_id(
            corpus_df.withColumn("score", model.score(F.col("text"))), "score"
        )
        == [1.0] * 3
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sampled_rows = collect_sorted_rows(sample_training_rows(ids_df, 100))
    assert len(sampled_rows) == 100
    assert sampled_rows == collect_sorted_rows(
        sample_training_rows(ids_df.repartition(7), 100)
    )
    assert sample_training_rows(ids_df, 5000).count() == 5000


def test_predicts_held_out_labels(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(correct) >= 0.85 * len(correct) > 0
