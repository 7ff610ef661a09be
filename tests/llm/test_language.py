"""Test language identification against a reference naive Bayes model and on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candleworks.llm import language, queries
from candleworks.llm.inputs import read_table
from candleworks.llm.language import NgramHasher, train_language_model
from tests.llm.corpora import collect_by_id, documents
from tests.support import make_dataframe

EXAMPLES = [
    ("en", "the weather is fine with them"),
    ("en", "which way is the north"),
    ("de", "das wetter ist schön"),
    ("ru", "погода сегодня хорошая"),
]


def train(spark, rows, **options):
    return train_language_model(
        make_dataframe(spark, "lang string, text string", rows).repartition(2),
        **options,
    )


def predict(spark, model, texts):
    predictions = collect_by_id(
        documents(spark, texts).withColumn("best", model.predict(F.col("text"))), "best"
    )
    return [(prediction["lang"], prediction["score"]) for prediction in predictions]


def ngrams(text):
    return [
        f" {text} "[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(text) + 3 - size)
    ]


def test_scores_match_naive_bayes_posteriors(spark):
    counts = {lang: Counter() for lang, _ in EXAMPLES}
    for lang, text in EXAMPLES:
        counts[lang].update(ngrams(text))
    vocabulary = set().union(*counts.values())

    def predict_reference(text):
        known_ngrams = [ngram for ngram in ngrams(text) if ngram in vocabulary]
        joint = {
            lang: sum(label == lang for label, _ in EXAMPLES)
            * math.prod(
                (lang_counts[ngram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocabulary))
                for ngram in known_ngrams
            )
            for lang, lang_counts in counts.items()
        }
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )

    texts = ["is", "wet", "er", "сегодня", "das north", "q"]
    assert predict(
        spark, train(spark, EXAMPLES, hasher=NgramHasher(bits=20)), texts
    ) == list(map(predict_reference, texts))


@pytest.mark.parametrize("step", [1, 2, 7])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, step):
    def count_ngrams():
        entries = zip(*NgramHasher().count(pa.array([text for _, text in EXAMPLES])))
        return Counter(
            (text_index, bucket)
            for text_index, bucket, count in entries
            for _ in range(count)
        )

    unchunked_counts = count_ngrams()
    assert unchunked_counts.total() == sum(len(ngrams(text)) for _, text in EXAMPLES)
    monkeypatch.setattr(language, "_STEP", step)
    assert count_ngrams() == unchunked_counts


def test_texts_without_letters_are_undetermined(spark):
    texts = [None, "", " \n", "123 + 4.5", "\u0301", "😀"]
    assert predict(spark, train(spark, EXAMPLES), texts) == [("und", 0.0)] * len(texts)


def test_prediction_does_not_truncate_long_text(spark):
    text = "the weather " * 5_000 + "das wetter ist schön " * 80_000
    assert predict(spark, train(spark, EXAMPLES), [text]) == [("de", 1.0)]


def test_breaks_ties_alphabetically_and_ignores_null_examples(spark):
    model = train(
        spark, [("yy", "same"), ("xx", "same"), (None, "other"), ("aa", None)]
    )
    assert predict(spark, model, ["same"]) == [("xx", 0.5)]


def test_predicts_undetermined_without_training_examples(spark):
    assert predict(spark, train(spark, []), ["words"]) == [("und", 0.0)]


def test_broadcast_matrix_respects_max_cells(spark):
    model = train(spark, EXAMPLES, max_cells=7000)
    assert model.log_likelihoods.shape == (3, 2048)
    assert [
        lang for lang, _ in predict(spark, model, [text for _, text in EXAMPLES])
    ] == ["en", "en", "de", "ru"]
    with pytest.raises(ValueError, match="raise max_cells"):
        train(spark, EXAMPLES, max_cells=3000)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert sum(correct) >= 0.95 * len(correct) > 100
