"""Text quality classification with boosted trees over document-level statistics.

The features are vocabulary-independent, so one model covers all languages. The trees are fitted on a
bounded sample of labelled documents, and scoring runs within each partition, without a shuffle.

A score depends only on the text, of any length, so duplicate rows get equal scores. Other columns, null
or not, are passed through. A null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.boosting import Booster, Forest
from candleworks.llm.columns import sample_training_rows
from candleworks.llm.tasks import map_texts

MIN_SCORE = 0.7
MAX_TRAINING_ROWS = 50_000

# Unicode categories whose fraction of a text is a feature; each character counts toward its first match.
_CATEGORIES = {
    "Lu": "capitals",
    "L": "other_letters",
    "N": "digits",
    "P": "punctuation",
    "S": "symbols",
    "Z": "spaces",
    "C": "controls",
}


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier that separates high-quality from low-quality text."""

    forest: Forest

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is scored as empty text, whose features are 0."""
        forest = self.forest
        return map_texts(
            text,
            lambda texts: pa.array(forest.probability(_build_feature_matrix(texts))),
            "double",
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, keeping all columns."""
        return documents.where(self.score(F.col("text")) >= min_score)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on at most ``max_rows`` documents, sampled by id hash.

    Labels that are null, have no id or match no document are skipped. Duplicate ids resolve to the
    lowest label and the lexicographically smallest feature vector. With no training examples, nothing
    is known to be low quality, so every text scores 1.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = sample_training_rows(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi"), max_rows
    )
    features = map_texts(
        F.col("text"),
        lambda texts: pa.array(list(_build_feature_matrix(texts))),
        "array<double>",
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    forest = booster.fit(
        np.array([*examples["features"].to_numpy()]), examples["quality"].to_numpy()
    )
    return QualityModel(forest if examples.num_rows else replace(forest, bias=np.inf))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the classifier's features by name, one value per text. Fractions and means over no items are 0."""
    words = arrays.split_words(texts, arrays.WHITESPACE)
    return (
        _character_statistics(texts) | _word_statistics(words) | _line_statistics(words)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, lengths = arrays.to_code_points(texts)
    num_bins = len(_CATEGORIES) + 1
    bin_idx = (
        arrays.owners(lengths) * num_bins
        + arrays.category_table(*_CATEGORIES)[code_points]
    )
    fractions = np.bincount(bin_idx, minlength=len(texts) * num_bins).reshape(
        -1, num_bins
    ).T / np.maximum(lengths, 1)
    return {"characters": lengths, **dict(zip(_CATEGORIES.values(), fractions))}


def _word_statistics(words: arrays.Words) -> dict[str, np.ndarray]:
    text_idx = words.owners
    counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    last_byte = words.data[words.ends - 1]
    trigram_starts = np.flatnonzero(text_idx[2:] == text_idx[:-2])
    trigram_hashes = arrays.hash_ngrams(
        words.hashes, trigram_starts, np.full(len(trigram_starts), 3)
    )

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(counts)) / np.maximum(counts, 1)

    return {
        "words": counts,
        "bytes_per_word": mean(word_lengths),
        "short_words": mean(word_lengths <= 3),
        "long_words": mean(word_lengths > 20),
        "sentence_ends": mean(np.isin(last_byte, list(b".!?"))),
        "odd_word_ends": mean(
            np.isin(
                last_byte, list(set(arrays.ASCII_NON_ALPHANUMERIC) - set(b".,;:?\"')"))
            )
        ),
        "stutters": mean(
            (words.hashes == np.roll(words.hashes, 1))
            & (arrays.positions_within_groups(counts) > 0)
        ),
        "repeated_words": _duplicate_fraction(words.hashes, text_idx, len(counts)),
        "repeated_trigrams": _duplicate_fraction(
            trigram_hashes, text_idx[trigram_starts], len(counts)
        ),
    }


def _line_statistics(words: arrays.Words) -> dict[str, np.ndarray]:
    """Compute line-level features, ignoring lines with no words."""
    counts = np.diff(words.bounds)
    line_bounds = np.unique(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    text_idx = words.owners[line_bounds[:-1]]
    line_hashes = arrays.hash_ngrams(
        words.hashes, line_bounds[:-1], np.diff(line_bounds)
    )
    return {
        "words_per_line": counts
        / np.maximum(np.bincount(text_idx, minlength=len(counts)), 1),
        "repeated_lines": _duplicate_fraction(line_hashes, text_idx, len(counts)),
    }


def _duplicate_fraction(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    index_bits = num_texts.bit_length()
    keys = np.sort(hashes << index_bits | text_idx.view(np.uint64))
    duplicates = (keys[1:][keys[1:] == keys[:-1]] & (1 << index_bits) - 1).view(
        np.int64
    )
    return np.bincount(duplicates, minlength=num_texts) / np.maximum(
        np.bincount(text_idx, minlength=num_texts), 1
    )
