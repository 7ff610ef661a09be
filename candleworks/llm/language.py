"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass. The model is a matrix of log
probabilities, languages by hash buckets, whose size does not depend on the corpus. It is broadcast,
and each slice of texts is scored by multiplying its sparse count matrix by the model, without a shuffle.

Each text is scored independently and in full, so duplicate rows get identical results and other columns are
ignored. A null or empty text is labelled undetermined, as is every text if the training table is empty.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.arrays import (
    GOLDEN_RATIO,
    category_table,
    to_code_points,
    offsets,
    owners,
)
from candleworks.llm.tasks import map_texts, iter_slices, sum_over_tasks

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24
_MIN_BUCKETS = 1 << 10
# Chunk size in characters for n-gram counting, which bounds memory usage on very long texts.
_STEP = 1 << 18
_LETTER, _MARK = 0, 1
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramHasher:
    """Counts lowercased n-grams of 1 to ``longest`` characters in ``2 ** bits`` hash buckets."""

    longest: int = 3
    bits: int = 16

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse count matrix as (text index, bucket, count) arrays, ordered by text index.

        A text with no letters has no entries, and a long text may have several entries for one bucket.
        """
        characters, text_idx = _normalize_texts(texts)
        chunks = (
            slice(start, start + _STEP + self.longest - 1)
            for start in range(0, len(characters) + 1, _STEP)
        )
        flat_idx, counts = map(
            np.concatenate,
            zip(
                *(
                    self._count_step(characters[chunk], text_idx[chunk])
                    for chunk in chunks
                )
            ),
        )
        return flat_idx >> self.bits, flat_idx & (1 << self.bits) - 1, counts

    def _count_step(
        self, characters: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat matrix indices and counts for the n-grams that start in the first ``_STEP`` characters."""
        index_arrays = []
        hashes = np.zeros(len(characters) + 1, np.uint64)
        for offset in range(self.longest):
            hashes = (hashes[:-1] + characters[offset:]) * GOLDEN_RATIO
            end_text_idx = text_idx[offset:]
            flat_idx = end_text_idx << self.bits | (hashes >> 64 - self.bits).view(
                np.int64
            )
            index_arrays.append(
                flat_idx[:_STEP][
                    (end_text_idx == text_idx[: len(end_text_idx)])[:_STEP]
                ]
            )
        return np.unique(np.concatenate(index_arrays), return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior per language and a log likelihood per language and n-gram bucket."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, ``lang``, and its posterior probability, ``score``.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has
        no languages. Ties are broken alphabetically.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast_model.value._classify(texts),
            "lang string, score double",
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            text_idx, buckets, counts = self.hasher.count(texts)
            row_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            text_log_likelihoods = [
                np.add.reduceat(weights[buckets] * counts, row_starts)
                for weights in self.log_likelihoods
            ]
            log_joint = np.column_stack(text_log_likelihoods) + self.log_priors
            labels[text_idx[row_starts]] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[text_idx[row_starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def train_language_model(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_cells: int = MAX_MODEL_CELLS,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows where either is null are skipped, and rows are not deduplicated. The broadcast matrix has at
    most ``max_cells`` cells, enough for 256 languages by default. With more languages, the number
    of buckets is reduced so that they all fit.
    """
    examples = examples.dropna(subset=["lang", "text"]).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    max_languages = max_cells // _MIN_BUCKETS
    docs_per_language = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; if they really are languages, raise max_cells"
        )
    languages = list(docs_per_language)
    hasher = replace(
        hasher,
        bits=min(hasher.bits, (max_cells // max(len(languages), 1)).bit_length() - 1),
    )
    n_buckets = 1 << hasher.bits

    def add_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        language_idx = pc.index_in(
            batch["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        for chunk in iter_slices(batch["text"]):
            text_idx, buckets, ngram_counts = hasher.count(batch["text"][chunk])
            np.add.at(
                total.ravel(),
                language_idx[chunk][text_idx] * n_buckets + buckets,
                ngram_counts.astype(float),
            )

    counts = sum_over_tasks(examples, add_counts, len(languages), n_buckets)
    # Buckets unseen in training are uninformative; smoothing them would favour the language with the least data.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded words as code points with their text indices, skipping texts with no letters."""
    characters, lengths = to_code_points(pc.utf8_lower(texts))
    bounds = offsets(lengths)
    characters = np.insert(
        characters, np.concatenate([bounds[:-1], bounds[1:]]), _SPACE
    )
    text_idx = owners(lengths + 2)
    category = category_table("L", "M")[characters]
    has_letter = np.logical_or.reduceat(category == _LETTER, offsets(lengths + 2)[:-1])
    in_word = category <= _MARK
    keep_mask = (
        in_word | np.roll(in_word, 1) | (np.diff(text_idx, prepend=-1) > 0)
    ) & has_letter[text_idx]
    return np.where(in_word, characters, _SPACE)[keep_mask], text_idx[keep_mask]
