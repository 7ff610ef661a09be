"""Latent semantic analysis of passages using TF-IDF weights and a distributed randomised SVD.

The matrix ``A`` has a row per passage and a column per term, and is never materialized. Its leading right
singular vectors come from products ``A' A X`` with a thin matrix ``X``, each of which takes one pass:
``X`` is broadcast, and every task adds the contribution of its own passages. See Halko, Martinsson and
Tropp, "Finding Structure with Randomness" (2011), for subspace iteration and the Nystrom step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleworks.llm.arrays import offsets, owners, positions_within_groups
from candleworks.llm.tasks import iter_slices, sum_over_tasks

TERM_TYPE = np.uint32
_OVERSAMPLING = 8
_ROWS_IN_CACHE = 256
_POSTINGS_PER_ROW = 16


class Passages:
    """Sliding windows of two *blocks* of words, with a stride of one block, over texts encoded as term ids.

    Term 0 has zero weight; it represents out-of-vocabulary words and pads the last block. Term ids of
    ``width`` or more wrap around to share the lower columns. Every text has at least one passage.
    """

    def __init__(self, texts: Sequence[np.ndarray], block_words: int, width: int):
        lengths = np.array([len(terms) for terms in texts], np.int64)
        block_counts = np.maximum(-(-lengths // block_words), 2)
        self.blocks = np.zeros(
            (block_counts.sum(), block_words), np.min_scalar_type(width)
        )
        for start, terms in zip((offsets(block_counts) * block_words).tolist(), texts):
            self.blocks.ravel()[start : start + len(terms)] = terms_to_columns(
                terms, width
            )
        self._first_block = np.delete(
            np.arange(len(self.blocks)), offsets(block_counts)[1:] - 1
        )
        self.owner = owners(block_counts - 1)
        self.first_word = positions_within_groups(block_counts - 1) * block_words

    def at(self, text_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each (text index, word index) pair."""
        start, stop = (
            np.searchsorted(self.owner, text_idx, side) for side in ("left", "right")
        )
        return np.minimum(start + word_idx // self.blocks.shape[1], stop - 1)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by ``matrix``, which has one row per term."""
        block_sums = _sum_rows(matrix, self.blocks)
        vectors = block_sums[self._first_block]
        vectors += block_sums[self._first_block + 1]
        return vectors

    def add_transposed_times(self, total: np.ndarray, vectors: np.ndarray) -> None:
        """Multiply the transposed count matrix by ``vectors`` (one row per passage) and add the result to ``total``."""
        per_block = np.zeros((len(self.blocks) + 1, vectors.shape[1]), vectors.dtype)
        per_block[self._first_block] = vectors
        per_block[self._first_block + 1] += vectors
        positions = np.flatnonzero(self.blocks)
        terms = self.blocks.ravel()[positions]
        counts = np.bincount(terms)
        unique_terms = np.flatnonzero(counts)
        # Pad each term's posting list of blocks to whole rows, using the index of a trailing all-zero block.
        row_offsets = offsets(-(-counts[unique_terms] // _POSTINGS_PER_ROW))
        postings = np.full((row_offsets[-1], _POSTINGS_PER_ROW), len(self.blocks))
        flat_idx = np.repeat(
            row_offsets[:-1] * _POSTINGS_PER_ROW, counts[unique_terms]
        ) + positions_within_groups(counts[unique_terms])
        postings.ravel()[flat_idx] = (
            positions[np.argsort(terms, kind="stable")] // self.blocks.shape[1]
        )
        total[unique_terms] += np.add.reduceat(
            _sum_rows(per_block, postings), row_offsets[:-1]
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights and an IDF-weighted ``projection`` from term counts to latent coordinates."""

    idf: np.ndarray
    projection: np.ndarray


def fit_latent_space(
    corpus: DataFrame,
    targets: Passages,
    width: int,
    rank: int,
    corpus_passes: int,
    seed: int = 0,
    renumbering: np.ndarray | None = None,
) -> LatentSpace:
    """Fit a latent space on all passages of ``corpus.terms`` together with ``targets``.

    The targets are the passages to search for. Their combined weight equals that of the whole
    corpus, so they remain distinguishable regardless of corpus size. Document frequencies are
    computed over all corpus rows. If the corpus and the targets use different term ids,
    ``renumbering`` maps each corpus term id to its target term id.
    """
    block_words = targets.blocks.shape[1]

    def decode_terms(encoded: bytes | pa.Buffer) -> np.ndarray:
        terms = np.frombuffer(encoded, TERM_TYPE)
        return terms if renumbering is None else renumbering.take(terms)

    def iter_passages(batch: pa.RecordBatch) -> Iterator[Passages]:
        for chunk in iter_slices(batch["terms"]):
            encoded = batch["terms"][chunk].to_numpy(zero_copy_only=False)
            yield Passages([*map(decode_terms, encoded)], block_words, width)

    def add_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total[width] += batch.num_rows
        for terms in batch["terms"]:
            total[terms_to_columns(decode_terms(terms.as_buffer()), width)] += 1

    *doc_frequencies, n_docs = sum_over_tasks(corpus, add_frequencies, width + 1)
    idf = np.log((n_docs + 2) / (np.array(doc_frequencies) + 0.5)).astype(np.float32)
    idf[0] = 0

    def compute_gram_product(sketch: np.ndarray) -> np.ndarray:
        weighted_sketch = (idf[:, None] * sketch).astype(np.float32)
        broadcast_sketch = corpus.sparkSession.sparkContext.broadcast(weighted_sketch)

        def add_corpus_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for passages in iter_passages(batch):
                _accumulate_gram_product(total, passages, broadcast_sketch.value)

        partials = [
            sum_over_tasks(corpus, add_corpus_product, *sketch.shape),
            np.zeros(sketch.shape),
        ]
        broadcast_sketch.unpersist()
        _accumulate_gram_product(partials[1], targets, weighted_sketch)
        return idf[:, None] * sum(
            partial / max(partial[0, 0], 1) for partial in partials
        )

    # Random combinations of the target passages are a better initial guess than noise and need no corpus pass.
    rng = np.random.default_rng(seed)
    product = rng.standard_normal((width, min(rank + _OVERSAMPLING, width))) / width
    targets.add_transposed_times(
        product, rng.standard_normal((len(targets.owner), product.shape[1]))
    )
    product *= idf[:, None]
    for _ in range(corpus_passes):
        sketch = np.linalg.qr(product).Q
        product = compute_gram_product(sketch)
    return LatentSpace(
        idf,
        (idf[:, None] * _leading_eigenvectors(sketch, product)[:, :rank]).astype(
            np.float32
        ),
    )


def terms_to_columns(terms: np.ndarray, width: int) -> np.ndarray:
    """Map term ids to matrix column indices."""
    if terms.max(initial=0) < width:
        return terms
    return np.where(terms > 0, (terms - 1) % (width - 1) + 1, 0)


def _accumulate_gram_product(
    total: np.ndarray, passages: Passages, weighted_sketch: np.ndarray
) -> None:
    """Add each passage's Gram product, divided by its weighted-word count. The unused row 0 counts the passages."""
    word_counts = passages.times(np.abs(weighted_sketch[:, :1]) > 0)
    passages.add_transposed_times(
        total, passages.times(weighted_sketch) / np.maximum(word_counts, 1)
    )
    total[0, 0] += len(passages.owner)


def _leading_eigenvectors(sketch: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of the Nystrom approximation of ``G`` from ``X`` and ``G X``, largest eigenvalue first."""
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
    keep_mask = eigenvalues > max(eigenvalues[-1], 0) * 1e-6
    return np.linalg.svd(
        product @ eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask]),
        full_matrices=False,
    ).U


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), _ROWS_IN_CACHE):
        chunk = sums[start : start + _ROWS_IN_CACHE]
        for row_idx in indices[start : start + _ROWS_IN_CACHE].T:
            chunk += matrix.take(row_idx, axis=0)
    return sums
