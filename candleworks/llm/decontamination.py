"""Detect verbatim and paraphrased benchmark contamination in documents.

1. Documents and benchmark items are split into overlapping passages, weighted by TF-IDF and projected
   into a latent space fitted on both. Each group of a few hundred items has its own space, restricted
   to that group's vocabulary. A larger benchmark therefore neither overloads a space nor increases the
   weight of the words surrounding a leak, and the size of a space is independent of the corpus.
2. Every document passage is compared with the item passages by cosine similarity, in blocks.
   Word n-grams, and whole items shorter than an n-gram, are also looked up by hash, so a verbatim
   leak becomes a candidate regardless of its cosine similarity.
3. The item is aligned with the text around each candidate by longest common subsequence (LCS). A
   near-exact copy is a leak on its own; a paraphrase also requires the item's answer to be present.

The search needs no shuffle, so duplicates and frequent passages cause no skew. The benchmark is sized and
broadcast; a large one is split into partitions that are searched sequentially. Cost grows with the number of groups.

Each row is evaluated on its full text, regardless of its id, so duplicate rows get identical results. Other
columns are omitted from the report and preserved by the filter. Empty input produces no rows, and an empty
benchmark produces no leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.alignment import lcs_length
from candleworks.llm.columns import unique_column_name
from candleworks.llm.latent import (
    TERM_TYPE,
    LatentSpace,
    Passages,
    terms_to_columns,
    fit_latent_space,
)
from candleworks.llm.tasks import map_texts
from candleworks.scratch import materialize

_ITEM_BYTES = 100
_COSINES_PER_BLOCK = 1 << 20
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answered": pa.bool_(),
    }
)
_LEAKS_SCHEMA = (
    "array<struct<item_id long, cosine double, overlap double, answered boolean>>"
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak verification."""

    block_words: int = 16
    """Stride between passages, in words. Each passage is twice this long."""
    rank: int = 128
    group_passages: int = 512
    """Approximate number of item passages per latent space. An item is never split across groups."""
    corpus_passes: int = 1
    """Number of randomised SVD passes; each pass after the first is a power iteration."""
    max_columns: int = 1 << 15
    """Maximum width of the TF-IDF matrix. If a group has more distinct words, several share a column."""
    min_cosine: float = 0.4
    min_reach: float = 0.25
    """Minimum relative projection of a candidate onto the item passage; one shared rare word can give a high cosine."""
    copy_overlap: float = 0.8
    """Fraction of an item's words that, matched in order, is enough to flag a leak."""
    excerpt_words: int = 13
    """Number of consecutive matching words that flags a leak, regardless of item length."""
    paraphrase_overlap: float = 0.45
    """In-order word overlap that flags a leak when the answer and most of the item's rare words are also present."""
    min_weight_share: float = 0.65
    """Minimum fraction of an answer's or item's IDF weight that must be present."""
    answer_words: int = 6
    """Number of trailing words used as the answer when an item has no ``answer``."""
    part_bytes: int = 8 << 20
    """Approximate size of the benchmark partition that is indexed and broadcast at a time."""


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` for every row. Null or empty texts have no leaks.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which is appended to the text.
    Items without words never match, and benchmark rows are deduplicated.

    Leaks are sorted by ``item_id``. Each has the ``cosine`` similarity of its best passage, the ``overlap``
    (the fraction of the item's words matched in order) and ``answered`` (whether the answer appears nearby).
    """
    leaks_df = _with_leaks(
        documents.select("doc_id", "text"), "leaks", benchmark, settings
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    leaks_col = unique_column_name(documents, "_leaks")
    return (
        _with_leaks(documents, leaks_col, benchmark, settings)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    terms: list[int]
    answer: list[int]


@dataclass(frozen=True)
class _Vocabulary:
    """Maps benchmark words to term ids starting at 1, ignoring case and punctuation."""

    hashes: pd.Index

    @classmethod
    def of(cls, texts: pa.Array) -> _Vocabulary:
        return cls(pd.Index(np.unique(cls._words(texts).hashes)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = self._words(texts)
        terms = (self.hashes.get_indexer(words.hashes) + 1).astype(TERM_TYPE)
        return [terms[start:stop] for start, stop in pairwise(words.bounds.tolist())]

    @staticmethod
    def _words(texts: pa.Array) -> arrays.Words:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        return arrays.split_words(normalized, arrays.ASCII_NON_ALPHANUMERIC)


class _NgramIndex:
    """Hash index of the items' word n-grams. An item shorter than ``ngram_size`` is indexed as a single n-gram."""

    def __init__(self, items: Sequence[np.ndarray], ngram_size: int):
        terms = np.concatenate(items)
        sizes = np.array([*map(len, items)])
        lengths = np.minimum(sizes, ngram_size)
        item_idx = arrays.owners(sizes - lengths + 1)
        word_idx = arrays.positions_within_groups(sizes - lengths + 1)
        starts = arrays.offsets(sizes)[item_idx] + word_idx
        self._by_length = {}
        for length in np.unique(lengths).tolist():
            mask = lengths[item_idx] == length
            ngrams = pd.DataFrame(
                {
                    "hash": _hash_term_ngrams(terms, starts[mask], length),
                    "item": item_idx[mask],
                    "word": word_idx[mask],
                }
            )
            ngrams = ngrams.drop_duplicates(["hash", "item"]).sort_values("hash")
            is_first_term = (
                np.bincount(terms[starts[mask]], minlength=terms.max() + 1) > 0
            )
            self._by_length[length] = is_first_term, *(
                ngrams[name].to_numpy() for name in ngrams
            )

    def find(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matches for each n-gram length as (text index, text offset, item index, item offset) arrays."""
        terms = np.concatenate(texts)
        bounds = arrays.offsets([*map(len, texts)])
        # A match can only occur within a span of in-vocabulary words.
        edges = np.concatenate([[-1], np.flatnonzero(terms == 0), [len(terms)]])
        gaps = np.diff(edges)
        for length, (
            is_first_term,
            hashes,
            item_idx,
            word_idx,
        ) in self._by_length.items():
            long_spans = np.flatnonzero(gaps > length)
            starts = np.repeat(
                edges[long_spans] + 1, gaps[long_spans] - length
            ) + arrays.positions_within_groups(gaps[long_spans] - length)
            starts = starts[is_first_term[terms[starts]]]
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            query_hashes = _hash_term_ngrams(terms, starts, length)
            left, right = (
                np.searchsorted(hashes, query_hashes, side)
                for side in ("left", "right")
            )
            counts = np.where(starts + length <= bounds[text_idx + 1], right - left, 0)
            matches = np.repeat(left, counts) + arrays.positions_within_groups(counts)
            yield np.repeat(text_idx, counts), np.repeat(
                starts - bounds[text_idx], counts
            ), item_idx[matches], word_idx[matches]


class _BenchmarkIndex:
    """Search index over benchmark items (id, full text and answer), fitted on the given documents."""

    def __init__(self, documents: DataFrame, items: pa.Table, settings: LeakSettings):
        ids, texts, answers = (column.combine_chunks() for column in items.columns)
        self._vocabulary = vocabulary = _Vocabulary.of(texts)
        nonempty_items = [
            _BenchmarkItem(
                item_id,
                terms.tolist(),
                (answer if len(answer) else terms[-settings.answer_words :]).tolist(),
            )
            for item_id, terms, answer in zip(
                ids.to_pylist(), vocabulary.encode(texts), vocabulary.encode(answers)
            )
            if len(terms)
        ]

        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                [terms.tobytes() for terms in vocabulary.encode(texts)], pa.binary()
            )

        corpus = materialize(
            documents.select(map_texts(F.col("text"), encode, "binary").alias("terms"))
        )
        self._groups = [
            _ItemGroup(corpus, len(vocabulary.hashes), group, settings)
            for group in _groups(nonempty_items, settings)
        ]

    def leaks(self, text: Column) -> Column:
        """Return an array column of the benchmark leaks found in ``text``."""
        broadcast_index = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_index.value._find_leaks(texts), _LEAKS_SCHEMA
        )

    def _find_leaks(self, texts: pa.Array) -> pa.Array:
        encoded = self._vocabulary.encode(texts)
        leaks = [[] for _ in encoded]
        for group in self._groups:
            for text_idx, leak in group.leaks(encoded):
                leaks[text_idx].append(leak)
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


class _ItemGroup:
    """Items that share a latent space. Their terms are remapped to ids starting at 1; all other terms map to 0."""

    def __init__(
        self,
        corpus: DataFrame,
        vocab_size: int,
        items: Sequence[_BenchmarkItem],
        settings: LeakSettings,
    ):
        self._settings = settings
        group_terms = np.unique(np.concatenate([item.terms for item in items]))
        self._renumbering = local_ids = np.zeros(vocab_size + 1, TERM_TYPE)
        local_ids[group_terms] = np.arange(1, len(group_terms) + 1)
        texts = [local_ids[item.terms] for item in items]
        self._items = [
            _BenchmarkItem(
                item.item_id, terms.tolist(), local_ids[item.answer].tolist()
            )
            for item, terms in zip(items, texts)
        ]
        self._excerpts = _NgramIndex(texts, settings.excerpt_words)
        self._width = min(len(group_terms) + 1, settings.max_columns)
        self._item_passages = passages = self._passages(texts)
        self._space = fit_latent_space(
            corpus,
            passages,
            self._width,
            settings.rank,
            settings.corpus_passes,
            renumbering=local_ids,
        )
        self._directions, self._lengths = _normalize_vectors(
            passages.times(self._space.projection)
        )

    def leaks(self, encoded: Sequence[np.ndarray]) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, leak) for each leak of an item in this group."""
        encoded = [*map(self._renumbering.take, encoded)]
        for (text_idx, item_idx), hits in groupby(
            sorted(self._candidates(encoded)), lambda hit: hit[:2]
        ):
            item = self._items[item_idx]
            if leak := self._verify(item, encoded[text_idx], [hit[2:] for hit in hits]):
                yield text_idx, (item.item_id, *leak)

    def _passages(self, texts: Sequence[np.ndarray]) -> Passages:
        return Passages(texts, self._settings.block_words, self._width)

    def _candidates(
        self, encoded: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, word offset, cosine) for passages matched by similarity or exact n-gram."""
        passages = self._passages(encoded)
        n_targets = len(self._directions)
        unit_vectors, norms = _normalize_vectors(passages.times(self._space.projection))
        ngram_matches = [
            passages.at(text_idx, text_offset) * n_targets
            + self._item_passages.at(item_idx, item_offset)
            for text_idx, text_offset, item_idx, item_offset in self._excerpts.find(
                encoded
            )
        ]
        exact_pairs = np.unique(np.concatenate(ngram_matches))
        block_rows = max(1, _COSINES_PER_BLOCK // n_targets)
        for first_row in range(0, len(unit_vectors), block_rows):
            cosines = (
                unit_vectors[first_row : first_row + block_rows] @ self._directions.T
            ).ravel()
            pairs = np.flatnonzero(cosines >= self._settings.min_cosine)
            rows, targets = np.divmod(pairs + first_row * n_targets, n_targets)
            meets_min_projection = (
                cosines[pairs] * norms[rows]
                >= self._settings.min_reach * self._lengths[targets]
            )
            start, stop = np.searchsorted(
                exact_pairs,
                [first_row * n_targets, (first_row + block_rows) * n_targets],
            )
            pairs = np.union1d(
                pairs[meets_min_projection],
                exact_pairs[start:stop] - first_row * n_targets,
            )
            rows, targets = np.divmod(pairs + first_row * n_targets, n_targets)
            columns = (
                passages.owner[rows],
                self._item_passages.owner[targets],
                passages.first_word[rows],
                cosines[pairs],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _verify(
        self, item: _BenchmarkItem, text: np.ndarray, hits: list[tuple[int, float]]
    ) -> tuple[float, float, bool] | None:
        """Return (cosine, overlap, answered) for the best hit that qualifies as a leak, or None."""
        settings, best = self._settings, None
        margin = max(len(item.terms) - settings.block_words // 2, 0)
        min_matched = min(
            math.floor(settings.paraphrase_overlap * len(item.terms)),
            settings.excerpt_words,
        )
        for first_word, cosine in sorted(hits, key=lambda hit: -hit[1]):
            window = text[
                max(first_word - margin, 0) : first_word
                + 2 * settings.block_words
                + margin
            ].tolist()
            window_terms = set(window)
            # The unordered match count is an upper bound on the LCS length and is much cheaper to compute.
            if sum(map(window_terms.__contains__, item.terms)) < min_matched:
                continue
            n_matched = lcs_length(item.terms, window)
            overlap = n_matched / len(item.terms)
            if n_matched < min_matched or (best and overlap <= best[1]):
                continue
            answered = self._mostly_present(item.answer, window_terms)
            if (
                overlap >= settings.copy_overlap
                or (
                    overlap >= settings.paraphrase_overlap
                    and answered
                    and self._mostly_present(item.terms, window_terms)
                )
                or not _ngram_set(item.terms, settings.excerpt_words).isdisjoint(
                    _ngram_set(window, settings.excerpt_words)
                )
            ):
                best = min(cosine, 1.0), overlap, answered
                if overlap == 1:
                    break
        return best

    def _mostly_present(self, terms: list[int], window_terms: set[int]) -> bool:
        weights = self._space.idf[terms_to_columns(np.array(terms), self._width)]
        matched_weights = weights[[term in window_terms for term in terms]]
        return bool(
            matched_weights.sum() >= self._settings.min_weight_share * weights.sum()
        )


def _with_leaks(
    documents: DataFrame, output_col: str, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Add a leaks column, materializing between benchmark partitions so that each task needs only one index."""
    result_df = documents.withColumn(output_col, F.array().cast(_LEAKS_SCHEMA))
    for partition_id, items in enumerate(
        _partition_benchmark(benchmark, settings.part_bytes)
    ):
        result_df = materialize(result_df) if partition_id else result_df
        result_df = result_df.withColumn(
            output_col,
            F.concat(
                output_col,
                _BenchmarkIndex(documents, items, settings).leaks(F.col("text")),
            ),
        )
    return result_df


def _partition_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items (id, full text and answer) in hash partitions of roughly ``partition_bytes``."""
    answer = (F.col("answer") if "answer" in benchmark.columns else F.lit(None)).cast(
        "string"
    )
    full_text, answer = map(
        F.make_valid_utf8, (F.concat_ws(" ", "text", answer), answer)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), full_text.alias("text"), answer.alias("answer")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    n_partitions = math.ceil(total_bytes / partition_bytes)
    for partition_id in range(n_partitions):
        partition = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition_id
        ).toArrow()
        yield partition.sort_by([(name, "ascending") for name in items.columns])


def _groups(
    items: Sequence[_BenchmarkItem], settings: LeakSettings
) -> Iterator[list[_BenchmarkItem]]:
    """Batch consecutive items into groups of at most ``group_passages`` passages. A larger item gets its own group."""
    group, group_size = [], 0
    for item in items:
        n_passages = max(math.ceil(len(item.terms) / settings.block_words) - 1, 1)
        if group and group_size + n_passages > settings.group_passages:
            yield group
            group, group_size = [], 0
        group.append(item)
        group_size += n_passages
    if group:
        yield group


def _hash_term_ngrams(terms: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram at each start, one term at a time to avoid holding all overlapping n-grams in memory."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = arrays.mix64(hashes + terms[starts + offset])
    return hashes


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors *= 1 / np.maximum(norms, 1e-12)[:, None]
    return vectors, norms


def _ngram_set(terms: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(length))))
