"""Passage-level deduplication using a sliding window of sentences.

Every span of consecutive sentences is hashed, and spans are grouped by hash across the corpus.
The first occurrence of a span is kept; the sentences of all later occurrences are removed.

Only hashes and offsets are compared. An occurrence that is not the first within its task cannot be
the first globally, so each task contributes one candidate per span, however frequent the span is.

Texts are processed in full, and a text with no words is never modified. Every input row appears in the
output, other columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.columns import (
    extract_byte_ranges,
    row_key,
    text_or_empty,
    complement_ranges,
)
from candleworks.llm.tasks import Batches, map_batches, group_batches, split_batches
from candleworks.operators.joins import null_safe_join

_SENTENCE_ENDS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_MAX_TEXT_BYTES = 2**31 - 1
_ROWS_PER_BATCH = 50_000
_SPANS_SCHEMA = "doc_id long, key long, hash long, start int, `end` int, again boolean"


@dataclass(frozen=True)
class SentenceSpans:
    """Splits texts into sentence spans and deduplicates them.

    A sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?`` and an optional closing
    quote or bracket. A span has ``sentences`` sentences. It is extended until it has ``min_words``
    words, because short phrases recur by chance, and ends early once it has ``enough_words``. One span
    starts and one ends at every sentence where the text allows it. A text shorter than ``enough_words``
    may contain no span, so the whole text is also a span, which matches its duplicates but no part of a
    longer text.

    Run-on text can go ``passage_words`` words without a complete span. Such passages fall back to word
    n-grams four fifths as long. This ensures that no duplicate passage of that length remains, even if it
    is pasted into the middle of a sentence or has no punctuation.

    Spans are equal if their words are, ignoring whitespace and ASCII case. They are compared by a
    64-bit hash, so among a trillion spans about one in 20 million is a false positive.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 20
    passage_words: int = 50

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the deduplicated ``text``, ``removed_passages`` and ``removed_chars`` for every row.

        The first occurrence is the earliest one in the document with the lowest id (nulls last).
        Different texts that share an id are ordered by hash, and duplicate rows all get the same
        result. A sentence is removed along with its trailing whitespace; everything else is unchanged.
        A null text stays null, and a fully duplicated text becomes empty.
        """
        texts = documents.select("doc_id", row_key().alias("key"), "text")
        drop_ranges = F.collect_set(F.struct("start", "end")).alias("cut")
        keep_ranges = complement_ranges(
            F.col("cut.start"), F.col("cut.end"), F.lit(_MAX_TEXT_BYTES)
        ).alias("kept")
        edits = (
            self.repeats(documents)
            .groupBy("doc_id", "key")
            .agg(drop_ranges)
            .select("doc_id", "key", keep_ranges)
        )
        cleaned = null_safe_join(
            texts, edits.hint("shuffle_hash"), ["doc_id", "key"], "left"
        ).withColumn(
            "cleaned",
            F.coalesce(
                F.array_join(extract_byte_ranges(F.col("text"), F.col("kept")), ""),
                "text",
            ),
        )
        return cleaned.select(
            "doc_id",
            F.col("cleaned").alias("text"),
            F.coalesce(F.array_size("kept") - 1, F.lit(0))
            .cast("long")
            .alias("removed_passages"),
            (F.length(text_or_empty()) - F.length(text_or_empty("cleaned")))
            .cast("long")
            .alias("removed_chars"),
        )

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, row ``key`` and UTF-8 ``start`` and ``end`` for each span occurrence after the first."""

        def extract_spans(batches: Batches) -> Batches:
            for batch_group in group_batches(
                map(self._find_spans, split_batches(batches))
            ):
                yield from _mark_duplicate_spans(
                    pa.Table.from_batches(batch_group)
                ).to_batches(_ROWS_PER_BATCH)

        texts = documents.select(
            F.col("doc_id").cast("long"), row_key().alias("key"), "text"
        )
        # Duplicates already flagged within a task are also partitioned by document, to avoid skew on frequent spans.
        span_window = Window.partitionBy("hash", F.when(F.col("again"), F.col("key")))
        return (
            map_batches(texts, extract_spans, _SPANS_SCHEMA)
            .withColumn(
                "rank",
                F.rank().over(span_window.orderBy(F.asc_nulls_last("doc_id"), "key")),
            )
            .where("again OR rank > 1")
            .select("doc_id", "key", "start", "end")
        )

    def _find_spans(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = arrays.split_words(batch["text"], arrays.WHITESPACE)
        bounds = _sentence_bounds(words)
        sentence_text_idx = np.searchsorted(words.bounds, bounds[:-1], "right") - 1
        first, stop = self._sentence_runs(bounds, sentence_text_idx)
        sentence_hashes = arrays.hash_ngrams(words.hashes, bounds[:-1], np.diff(bounds))
        full_spans = (
            bounds[first],
            bounds[stop],
            arrays.hash_ngrams(sentence_hashes, first, stop - first),
        )
        short_spans = self._short_texts(words)
        first, stop, hashes = map(
            np.concatenate,
            zip(full_spans, self._stand_ins(words, *full_spans[:2]), short_spans),
        )

        text_idx = np.searchsorted(words.bounds, first, "right") - 1
        word_offsets = np.append(words.starts, len(words.data))
        start = word_offsets[first] - words.origins[text_idx]
        end = (
            np.minimum(word_offsets[stop], words.origins[text_idx + 1] - 1)
            - words.origins[text_idx]
        )
        spans = {
            "hash": hashes.view(np.int64),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
        return pa.record_batch(
            {name: batch[name].take(text_idx) for name in ("doc_id", "key")} | spans
        )

    def _sentence_runs(
        self, bounds: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence index of each span, in reading order."""
        indices = np.arange(len(bounds))
        word_limits = self.min_words, self.enough_words
        min_bound, enough_bound = (
            np.searchsorted(bounds, bounds + limit) for limit in word_limits
        )
        forward_stops = np.minimum(
            np.maximum(indices + self.sentences, min_bound), enough_bound
        )
        min_bound, enough_bound = (
            np.searchsorted(bounds, bounds - limit, "right") - 1
            for limit in word_limits
        )
        backward_starts = np.maximum(
            np.minimum(indices - self.sentences, min_bound), enough_bound
        )

        first = np.concatenate([indices, backward_starts])
        stop = np.concatenate([forward_stops, indices])
        in_bounds = (first >= 0) & (stop < len(bounds))
        first, stop = np.divmod(
            np.sort(first[in_bounds] * len(bounds) + stop[in_bounds]), len(bounds)
        )
        is_distinct = (np.diff(first, prepend=-1) != 0) | (
            np.diff(stop, prepend=-1) != 0
        )
        is_valid = is_distinct & (text_idx[first] == text_idx[stop - 1])
        return first[is_valid], stop[is_valid]

    def _stand_ins(
        self, words: arrays.Words, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start word, end and hash of a fallback n-gram for each passage containing none of the given spans.

        As in winnowing, the n-gram starts at the minimum-hash word among those where it still fits in the
        passage. Equal passages therefore select equal n-grams, and overlapping passages usually share one.
        """
        ends = np.arange(len(words.hashes)) + self.passage_words
        span_end = np.full(len(ends) + 1, len(ends))
        np.minimum.at(span_end, first, stop)
        next_span_end = np.minimum.accumulate(span_end[:0:-1])[::-1]
        uncovered = np.flatnonzero(next_span_end >= ends)
        uncovered = uncovered[
            ends[uncovered]
            <= words.bounds[np.searchsorted(words.bounds, uncovered, "right")]
        ]
        max_shift = self.passage_words // 5
        starts = np.unique(
            uncovered
            + words.hashes[uncovered[:, None] + np.arange(max_shift + 1)].argmin(axis=1)
        )
        lengths = np.full(len(starts), self.passage_words - max_shift)
        return (
            starts,
            starts + lengths,
            arrays.hash_ngrams(words.hashes, starts, lengths),
        )

    def _short_texts(self, words: arrays.Words) -> tuple[np.ndarray, ...]:
        """Return the start word, end and hash of each text with at least one word but fewer than ``enough_words``."""
        lengths = np.diff(words.bounds)
        short_idx = np.flatnonzero((lengths > 0) & (lengths < self.enough_words))
        starts = words.bounds[short_idx]
        lengths = lengths[short_idx]
        return (
            starts,
            starts + lengths,
            arrays.hash_ngrams(words.hashes, starts, lengths),
        )


def _mark_duplicate_spans(spans: pa.Table) -> pa.Table:
    """Flag all but the first occurrence of each span in the ``again`` column. Duplicate document rows count once."""
    spans = spans.sort_by(
        [(name, "ascending") for name in ("hash", "doc_id", "key", "start")]
    )
    hashes, keys, starts = (spans[name].to_numpy() for name in ("hash", "key", "start"))
    first_idx = np.searchsorted(hashes, hashes)
    is_duplicate = (keys != keys[first_idx]) | (starts != starts[first_idx])
    is_distinct = (
        (first_idx == np.arange(len(first_idx)))
        | (keys != np.roll(keys, 1))
        | (starts != np.roll(starts, 1))
    )
    return spans.append_column("again", pa.array(is_duplicate)).filter(is_distinct)


def _sentence_bounds(words: arrays.Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    is_enclosed_end = np.isin(last_byte, _CLOSING_PUNCTUATION) & np.isin(
        words.data[words.ends - 2], _SENTENCE_ENDS
    )
    is_boundary = np.concatenate(
        [[True], np.isin(last_byte, _SENTENCE_ENDS) | is_enclosed_end]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)
