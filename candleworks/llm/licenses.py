"""Licence detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of every template word. The rarest words of each template
become its *anchors*, and the index maps every anchor to its templates and positions. In the second
pass, each anchor in a document votes for the start offset of its template. The template text and key
phrases are verified only where enough anchors agree. No text is shuffled.

Texts are scanned in full, and a null or empty text has no words. Every row is reported, including rows
with null or duplicate ids; other columns are dropped, and empty input produces empty output. When
selecting anchors, frequency ties go to the word that appears first in the template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm import arrays
from candleworks.llm.alignment import lcs_length
from candleworks.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from candleworks.llm.tasks import map_texts, iter_slices, sum_over_tasks

_MATCH_ARROW_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = "n_words long, matches array<struct<template int, label string, start long, score double>>"
_EXTRA_WORDS = 4


class LicenseIndex:
    """Licence templates, indexed by the words that are rarest in the given documents.

    A word is a sequence of digits, case-insensitive ASCII letters and non-ASCII characters. A template
    with key phrases matches if all of them are present and at least ``min_score`` of its words appear in
    order, allowing a few insertions. A template without key phrases must match verbatim.
    """

    def __init__(
        self,
        documents: DataFrame,
        templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
        n_anchors: int = 4,
        min_score: float = 0.75,
    ):
        self._templates = list(templates)
        self._min_score = min_score
        template_texts = [
            text
            for template in templates
            for text in (template.text, *template.key_phrases)
        ]
        words = arrays.split_words(
            pa.array(template_texts, pa.string()), arrays.ASCII_NON_ALPHANUMERIC
        )
        if not template_texts or not np.diff(words.bounds).all():
            raise ValueError(
                "There must be a template, and every template and key phrase needs a word"
            )
        self._vocabulary = pd.Index(np.unique(words.hashes))
        self._wordings = self._terms_of([template.text for template in templates])
        self._phrases = [
            self._terms_of(template.key_phrases or [template.text])
            for template in templates
        ]

        doc_frequencies = self._document_frequencies(documents)
        anchors = [
            np.argsort(doc_frequencies[template_terms], kind="stable")[:n_anchors]
            for template_terms in self._wordings
        ]
        postings = [
            (self._wordings[idx][pos], idx, pos)
            for idx, positions in enumerate(anchors)
            for pos in positions
        ]
        terms, self._posted_template, self._posted_place = np.array(sorted(postings)).T
        self._posting_bounds = np.searchsorted(
            terms, np.arange(len(self._vocabulary) + 1)
        )
        fuzzy_mask = [bool(template.key_phrases) for template in templates]
        self._slack = np.where(fuzzy_mask, _EXTRA_WORDS, 0)
        self._quorum = np.array(
            [
                math.ceil(len(positions) / (2 if is_fuzzy else 1))
                for positions, is_fuzzy in zip(anchors, fuzzy_mask)
            ]
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and ``matches``, ordered by position, for every row.

        Each match has the ``template`` index, that template's ``label``, the estimated zero-based ``start``
        word offset, and a ``score`` (the fraction of the template's words matched in order).
        Matches may overlap. Null texts have no matches.
        """
        scanned_df = documents.select(
            "doc_id",
            map_texts(F.col("text"), self._scan_slice, _SCAN_SCHEMA).alias("scan"),
        )
        return scanned_df.select("doc_id", "scan.*")

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term id (-1 if out of vocabulary) and the word offsets that delimit each text."""
        words = arrays.split_words(texts, arrays.ASCII_NON_ALPHANUMERIC)
        return self._vocabulary.get_indexer(words.hashes), words.bounds

    def _terms_of(self, texts: Sequence[str]) -> list[np.ndarray]:
        terms, bounds = self._encode(pa.array(texts))
        return np.split(terms, bounds[1:-1])

    def _document_frequencies(self, documents: DataFrame) -> np.ndarray:
        def add_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in iter_slices(batch["text"]):
                terms, bounds = self._encode(batch["text"][chunk])
                doc_term_keys = (arrays.owners(np.diff(bounds)) * len(total) + terms)[
                    terms >= 0
                ]
                total += np.bincount(
                    np.unique(doc_term_keys) % len(total), minlength=len(total)
                )

        return sum_over_tasks(
            documents.select("text"), add_frequencies, len(self._vocabulary)
        )

    def _scan_slice(self, texts: pa.Array) -> pa.Array:
        terms, bounds = self._encode(texts)
        matches = [[] for _ in range(len(texts))]
        for text_idx, start, template_idx in sorted(self._candidates(terms, bounds)):
            template_terms = self._wordings[template_idx]
            tolerance = self._slack[template_idx]
            window = terms[bounds[text_idx] : bounds[text_idx + 1]][
                max(start - tolerance, 0) : start + len(template_terms) + 2 * tolerance
            ]
            if all(
                _contains_phrase(window, phrase)
                for phrase in self._phrases[template_idx]
            ):
                score = lcs_length(template_terms.tolist(), window.tolist()) / len(
                    template_terms
                )
                if score >= self._min_score:
                    matches[text_idx].append(
                        (
                            template_idx,
                            self._templates[template_idx].label,
                            max(start, 0),
                            score,
                        )
                    )
        fields = np.diff(bounds), pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))
        return pa.StructArray.from_arrays(fields, ["n_words", "matches"])

    def _candidates(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start offset, template index) wherever enough anchors agree on an approximate start."""
        positions = np.flatnonzero(terms >= 0)
        counts = np.diff(self._posting_bounds)[terms[positions]]
        posting_idx = np.repeat(
            self._posting_bounds[terms[positions]], counts
        ) + arrays.positions_within_groups(counts)
        anchor_pos = np.repeat(positions, counts)
        text_idx = np.searchsorted(bounds, anchor_pos, "right") - 1
        template_idx = self._posted_template[posting_idx]
        start = anchor_pos - bounds[text_idx] - self._posted_place[posting_idx]

        # Pack each vote into one sort key, with text and template in the high bits so their ranges stay separate.
        votes = ((text_idx * len(self._templates) + template_idx) << 32) + start
        order = np.argsort(votes)
        votes = votes[order]
        text_idx = text_idx[order]
        start = start[order]
        template_idx = template_idx[order]
        vote_counts = np.searchsorted(
            votes, votes + self._slack[template_idx], "right"
        ) - np.arange(len(votes))
        accepted = np.flatnonzero(vote_counts >= self._quorum[template_idx])
        deduplicated = accepted[
            np.diff(votes[accepted], prepend=-(1 << 32))
            > self._slack[template_idx[accepted]]
        ]
        return zip(
            text_idx[deduplicated].tolist(),
            start[deduplicated].tolist(),
            template_idx[deduplicated].tolist(),
        )


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    return (
        len(terms) >= len(phrase)
        and (sliding_window_view(terms, len(phrase)) == phrase).all(axis=1).any()
    )
