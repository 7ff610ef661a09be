"""Native Spark expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_HASH_RANGE = 1 << 40


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows that have a duplicate or null ID but different text."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a holdout fold deterministically, based only on ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def complement_ranges(starts: Column, ends: Column, length: Column) -> Column:
    """Return the gaps in ``0..length`` not covered by the given ranges, as sorted ``(start, end)`` structs.

    Input ranges may overlap or be adjacent. The first and last gaps are included even when empty, so
    exactly one covered range lies between consecutive gaps.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.array_append(F.sort_array(starts), length),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return bind_once(
        F.size(starts),
        lambda last_idx: F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == last_idx),
        ),
    )


def extract_byte_ranges(text: Column, byte_ranges: Column) -> Column:
    """Extract the substrings at the given UTF-8 byte ranges. Unlike code point offsets, byte offsets need no scan."""
    return bind_once(
        text.cast("binary"),
        lambda data: F.transform(
            byte_ranges,
            lambda span: F.substring(
                data, span["start"] + 1, span["end"] - span["start"]
            ).cast("string"),
        ),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``max_rows`` rows by a hash of ``doc_id``, or return all rows if there are at most ``max_rows``."""
    sampling_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    # Pre-filter to keep the final top-k small regardless of the number of upstream tasks.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(sampling_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(sampling_hash)
        .limit(max_rows)
    )
