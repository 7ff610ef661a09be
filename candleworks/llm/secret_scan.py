"""Secret detection and redaction, using only Spark built-ins and no shuffle.

Regular expressions detect secrets with a known format. Any other long token is flagged if the
character-level Markov models classify it as random rather than as an identifier.

Each text is scanned in full and independently of its id and of other rows, so duplicate rows get equal
results. A null or empty text has no secrets. Other columns are dropped from scan results and passed
through by redaction. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.columns import (
    extract_byte_ranges,
    bind_once,
    complement_ranges,
    unique_column_name,
)
from candleworks.llm.markov import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
REDACTED = "[REDACTED]"

# Match an assignment to a credential-like name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}+"
_HEX_PATTERN = r"[0-9a-f]{24,}+"
_MIN_ASSIGNED_LENGTH = 6

_TextTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern matching and randomness scoring.

    A token of at least ``min_length`` characters is random if the model scores it above ``min_score``.
    The score is a mean, so a few unusual transitions can dominate it in a short token such as a timestamp.
    Below ``long_length`` characters, the summed log-likelihood ratio must therefore also exceed ``min_evidence``.
    """

    model: RandomnessModel
    min_length: int = 12
    min_score: float = 0.3
    long_length: int = 20
    min_evidence: float = 10.0

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, as zero-based, end-exclusive code point offsets.

        Spans are sorted by start, then by kind: assign, access, hex, random. An assignment's span covers its
        value; with ``whole_matches``, it starts at the key name instead. Spans of the same kind never
        overlap, but spans of different kinds may. A null text has no spans.
        """
        kinds = F.lit([*PATTERN_KINDS, RANDOM_KIND])
        return F.transform(
            F.sort_array(self._locate(text, F.length, whole_matches)),
            lambda span: F.struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    def scan(self, documents: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Return ``doc_id`` and the secret ``spans`` for every row."""
        return documents.select(
            "doc_id", self.spans(F.col("text"), whole_matches).alias("spans")
        )

    def redact(self, text: Column, marker: str = REDACTED) -> Column:
        """Replace each secret, or group of overlapping secrets, with ``marker``. Nulls are preserved."""

        def redact_spans(spans: Column) -> Column:
            segments = extract_byte_ranges(
                text,
                complement_ranges(spans["start"], spans["end"], F.octet_length(text)),
            )
            return F.when(F.size(spans) > 0, F.array_join(segments, marker)).otherwise(
                text
            )

        return bind_once(self._locate(text, F.octet_length), redact_spans)

    def redact_documents(self, documents: DataFrame) -> DataFrame:
        """Redact ``text``, keeping all rows and columns. If ``n_chars`` exists, update it where the text changed."""
        temp_col = unique_column_name(documents, "_redacted")
        updates = {"text": F.col(temp_col)}
        if "n_chars" in documents.columns:
            updates["n_chars"] = F.when(
                F.col(temp_col) != F.col("text"), F.length(temp_col)
            ).otherwise(F.col("n_chars"))
        return (
            documents.withColumn(temp_col, self.redact(F.col("text")))
            .withColumns(updates)
            .drop(temp_col)
        )

    def _locate(
        self, text: Column, length_fn: _TextTransform, whole_matches: bool = False
    ) -> Column:
        """Find secret spans of all kinds, with offsets in the unit that ``length_fn`` measures."""
        text = F.coalesce(text, F.lit(""))

        def extract_assigned_secret(match: Column) -> Column:
            value = F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1)
            return F.when(
                F.length(value) >= _MIN_ASSIGNED_LENGTH,
                match if whole_matches else value,
            )

        def extract_random_token(token: Column) -> Column:
            length = F.length(token)
            short_threshold = F.when(
                length < self.long_length,
                self.min_evidence / F.greatest(length - 1, F.lit(1)),
            )
            return F.when(
                self.model.score(token)
                > F.greatest(short_threshold, F.lit(self.min_score)),
                token,
            )

        rules: list[tuple[str, _TextTransform]] = [
            (_ASSIGNMENT_PATTERN, extract_assigned_secret),
            (_ACCESS_KEY_PATTERN, lambda match: match),
            (_HEX_PATTERN, lambda match: match),
            (rf"[A-Za-z0-9+/_-]{{{self.min_length},}}+", extract_random_token),
        ]
        return F.concat(
            *(
                _find_secret_spans(text, length_fn, rank, *rule)
                for rank, rule in enumerate(rules)
            )
        )


def _find_secret_spans(
    text: Column,
    length_fn: _TextTransform,
    rank: int,
    pattern: str,
    extract_fn: _TextTransform,
) -> Column:
    """Return (start, rank, end) for the secrets at the ends of a pattern's leftmost, non-overlapping matches.

    Spark does not report match offsets, so they are computed as prefix sums over the lengths of the
    matches and of the gaps between them.
    """

    def locate_secrets(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, end: Column) -> Column:
                start = end - length_fn(extract_fn(match))
                return F.struct(
                    start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")
                )

            return F.filter(
                F.zip_with(matches, ends, build_span),
                lambda span: span["start"].isNotNull(),
            )

        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        return bind_once(_prefix_sums(offset_deltas, F.size(matches)), build_spans)

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_secrets)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending one total at a time would take quadratic time."""
    strides = F.filter(
        F.lit([1 << power for power in range(31)]), lambda stride: stride < count
    )

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    return F.aggregate(strides, values, add_shifted)
