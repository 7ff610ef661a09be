"""Row-level validation rules.

Rules are plain column expressions, so any number of them can be checked in one scan without a shuffle.
A rule that evaluates to null, as most do for null input, is not a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, all_of, any_of, as_column, record
from candleworks.functions.text import regex_contains
from candleworks.operators.reshape import tag_rows

Patterns = str | Sequence[str]

_COMBINERS = {"any": any_of, "all": all_of}


@dataclass(frozen=True, eq=False)
class Rule:
    """A named validation condition, with its target column and the observed value to report."""

    name: str
    holds: Column
    subject: Expression | None = None
    observed: Column | None = None

    @property
    def broken(self) -> Column:
        """True where the rule is violated; false or null otherwise."""
        return ~self.holds

    def named(self, name: str) -> Rule:
        """Return a copy of this rule with the given name."""
        return replace(self, name=name)

    def where(self, condition: Expression) -> Rule:
        """Return a copy of this rule that applies only where ``condition`` is true."""
        return replace(self, holds=~as_column(condition) | self.holds)

    def describe(self, observed_type: str = "string", **extra_fields: Column) -> Column:
        """Return a struct of ``check_name``, ``column_name``, ``observed`` and any extra fields."""
        return record(
            check_name=self.name,
            column_name=F.lit(
                self.subject if isinstance(self.subject, str) else None
            ).cast("string"),
            observed=F.lit(self.observed).cast(observed_type),
            **extra_fields,
        )


def find_violations(
    df: DataFrame,
    rules: Iterable[Rule],
    keep_columns: Sequence[str] = ("*",),
    observed_type: str = "string",
) -> DataFrame:
    """Return one row per input row and violated rule, with ``keep_columns`` and the rule's description."""
    return tag_rows(
        df,
        [(rule.broken, rule.describe(observed_type)) for rule in rules],
        keep_columns,
    )


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all of them."""
    return F.coalesce(*[F.when(rule.broken, rule.name) for rule in rules])


def expression_is_true(expression: Expression) -> Rule:
    """Require the expression to be true or null."""
    return Rule("expression_is_true", as_column(expression))


def not_null(column: Expression) -> Rule:
    """Require the value to be non-null."""
    return _build_column_rule("not_null", column, as_column(column).isNotNull())


def is_null(column: Expression) -> Rule:
    """Require the value to be null."""
    return _build_column_rule("is_null", column, as_column(column).isNull())


def is_positive(column: Expression) -> Rule:
    """Require the value to be non-negative. Zero passes."""
    return _build_column_rule("is_positive", column, as_column(column) >= 0)


def between(
    column: Expression,
    min_value: object = None,
    max_value: object = None,
    strictly: bool = False,
) -> Rule:
    """Require the value to be within the bounds. Either bound may be omitted, but not both."""
    if min_value is None and max_value is None:
        raise ValueError("A range needs min_value, max_value or both")
    value, conditions = as_column(column), []
    if min_value is not None:
        conditions.append(value > min_value if strictly else value >= min_value)
    if max_value is not None:
        conditions.append(value < max_value if strictly else value <= max_value)
    return _build_column_rule("between", column, all_of(conditions))


def in_set(column: Expression, values: Iterable[object]) -> Rule:
    """Require the value to be in ``values``."""
    return _build_column_rule(
        "in_set", column, as_column(column).isin([v for v in values if v is not None])
    )


def not_in_set(column: Expression, values: Iterable[object]) -> Rule:
    """Require the value not to be in ``values``."""
    return _build_column_rule("not_in_set", column, ~in_set(column, values).holds)


def not_empty_string(column: Expression, trim: bool = True) -> Rule:
    """Require a non-empty string. By default, spaces (U+0020) are trimmed first."""
    text = F.trim(as_column(column)) if trim else as_column(column)
    return _build_column_rule("not_empty_string", column, text != "")


def length_between(
    column: Expression,
    min_value: int | None = None,
    max_value: int | None = None,
    strictly: bool = False,
) -> Rule:
    """Require the string length, in code points, to be within the bounds."""
    length_rule = between(F.length(as_column(column)), min_value, max_value, strictly)
    return replace(length_rule, name="length_between", subject=column)


def length_equals(column: Expression, value: int) -> Rule:
    """Require the string length, in code points, to equal ``value``."""
    return length_between(column, value, value).named("length_equals")


def matches_regex(
    column: Expression, patterns: Patterns, require: str = "any", flags: str = ""
) -> Rule:
    """Require ``any`` or ``all`` of the regular expressions to match somewhere in the string."""
    matches = [
        regex_contains(column, pattern, flags)
        for pattern in _normalize_patterns(patterns)
    ]
    return _build_column_rule("matches_regex", column, _combine(matches, require))


def avoids_regex(
    column: Expression, patterns: Patterns, require: str = "all", flags: str = ""
) -> Rule:
    """Require ``all`` or ``any`` of the regular expressions to have no match in the string."""
    non_matches = [
        ~regex_contains(column, pattern, flags)
        for pattern in _normalize_patterns(patterns)
    ]
    return _build_column_rule("avoids_regex", column, _combine(non_matches, require))


def matches_like(column: Expression, patterns: Patterns, require: str = "any") -> Rule:
    """Require ``any`` or ``all`` of the ``LIKE`` patterns to match the string."""
    matches = [
        as_column(column).like(pattern) for pattern in _normalize_patterns(patterns)
    ]
    return _build_column_rule("matches_like", column, _combine(matches, require))


def avoids_like(column: Expression, patterns: Patterns, require: str = "all") -> Rule:
    """Require ``all`` or ``any`` of the ``LIKE`` patterns not to match the string."""
    non_matches = [
        ~as_column(column).like(pattern) for pattern in _normalize_patterns(patterns)
    ]
    return _build_column_rule("avoids_like", column, _combine(non_matches, require))


def pair_greater(column: Expression, than: Expression, or_equal: bool = False) -> Rule:
    """Require the first value to be greater than the second. Equal values pass if ``or_equal`` is set."""
    left, right = as_column(column), as_column(than)
    return _build_column_rule(
        "pair_greater", column, left >= right if or_equal else left > right
    )


def pair_equal(column: Expression, to: Expression) -> Rule:
    """Require the two values to be equal."""
    return _build_column_rule("pair_equal", column, as_column(column) == as_column(to))


def combination_in_set(
    columns: Sequence[Expression], values: Iterable[Sequence[object]]
) -> Rule:
    """Require the columns to match an allowed combination. Rows with a null in any of them pass."""
    is_allowed = any_of(
        all_of(
            as_column(column) == value
            for column, value in zip(columns, combination, strict=True)
        )
        for combination in values
    )
    return Rule("combination_in_set", is_allowed | is_missing(columns, "any"))


def unique_within_record(
    columns: Sequence[Expression], ignore_missing: str = "all"
) -> Rule:
    """Require distinct values across the columns of a row. Rows where ``all`` or ``any`` are null pass."""
    all_distinct = all_of(
        left != right for left, right in combinations(map(as_column, columns), 2)
    )
    return Rule(
        "unique_within_record", all_distinct | is_missing(columns, ignore_missing)
    )


def is_missing(columns: Sequence[Expression], how: str) -> Column:
    """Return whether ``all`` or ``any`` of the columns are null."""
    return _combine([as_column(column).isNull() for column in columns], how)


def _build_column_rule(name: str, column: Expression, condition: Column) -> Rule:
    return Rule(name, condition, column, as_column(column))


def _normalize_patterns(patterns: Patterns) -> Sequence[str]:
    return [patterns] if isinstance(patterns, str) else patterns


def _combine(conditions: Sequence[Column], how: str) -> Column:
    if how not in _COMBINERS:
        raise ValueError(f"Expected 'any' or 'all', not {how!r}")
    return _COMBINERS[how](conditions)
