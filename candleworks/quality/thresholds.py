"""Warning and error thresholds for a check's failure count."""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, WARN, ERROR = "pass", "warn", "error"
THRESHOLD_KEYS = ("severity", "warn_if", "error_if")

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def status(
    failures: Column, severity: str = ERROR, warn_if: str = "!=0", error_if: str = "!=0"
) -> Column:
    """Return the check status for a failure count.

    The status is 'error' if ``severity`` is 'error' and ``error_if`` is met, otherwise 'warn' if
    ``warn_if`` is met, otherwise 'pass'. Each condition compares the count to an integer, e.g. ``>10``.
    """
    if severity not in (WARN, ERROR):
        raise ValueError(f"severity must be {WARN!r} or {ERROR!r}, not {severity!r}")
    is_error = _evaluate_threshold(error_if, failures) & F.lit(severity == ERROR)
    return (
        F.when(is_error, ERROR)
        .when(_evaluate_threshold(warn_if, failures), WARN)
        .otherwise(PASS)
    )


def _evaluate_threshold(condition: str, failures: Column) -> Column:
    match = re.fullmatch(r"\s*([!<=>]+)\s*(\d+)\s*", condition)
    if not match or match[1] not in _COMPARISONS:
        raise ValueError(
            f"A threshold is one of {', '.join(_COMPARISONS)} and a whole number, not {condition!r}"
        )
    return _COMPARISONS[match[1]](failures, int(match[2]))
