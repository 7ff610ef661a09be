"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert to a Column, parsing strings as SQL (a column name, nested field or expression)."""
    return F.expr(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, quoted so that it may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def record(**fields: object) -> Column:
    """Build a struct with the given field names. Values that are not columns become literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
