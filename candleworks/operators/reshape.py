"""Pivot, unpivot and explode operations."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.core import Expression, any_of, as_column, named
from candleworks.operators.columns import columns_except
from candleworks.operators.ranking import column_values

MAX_PIVOT_COLUMNS = 10_000


def slugify(text: str) -> str:
    """Convert text to a column name that needs no quoting: lowercase letters, digits and underscores."""
    words = re.split(r"[ -]+", text.lower())
    slug = "_".join("".join(re.findall(r"\w", word, re.ASCII)) for word in words)
    return f"_{slug}" if slug[:1].isdigit() else slug


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: Expression,
    values: Iterable[object],
    then_value: Column | int = 1,
    else_value: Column | int | None = 0,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, object], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
    slug: bool = True,
) -> DataFrame:
    """Pivot to one column per value in a single aggregation.

    A row contributes ``then_value`` to the columns whose value it matches and ``else_value`` to the
    others. Unlike ``GroupedData.pivot``, the comparison is configurable and missing values can count as 0.
    """
    pivot_columns = []
    for value in values:
        name = f"{prefix}{value}{suffix}"
        case_expr = F.when(compare(as_column(column), value), then_value).otherwise(
            else_value
        )
        pivot_columns.append(
            aggregate(case_expr).alias(slugify(name) if slug else name)
        )
    return df.groupBy(*group_by).agg(*pivot_columns)


def pivot_on_all_values(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    prefix: str = "",
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> tuple[DataFrame, dict[str, object]]:
    """Pivot each group's row counts to one column per distinct value, including null, most frequent first.

    Returns the wide DataFrame and a mapping from each new column name to its value. Names that
    collide case-insensitively get a numeric suffix. Raises ``ValueError`` rather than dropping values
    if there are more than ``max_columns``.
    """
    values = [value for value, _ in column_values(df, column).take(max_columns + 1)]
    if len(values) > max_columns:
        raise ValueError(
            f"{column} has more than {max_columns} values, which is too many for a column each"
        )
    used_names = {name.lower() for name in group_by}
    value_by_name = {}
    for value in values:
        base = prefix + (slugify("null" if value is None else str(value)) or "blank")
        name = next(
            n
            for n in chain([base], (f"{base}_{i}" for i in count(2)))
            if n.lower() not in used_names
        )
        used_names.add(name.lower())
        value_by_name[name] = value
    # Pre-aggregate so that only one row per group and value is compared against all pivot values.
    counts = df.groupBy(*group_by, named(column).alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    pivot_columns = [
        F.sum(
            F.when(F.col("_value").eqNullSafe(value), F.col("_rows")).otherwise(0)
        ).alias(name)
        for name, value in value_by_name.items()
    ]
    return (
        counts.groupBy(*group_by).agg(*pivot_columns)
        if pivot_columns
        else counts.select(*group_by)
    ), value_by_name


def unpivot(
    df: DataFrame,
    identifiers: Sequence[str] = (),
    remove: Iterable[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``identifiers`` or ``remove`` into rows. Null values are kept."""
    fields = [
        named(name).cast(cast_to).alias(name)
        for name in columns_except(df, [*identifiers, *remove])
    ]
    return df.unpivot(
        [named(name) for name in identifiers], fields, field_name, value_name
    )


def tag_rows(
    df: DataFrame, tags: Sequence[tuple[Column, Column]], keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Explode each input row into one row per matching ``(condition, struct)`` tag, in a single scan.

    The result has the ``keep`` columns and the struct's fields. Rows that match no condition are
    filtered out first, so the predicate can be pushed down to the scan.
    """
    candidates = df.where(any_of(condition for condition, _ in tags))
    tag = F.explode(
        F.array(*[F.when(condition, fields) for condition, fields in tags])
    ).alias("_tag")
    tagged = candidates.select(*keep, tag).where(F.col("_tag").isNotNull())
    return tagged.select("*", "_tag.*").drop("_tag")
