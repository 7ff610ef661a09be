"""Helpers for running NumPy code in Spark tasks, slicing text batches to bound memory usage."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
BATCH_GROUP_BYTES = 40 << 20
_ROW_BYTES = 64
_CELLS_PER_ROW = 32


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices that exceed ``max_bytes`` by at most one value. Values are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def split_batches(batches: Batches) -> Batches:
    """Split each batch by applying ``iter_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def group_batches(
    batches: Batches, max_bytes: int = BATCH_GROUP_BYTES
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of consecutive batches that exceed ``max_bytes`` by at most one batch."""
    batch_group, group_bytes = [], 0
    for batch in batches:
        batch_group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= max_bytes:
            yield batch_group
            batch_group, group_bytes = [], 0
    if batch_group:
        yield batch_group


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column one slice at a time, returning one value per text.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    add_package_to_worker_path()
    return F.arrow_udf(apply, result_type)(F.make_valid_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package importable on the workers."""
    add_package_to_worker_path()
    return df.mapInArrow(func, schema)


def sum_over_tasks(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], *shape: int
) -> np.ndarray:
    """Use ``accumulate`` to add each batch to a per-task array of the given shape, then sum the arrays.

    The element-wise sum runs in Spark, so the driver collects one array regardless of the task count.
    """
    cell_columns = [f"cell_{position}" for position in range(_CELLS_PER_ROW)]
    size = math.prod(shape)
    buffer_shape = (math.ceil(size / _CELLS_PER_ROW), _CELLS_PER_ROW)

    def compute_partial_sum(batches: Batches) -> Batches:
        buffer = np.zeros(buffer_shape)
        for batch in batches:
            accumulate(buffer.ravel()[:size].reshape(shape), batch)
        nonzero_rows = np.flatnonzero(buffer.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *(column[nonzero_rows] for column in buffer.T)],
            ["row", *cell_columns],
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in cell_columns)])
    row_indices, *sums = (
        map_batches(df, compute_partial_sum, schema)
        .groupBy("row")
        .sum(*cell_columns)
        .toArrow()
        .columns
    )
    total = np.zeros(buffer_shape)
    total[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total.ravel()[:size].reshape(shape)


def add_package_to_worker_path() -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, in case it is neither installed nor shipped."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
