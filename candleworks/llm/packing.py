"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous steps.

A piece longer than half the capacity starts a new sequence, whose free space is a *gap*. All other
pieces start out waiting. Each step:

1. Range-partitions the waiting pieces by descending length into equal-sized ranges, and routes to each
   range the smallest gaps that fit its pieces. Range bounds are computed from the row count per size,
   and rows of the same size are split by hash, so skewed lengths cannot overload a task.
2. Packs all ranges in parallel. Each piece takes the smallest gap it fits in; when pieces compete for
   a gap, the higher-ranked one (longer, then earlier) takes priority.
3. Stores the remaining gaps, which shorter pieces from other ranges fill in the next step.

A range fills a gap until none of its pieces fits, which at least halves the gap, so few steps are
needed. The result is within a few sequences of sequential best-fit decreasing. The steps process
only sizes and row ids, and every step is checkpointed.

Columns other than ``length`` are passed through unchanged, and empty input produces empty output. See
``tokens.token_pieces`` for how null, empty and very long texts are handled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.columns import unique_column_name
from candleworks.llm.tasks import add_package_to_worker_path
from candleworks.llm.tokens import SEQUENCE_TOKENS
from candleworks.operators.columns import union_all
from candleworks.scratch import materialize
from candleworks.session import get_shuffle_partitions

MIN_RANGE_PIECES = 4_000
MAX_RANGE_PIECES = 250_000

# Each state row is a waiting piece, a gap or a placed piece. A gap's id is its sequence id.
_WAITING, _GAP, _PLACED = 0, 1, 2
_STATE_SCHEMA = pa.schema(
    dict.fromkeys(["kind", "id", "size", "sequence_id", "offset"], pa.int64())
)
_ROUTES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["kind", "size", "block", "low", "high", "range", "openings"], pa.int64()
    )
)
_SPARE_GAPS = 16


def pack_best_fit(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, range_pieces: int | None = None
) -> DataFrame:
    """Pack rows by ``length`` and add ``sequence_id`` and ``offset``, replacing existing columns of those names.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Duplicate rows are treated as separate pieces. A row whose length is null, below 1 or above the
    capacity cannot be placed and gets nulls. The placement of equal-length pieces depends on the
    input order.

    ``range_pieces`` sets the number of pieces per task. By default, pieces are spread over the
    session's shuffle partitions, clamped to between ``MIN_RANGE_PIECES`` and ``MAX_RANGE_PIECES`` per task.
    """
    id_col = unique_column_name(pieces, "_number")
    length = F.col("length").cast("long")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    is_short = length.between(1, capacity // 2)
    is_long = length.between(capacity // 2 + 1, capacity)
    state = indexed.where(is_short | is_long).select(
        F.when(is_short, _WAITING).otherwise(_GAP).cast("long").alias("kind"),
        F.col(id_col).alias("id"),
        F.when(is_short, length).otherwise(capacity - length).alias("size"),
    )

    placements = []
    while (size_counts := _count_sizes(state))[_WAITING]:
        next_state = materialize(
            _step(state, size_counts, capacity, range_pieces, seed=len(placements))
        )
        placed = next_state.where(F.col("kind") == _PLACED)
        placements.append(
            placed.select(F.col("id").alias(id_col), "sequence_id", "offset")
        )
        state = next_state.where(F.col("kind") != _PLACED).select("kind", "id", "size")

    initial_placement = {
        "sequence_id": F.when(is_long, F.col(id_col)),
        "offset": F.when(is_long, 0).cast("long"),
    }
    packed = indexed.where(~is_short.eqNullSafe(True)).withColumns(initial_placement)
    if placements:
        packed = packed.unionByName(
            indexed.where(is_short).join(union_all(placements), id_col)
        )
    return packed.drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _count_sizes(state: DataFrame) -> dict[int, dict[int, int]]:
    """Count rows by kind and size. At most ``2 * capacity`` counts are collected to the driver."""
    size_counts = {_WAITING: {}, _GAP: {}}
    for kind, size, count in state.groupBy("kind", "size").count().collect():
        size_counts[kind][size] = count
    return size_counts


def _step(
    state: DataFrame,
    size_counts: Mapping[int, Mapping[int, int]],
    capacity: int,
    range_pieces: int | None,
    seed: int,
) -> DataFrame:
    """Pack all ranges once and return the new state. Gaps too small for any waiting piece are dropped."""
    spark = state.sparkSession
    pieces_per_partition = math.ceil(
        sum(size_counts[_WAITING].values()) / get_shuffle_partitions(spark)
    )
    range_size = range_pieces or min(
        max(pieces_per_partition, MIN_RANGE_PIECES), MAX_RANGE_PIECES
    )
    routes = spark.createDataFrame(
        _table(_RangePlan(size_counts, capacity, range_size).routes(), _ROUTES_SCHEMA)
    )
    count_rows = [
        (kind, size, count)
        for kind in size_counts
        for size, count in size_counts[kind].items()
    ]
    counts = spark.createDataFrame(
        _table(
            count_rows, pa.schema(dict.fromkeys(["kind", "size", "count"], pa.int64()))
        )
    )

    salted = (
        state.where(F.col("size") >= min(size_counts[_WAITING]))
        .join(F.broadcast(counts), ["kind", "size"])
        .withColumn("ticket", F.pmod(F.xxhash64("id", F.lit(seed)), "count"))
    )
    join_condition = (
        (salted["kind"] == routes["kind"])
        & (salted["size"] == routes["size"])
        & (F.floor(salted["ticket"] / range_size) == routes["block"])
        & salted["ticket"].between(routes["low"], routes["high"] - 1)
    )
    routed = salted.join(F.broadcast(routes), join_condition, "left").select(
        salted["kind"], "id", salted["size"], "range", "openings"
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        return _table(list(_pack_range(rows, capacity)), _STATE_SCHEMA)

    add_package_to_worker_path()
    schema = ", ".join(f"{name} long" for name in _STATE_SCHEMA.names)
    packed = (
        routed.where(F.col("range").isNotNull())
        .groupBy("range")
        .applyInArrow(pack_group, schema)
    )
    unassigned = routed.where(F.col("range").isNull()).select("kind", "id", "size")
    return packed.unionByName(unassigned, allowMissingColumns=True)


def _pack_range(rows: pa.Table, capacity: int) -> Iterator[tuple]:
    """Place the pieces of one range in rank order and yield its new state rows."""
    sequence_quota = rows["openings"][0].as_py()
    sorted_rows = rows.sort_by(
        [("size", "descending"), ("kind", "descending"), ("id", "ascending")]
    )
    gaps = _BestFitPool()
    for kind, row_id, size in zip(
        *(sorted_rows[name].to_numpy().tolist() for name in ("kind", "id", "size"))
    ):
        if kind == _GAP:
            gaps.add(size, row_id)
            continue
        gap = gaps.take_successor(size)
        if gap is None and sequence_quota:
            gap = (capacity, row_id)
            sequence_quota = sequence_quota - 1
        if gap is None:
            yield _WAITING, row_id, size, None, None
        else:
            gap_size, sequence_id = gap
            gaps.add(gap_size - size, sequence_id)
            yield _PLACED, row_id, size, sequence_id, capacity - gap_size
    while gap := gaps.take_successor(1):
        gap_size, sequence_id = gap
        yield _GAP, sequence_id, gap_size, None, None


@dataclass
class _BestFitPool:
    """A pool of items keyed by size that supports popping the smallest item of at least a given size."""

    sizes: list[int] = field(default_factory=list)
    things: dict[int, list] = field(default_factory=lambda: defaultdict(list))

    def add(self, size: int, item: object) -> None:
        if not self.things[size]:
            insort(self.sizes, size)
        self.things[size].append(item)

    def take_successor(self, min_size: int) -> tuple | None:
        index = bisect_left(self.sizes, min_size)
        if index == len(self.sizes):
            return None
        size = self.sizes[index]
        if len(self.things[size]) == 1:
            del self.sizes[index]
        return size, self.things[size].pop()


class _RangePlan:
    """The range bounds for one step, computed from row counts alone.

    In descending length order, each range reserves as many best-fit gaps as its pieces need. This
    includes the space that longer pieces will leave, which may not be available until the next step.
    A range may start new sequences only for the pieces that remain.
    """

    def __init__(
        self,
        size_counts: Mapping[int, Mapping[int, int]],
        capacity: int,
        range_size: int,
    ):
        self._capacity = capacity
        self._per_range = range_size
        self._claims: dict[tuple[int, int], Counter] = defaultdict(Counter)
        # The first range depends on no other range, so every step places at least that range's pieces.
        self._openings = Counter({0: 2 * range_size + _SPARE_GAPS})
        self._room = _BestFitPool()
        for size, count in size_counts[_GAP].items():
            self._room.add(size, (count, True))
        start_rank = 0
        for length, count in sorted(size_counts[_WAITING].items(), reverse=True):
            for range_id, low, high in _split_range_into_blocks(
                start_rank, start_rank + count, range_size
            ):
                self._claim(range_id, length, high - low)
            start_rank += count

    def routes(self) -> list[tuple]:
        """Map the salt (``ticket``) intervals of each kind and size to ranges, in a few rows per size and per range."""
        routes = []
        for (kind, size), reservations in self._claims.items():
            start, last_range_id = 0, max(reservations)
            for range_id, count in reservations.items():
                if kind == _GAP and range_id == last_range_id:
                    # Salts are hash-based, so over-allocate to make sure enough gaps are routed.
                    count += 4 * math.isqrt(count) + _SPARE_GAPS
                for block, low, high in _split_range_into_blocks(
                    start, start + count, self._per_range
                ):
                    routes.append(
                        (
                            kind,
                            size,
                            block,
                            low,
                            high,
                            range_id,
                            self._openings[range_id],
                        )
                    )
                start += count
        return routes

    def _claim(self, range_id: int, length: int, num_pieces: int) -> None:
        self._claims[_WAITING, length][range_id] += num_pieces
        while num_pieces:
            best_fit = self._room.take_successor(length)
            gap_size, (num_available, gap_exists) = best_fit or (
                self._capacity,
                (num_pieces, False),
            )
            pieces_per_gap = min(gap_size // length, num_pieces)
            num_reserved = min(num_available, num_pieces // pieces_per_gap)
            num_pieces -= num_reserved * pieces_per_gap
            self._room.add(gap_size - pieces_per_gap * length, (num_reserved, False))
            if best_fit is None:
                self._openings[range_id] += num_reserved
            elif num_reserved < num_available:
                self._room.add(gap_size, (num_available - num_reserved, gap_exists))
            if gap_exists:
                self._claims[_GAP, gap_size][range_id] += num_reserved


def _split_range_into_blocks(
    low: int, high: int, block_size: int
) -> Iterator[tuple[int, int, int]]:
    """Split ``[low, high)`` at multiples of ``block_size``, yielding the block index, start and end of each part."""
    for block in range(low // block_size, (high - 1) // block_size + 1):
        yield block, max(low, block * block_size), min(high, (block + 1) * block_size)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)), schema=schema)
