"""Versioned Parquet tables with atomic writes.

Spark's ``append`` and ``overwrite`` modes expose partial writes. Instead, each write goes to a new
folder and becomes visible only once a commit file lists it among the table's current folders::

    <table>/version=3/event_date=2025-03-14/part-*.parquet
    <table>/_commits/0/3
    <table>/_pins/audit_branch

A table supports one writer at a time and any number of readers. Data is never deleted:
``Table.unused_folders`` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candleworks.session import apply_table_settings
from candleworks.sources.files import HadoopFileSystem

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Commit files are sharded into subfolders so that finding the latest avoids a full listing.
NOTES_PER_FOLDER = 1000


@dataclass(frozen=True)
class Snapshot:
    """A committed state of a table. Version 0 is the state before the first write.

    A writer can tag a write with an idempotency token, ``<writer>/<step>``, to check later whether it
    was committed. ``progress`` holds each writer's last step. ``layout`` is the table's partition spec.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, str] = field(default_factory=dict)
    layout: dict[str, str] = field(default_factory=dict)

    def has(self, token: str | None) -> bool:
        """Return whether ``token`` matches its writer's last committed write."""
        return (
            token is not None
            and _parse_writer_progress([token]).items() <= self.progress.items()
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed. It can only be committed on top of version ``based_on``."""

    based_on: int
    version: int
    folders: list[str]
    row_count: int | None = None


@dataclass(frozen=True)
class CompactionResult:
    """The number of data files in the current snapshot before and after compaction."""

    files_before: int
    files_after: int


def partition_of(folder: str) -> tuple[str, ...]:
    """Parse the partition values from the path of a snapshot folder."""
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr([_build_cast_sql("NULL", column) for column in schema])
    )


def _build_cast_sql(value: str, column: StructField) -> str:
    return f"CAST({value} AS {column.dataType.simpleString()}) AS `{column.name}`"


def _parse_writer_progress(tokens: Iterable[str | None]) -> dict[str, str]:
    return dict(token.rpartition("/")[::2] for token in tokens if token is not None)


class Table:
    """A versioned table at ``path``, created on the first write.

    ``partition_by`` is a column name, or a mapping of names to SQL expressions of date or integer type.
    Partition columns outside the schema are hidden from readers. The first write fixes the expressions
    for all later writes. Within a partition's files, rows are sorted by the ``sort_by`` expressions.
    A null in a ``required`` column fails the entire write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | Mapping[str, str] | None = None,
        sort_by: Iterable[str] = (),
        required: Iterable[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema.toNullable()
        self.partition_by = (
            {partition_by: partition_by}
            if isinstance(partition_by, str)
            else dict(partition_by or {})
        )
        self.sort_by = tuple(sort_by)
        self.required = frozenset(required)
        self._files = HadoopFileSystem(spark, self.path)
        apply_table_settings(spark)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the current snapshot by default."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot()
        commit_metadata = self._files.read_note(_commit_file_path(version))
        if commit_metadata is None:
            raise LookupError(f"{self.path} has no version {version}")
        return Snapshot(**commit_metadata)

    def existing(self) -> Self:
        """Return this table, raising if it has no commits so that a mistyped path is not read as empty."""
        if not self.snapshot().version:
            raise LookupError(f"{self.path} has never been written")
        return self

    def read(self, pin: str | None = None) -> DataFrame:
        """Read the current snapshot or a pinned one. Later writes do not affect the result."""
        return self.read_folders((self.pinned(pin) if pin else self.snapshot()).folders)

    def read_between(
        self, start_snapshot: Snapshot, end_snapshot: Snapshot
    ) -> DataFrame:
        """Read the rows in ``end_snapshot`` that were written after ``start_snapshot``."""
        start_folders = set(start_snapshot.folders)
        return self.read_folders(
            folder for folder in end_snapshot.folders if folder not in start_folders
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the current contents of the partitions that ``rows`` belong to."""
        return self.read_folders(self._folders_touched(self.snapshot(), rows))

    def read_range(self, first: object, last: object) -> DataFrame:
        """Read the current date partitions from ``first`` to ``last`` inclusive, without listing other folders."""
        return self.read_folders(
            f
            for f in self.snapshot().folders
            if str(first) <= partition_of(f)[0] <= str(last)
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of a snapshot or staged write."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(self.schema)
        )

    def append(
        self, rows: DataFrame, token: str | None = None, **write_options: object
    ) -> int:
        """Append rows and return the count. Empty input or a replay of a writer's last token commits nothing."""
        current = self.snapshot()
        if current.has(token):
            return 0
        staged = self.draft(rows, current, **write_options)
        if staged.row_count:
            self.commit(staged, current.folders, [token])
        return staged.row_count

    def replace(self, rows: DataFrame, token: str | None = None) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        staged = self.draft(rows)
        self.commit(staged, tokens=[token])
        return staged.row_count

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        token: str | None = None,
        onward_from: DataFrame | None = None,
    ) -> int:
        """Rewrite the partitions affected by ``updates_df`` as ``merge_fn(existing_df, updates_df)``.

        If ``onward_from`` is given, its rows select the partitions instead, along with all that differ
        only by a later date in the last partition column. Other partitions are neither read nor written.
        Replaying a writer's last token is a no-op. Returns the number of rows written.
        """
        current = self.snapshot()
        if current.has(token):
            return 0
        if onward_from is None:
            affected_folders = self._folders_touched(current, updates_df)
        else:
            affected_folders = self._folders_touched(current, onward_from, onward=True)
        return self.rewrite(
            current,
            affected_folders,
            lambda existing_df: merge_fn(existing_df, updates_df),
            [token],
        )

    def rewrite(
        self,
        snapshot: Snapshot,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
        tokens: Iterable[str | None] = (),
    ) -> int:
        """Rewrite ``folders`` of the current ``snapshot`` with ``transform`` and return the number of rows written."""
        staged = self.draft(transform(self.read_folders(folders)), snapshot)
        self.commit(staged, sorted(set(snapshot.folders) - set(folders)), tokens)
        return staged.row_count

    def gather(self, min_folders: int) -> int:
        """Compact partitions that span at least ``min_folders`` folders and return the number of rows rewritten."""
        current = self.snapshot()
        folder_counts = Counter(map(partition_of, current.folders))
        fragmented = [
            folder
            for folder in current.folders
            if folder_counts[partition_of(folder)] >= min_folders
        ]
        if not fragmented:
            return 0
        return self.rewrite(
            current,
            fragmented,
            lambda rows: rows if self.partition_by else rows.hint("rebalance"),
        )

    def compact(self) -> CompactionResult:
        """Compact each partition into a single folder. Rows, pins and writer progress are preserved."""
        files_before = self._count_files()
        return CompactionResult(
            files_before,
            self._count_files() if self.gather(min_folders=2) else files_before,
        )

    def next_version(self, base: Snapshot) -> int:
        """Return the first version after ``base`` that is not already taken by an abandoned write."""
        return next(
            version
            for version in count(base.version + 1)
            if not self._files.exists(f"version={version}")
        )

    def draft(self, rows: DataFrame, base: Snapshot | None = None) -> StagedWrite:
        """Stage a write on top of ``base`` or the current snapshot. Readers cannot see it until it is committed."""
        base = base or self.snapshot()
        layout = self._layout(base)
        version = self.next_version(base)
        rows = self._conform(rows, layout)
        if layout:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *layout).sortWithinPartitions(
                *layout, *map(F.expr, self.sort_by)
            )
        metrics = Observation()
        observed_df = rows.observe(metrics, F.count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self.path}/version={version}", partitionBy=list(layout)
        )
        return StagedWrite(
            base.version,
            version,
            self._descend(f"version={version}", len(layout)),
            metrics.get["rows"],
        )

    def commit(
        self,
        staged: StagedWrite,
        keep_folders: Iterable[str] = (),
        tokens: Iterable[str | None] = (),
    ) -> None:
        """Commit a new snapshot consisting of the staged write and ``keep_folders``."""
        base = self.snapshot()
        if base.version != staged.based_on:
            raise RuntimeError(f"Another writer changed {self.path} during this write")
        snapshot = Snapshot(
            staged.version,
            [*keep_folders, *staged.folders],
            base.progress | _parse_writer_progress(tokens),
            self._layout(base),
        )
        self._files.write_note(_commit_file_path(staged.version), asdict(snapshot))

    def pin(self, name: str) -> Snapshot:
        """Pin the current snapshot as ``name``. Pins are immutable, so an existing pin is left unchanged."""
        if name not in self._files.names("_pins"):
            self._files.write_note(
                f"_pins/{name}", {"version": self.existing().snapshot().version}
            )
        return self.pinned(name)

    def pinned(self, name: str) -> Snapshot:
        """Return the snapshot pinned as ``name``."""
        pin_metadata = self._files.read_note(f"_pins/{name}")
        if pin_metadata is None:
            raise LookupError(f"{self.path} has no pin named {name!r}")
        return self.snapshot(pin_metadata["version"])

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned data folders that neither the current snapshot nor any pin references.

        Uses only the stored metadata, regardless of the schema and partitioning the table was opened with.
        """
        current = self.snapshot()
        snapshots = [current, *map(self.pinned, self._files.names("_pins"))]
        referenced = {folder for snapshot in snapshots for folder in snapshot.folders}
        depth = max((folder.count("/") for folder in referenced), default=0)
        return [
            f"{self.path}/{folder}"
            for name in self._files.names()
            if name.startswith("version=")
            and int(name.removeprefix("version=")) < current.version
            for folder in self._descend(name, depth)
            if folder not in referenced
        ]

    def _latest_version(self) -> int:
        for shard in sorted(map(int, self._files.names("_commits")), reverse=True):
            if versions := self._files.names(f"_commits/{shard}"):
                return max(map(int, versions))
        return 0

    def _layout(self, snapshot: Snapshot) -> dict[str, str]:
        if not snapshot.version:
            return self.partition_by
        if list(snapshot.layout) != list(self.partition_by):
            raise ValueError(
                f"{self.path} was not created with the partitioning {list(self.partition_by)}"
            )
        return snapshot.layout

    def _conform(self, rows: DataFrame, layout: Mapping[str, str]) -> DataFrame:
        columns = []
        for column in self.schema:
            value = layout.get(column.name, f"`{column.name}`")
            if column.name in self.required:
                value = (
                    f"coalesce({value}, raise_error('{column.name} must not be null'))"
                )
            columns.append(_build_cast_sql(value, column))
        hidden_columns = [
            f"{value} AS `{name}`"
            for name, value in layout.items()
            if name not in self.schema.names
        ]
        conformed_df = rows.selectExpr(*columns, *hidden_columns)
        # The union rebinds the rows to this table's SparkSession; a streaming query uses its own session.
        return empty_dataframe(self.spark, conformed_df.schema).union(conformed_df)

    def _folders_touched(
        self, snapshot: Snapshot, rows: DataFrame, onward: bool = False
    ) -> list[str]:
        if not snapshot.layout or not snapshot.folders:
            return snapshot.folders
        exprs = [
            F.coalesce(F.expr(value).cast("string"), F.lit(NULL_PARTITION))
            for value in snapshot.layout.values()
        ]
        affected = set(map(tuple, rows.select(exprs).distinct().collect()))
        min_dates = {
            partition[:-1]: partition[-1]
            for partition in sorted(affected, reverse=True)
            if onward
        }

        def is_affected(partition: tuple[str, ...]) -> bool:
            return partition in affected or (
                partition[:-1] in min_dates
                and partition[-1] > min_dates[partition[:-1]]
            )

        return [
            folder for folder in snapshot.folders if is_affected(partition_of(folder))
        ]

    def _descend(self, folder: str, depth: int) -> list[str]:
        if not depth:
            return [folder]
        return [
            leaf
            for name in self._files.names(folder)
            for leaf in self._descend(f"{folder}/{name}", depth - 1)
        ]

    def _count_files(self) -> int:
        return len(self.read().inputFiles())


def _commit_file_path(version: int) -> str:
    return f"_commits/{version // NOTES_PER_FOLDER}/{version}"


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at ``path``, falling back to plain Parquet if it has no commits."""
    current = Table(spark, path, StructType()).snapshot()
    if not current.version:
        return spark.read.parquet(path)
    paths = [f"{path}/{folder}" for folder in current.folders]
    return spark.read.option("basePath", path).parquet(*paths).drop("version")
