"""Tables with one current row per primary key, backed by Parquet folders or a Spark connector."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtide.folders import exists, list_names, read_text, write_text
from logtide.functions.times import utc_day
from logtide.relational import latest_per_key, union_all

log = logging.getLogger(__name__)

# Reads must merge all upserts since the last compaction, so compact once this many are pending.
COMPACT_AFTER = 50

# Commits are stored in a tree with this many entries per folder, so finding the latest avoids a full listing.
FAN_OUT = 100
_LEVELS = ("era", "age", "generation")

_LAYOUT, _CHANGES = "layout", "changes"
_CONTENTS = "_contents.json"
_WRITE_LOCKS: dict[str, RLock] = {}

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, primary key, sort order and partitioning.

    ``time`` names the key column whose UTC ``day`` partitions the table. ``order`` is the sort order that suits
    its queries, with a ``-`` prefix for descending. Duplicate keys are resolved by last-write-wins, unless
    ``version`` names a column whose highest value takes precedence.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    time: str | None = None
    version: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return ["day"] if self.time else []

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns from ``rows`` and cast them to the declared types."""
        schema = StructType.fromDDL(self.schema)
        return rows.selectExpr(
            *(
                f"CAST({column.name} AS {column.dataType.simpleString()})"
                for column in schema
            )
        )

    def with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", utc_day(self.time)) if self.time else rows

    def sort_order(self) -> list[Column]:
        names = [*self.partition_columns, *self.order]
        return [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in names
        ]


class _Commit(NamedTuple):
    """A table subfolder holding row-level deltas (``changes``) or base files for some or all days (``layout``)."""

    number: int
    kind: str
    label: str
    folder: str


class _Snapshot(NamedTuple):
    """Current table state: the manifest of the latest layout commit, plus the upserts committed since."""

    days: dict[str, str]
    loads: list[str]
    folded: list[str]
    pending: list[_Commit]


@dataclass(frozen=True)
class ParquetTable:
    """A keyed merge-on-read table stored in ``root/<name>``, created on first write.

    Each commit is a new numbered subfolder that becomes visible once marked complete. Nothing is overwritten, so
    readers never see partial writes and an interrupted job can safely be rerun. A layout commit's manifest lists
    the folder of every day partition, so reads and writes never look further back than the latest manifest.

    A write may pass a ``label`` as an idempotency key, and is skipped if that label is already recorded. Labels from
    ``replace_days`` are retained indefinitely; upsert labels expire at the second subsequent compaction. Concurrent
    writes are safe across threads of one application, but not across applications.
    """

    spark: SparkSession
    root: str
    layout: TableLayout

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.layout.name}"

    def read(self, key_filter: RowFilter = _identity) -> DataFrame:
        """Read the current rows. Filters on key columns and on ``day`` are pushed down to the scan.

        Pass other key selections, such as a join, as ``key_filter`` to apply them before the shuffle.
        """
        return (
            self._resolve(*self._live_folders(), key_filter)
            .filter("NOT deleted")
            .drop("deleted")
        )

    def read_versions(self) -> DataFrame:
        """Read all row versions not yet removed by compaction, skipping the deduplication shuffle."""
        return (
            union_all(map(self._scan, self._live_folders()))
            .filter("NOT deleted")
            .drop("deleted", "write")
        )

    def upsert(
        self, rows: DataFrame, label: str = "", delete: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the rows in ``delete``, writing only those changes as a delta commit."""
        with self._lock:
            if self.has_write(label):
                return
            changes = self._stored(rows)
            if delete is not None:
                changes = changes.unionByName(self._stored(delete, deleted=True))
            if order := self.layout.sort_order():
                changes = changes.sortWithinPartitions(*order)
            self._commit(changes, _CHANGES, label)
            if len(self._state().pending) >= COMPACT_AFTER:
                self.compact()

    def merge(self, rows: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert a large batch and compact the affected day partitions for efficient reads."""
        with self._lock:
            if any(self._live_folders()):
                self.upsert(rows, delete=delete)
                self.compact()
            else:
                self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""
        with self._lock:
            self._lay_out(self._stored(rows), keep_other_days=False)

    def replace_days(self, rows: DataFrame, label: str = "") -> None:
        """Replace only the day partitions present in ``rows`` (dynamic partition overwrite)."""
        with self._lock:
            if not self.has_write(label):
                self.compact()
                self._lay_out(self._stored(rows), label)

    def compact(self) -> None:
        """Merge pending upserts into the affected day partitions. Other partitions are neither read nor written."""
        with self._lock:
            base, deltas = self._live_folders()
            if deltas:
                merged = self._resolve(base, deltas)
                self._lay_out(
                    merged.filter(day_partition_filter(self._scan(deltas)))
                    if self.layout.time
                    else merged
                )

    def has_write(self, label: str) -> bool:
        if not label:
            return False
        snapshot = self._state()
        return label in (
            *snapshot.loads,
            *snapshot.folded,
            *(commit.label for commit in snapshot.pending),
        )

    def superseded_folders(self) -> list[str]:
        """List folders that new reads no longer use. A retention job can delete them once in-flight reads finish."""
        commits = list(filter(self._finished, self._writes()))
        live = {folder for folders in self._live_folders() for folder in folders}
        latest_layout = next(
            (commit for commit in commits if commit.kind == _LAYOUT), None
        )
        superseded: set[str] = set()
        for commit in commits:
            partitions = set(self._parts(commit).values())
            superseded |= (
                partitions - live
                if partitions & live or commit == latest_layout
                else {commit.folder}
            )
        return sorted(superseded)

    @property
    def _lock(self) -> RLock:
        return _WRITE_LOCKS.setdefault(self.folder, RLock())

    def _stored(self, rows: DataFrame, deleted: bool = False) -> DataFrame:
        return self.layout.with_day(self.layout.conform(rows)).withColumn(
            "deleted", F.lit(deleted)
        )

    def _lay_out(
        self, rows: DataFrame, label: str = "", keep_other_days: bool = True
    ) -> None:
        # Range partitioning splits a high-volume day across files, each covering a distinct sort key range.
        if order := self.layout.sort_order():
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        previous = self._state()
        new_commit = self._commit(rows, _LAYOUT, label, self.layout.partition_columns)
        day_paths = {
            day: folder.removeprefix(self.folder)
            for day, folder in self._parts(new_commit).items()
        }
        manifest = {
            "days": previous.days | day_paths if keep_other_days else day_paths,
            "loads": [*previous.loads, label] if label else previous.loads,
            "folded": [commit.label for commit in previous.pending] or previous.folded,
        }
        write_text(self.spark, f"{new_commit.folder}/{_CONTENTS}", json.dumps(manifest))

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        partition_by: list[str] | None = None,
    ) -> _Commit:
        number = next((commit.number for commit in self._writes()), 0) + 1
        levels = (
            f"{name}={number // FAN_OUT ** (len(_LEVELS) - depth):08d}"
            for depth, name in enumerate(_LEVELS)
        )
        folder = "/".join(
            [self.folder, *levels, f"write={number:010d}-{kind}-{label or uuid4().hex}"]
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, partitionBy=partition_by)
        return _Commit(number, kind, label, folder)

    def _resolve(
        self, base: list[str], deltas: list[str], key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Return each key's latest version, keeping new tombstones so an emptied partition is still rewritten."""
        if not deltas:
            return key_filter(self._scan(base)).filter("NOT deleted").drop("write")
        versions = self._scan(deltas)
        if base:
            versions = versions.union(self._scan(base).filter("NOT deleted"))
        key = [*self.layout.key, *self.layout.partition_columns]
        return latest_per_key(
            key_filter(versions), key, self.layout.version or "write"
        ).drop("write")

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromDDL(self.layout.schema)
        if self.layout.time and "day" not in schema.names:
            schema.add("day", "date")
        schema.add("deleted", "boolean").add("write", "string")
        if folders:
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*folders)
            )
        else:
            rows = _create_empty_df(self.spark, schema)
        return rows.select(schema.names).withColumn(
            "write", F.substring_index("write", "-", 1).cast("long")
        )

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest base folder of each day partition, and the delta folders of pending upserts."""
        snapshot = self._state()
        return [self.folder + path for path in snapshot.days.values()], [
            commit.folder for commit in snapshot.pending
        ]

    def _state(self) -> _Snapshot:
        pending: list[_Commit] = []
        for commit in filter(self._finished, self._writes()):
            if commit.kind == _LAYOUT:
                return _Snapshot(
                    **json.loads(read_text(self.spark, f"{commit.folder}/{_CONTENTS}")),
                    pending=pending,
                )
            pending.append(commit)
        return _Snapshot({}, [], [], pending)

    def _writes(self, subpath: str = "") -> Iterator[_Commit]:
        """Yield commits, newest first, listing folders lazily."""
        for name in reversed(list_names(self.spark, self.folder + subpath)):
            level, _, value = name.partition("=")
            if level in _LEVELS:
                yield from self._writes(f"{subpath}/{name}")
            elif level == "write":
                if not subpath:
                    raise ValueError(
                        f"{self.folder} has the flat layout of version 0.1 and must be loaded anew"
                    )
                number, kind, label = value.split("-", 2)
                yield _Commit(
                    int(number), kind, label, f"{self.folder}{subpath}/{name}"
                )

    def _finished(self, commit: _Commit) -> bool:
        return exists(
            self.spark,
            f"{commit.folder}/{_CONTENTS if commit.kind == _LAYOUT else '_SUCCESS'}",
        )

    def _parts(self, commit: _Commit) -> dict[str, str]:
        if commit.kind == _CHANGES or not self.layout.time:
            return {"": commit.folder}
        names = list_names(self.spark, commit.folder)
        return {
            name: f"{commit.folder}/{name}" for name in names if name.startswith("day=")
        }


@dataclass(frozen=True)
class ConnectorTable:
    """An existing database table whose Spark connector upserts by primary key in append mode."""

    spark: SparkSession
    source_format: str
    layout: TableLayout
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.source_format).options(
            table=self.layout.name, **self.options
        )
        rows = self.layout.conform(reader.load())
        return rows if "day" in rows.columns else self.layout.with_day(rows)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert ``rows``. ``label`` is ignored because the write is already idempotent."""
        writer = self.layout.conform(rows).write.format(self.source_format)
        writer.options(table=self.layout.name, **self.options).mode("append").save()

    def merge(self, rows: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert ``rows``. Append mode cannot delete, so rows in ``delete`` only trigger a warning."""
        if delete is not None and (n_stale := delete.count()):
            log.warning(
                "%d rows of %s no longer hold and must be deleted in the database",
                n_stale,
                self.layout.name,
            )
        self.upsert(rows)


Table = ParquetTable | ConnectorTable


def read_append_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an append-only streaming output table. The result is empty before the first micro-batch."""
    if not exists(spark, folder):
        return _create_empty_df(spark, StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(folder)


def day_partition_filter(rows: DataFrame) -> Column:
    """Build a predicate matching the ``day`` values in ``rows``, using literals to enable partition pruning."""
    days = [
        f"date_from_unix_date({day})"
        for (day,) in rows.select(F.unix_date("day")).distinct().collect()
    ]
    return F.expr(f"day IN ({', '.join(days)})") if days else F.lit(False)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
