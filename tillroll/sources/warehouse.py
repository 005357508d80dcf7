"""Versioned Parquet tables under one root folder, with atomic multi-table commits.

Spark writes every change to new folders. A numbered JSON manifest in `_versions` then lists the folders that make
up each table. Readers use the latest manifest, so partial writes from a failed job are never visible, and a job
can read a table while writing its next version. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from tillroll.sources.location import Location
from tillroll.star import STAR_TABLES, Star

# Upserts accumulate as merge-on-read layers, which are compacted into one at this threshold.
MAX_LAYERS = 16

_LAYER_COLUMN = "_layer"
_PART = "part"
_COMMIT_LOCK = Lock()


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has committed a change to the same table first."""


@dataclass(frozen=True)
class _Table:
    schema: dict
    folders: dict[str, str]
    upsert_key: list[str] | None = None


class Snapshot:
    """A view of the warehouse at one version, isolated from later commits."""

    def __init__(self, warehouse: Warehouse, version: int, tables: dict[str, _Table]):
        self.warehouse = warehouse
        self.version = version
        self._tables = dict(tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(table for table in self._tables if "/" not in table)

    def staged_tables(self) -> list[str]:
        """Return the names of tables staged by unfinished jobs, in the form `<job>/<table>`."""
        return sorted(table for table in self._tables if "/" in table)

    def parts(self, table: str) -> list[str]:
        """Return the names of the table's independently replaceable partitions, such as months or batches."""
        return sorted(self._folders(table))

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the partitions in `parts`."""
        if table not in self:
            raise MissingTableError(
                f"no table {table} in the warehouse at {self.warehouse.root.uri}"
            )
        metadata = self._tables[table]
        folders = (
            metadata.folders.values()
            if parts is None
            else [metadata.folders[part] for part in parts]
        )
        paths = [f"{self.warehouse.root.uri}/{folder}" for folder in folders]
        spark = self.warehouse.spark
        schema = StructType.fromJson(metadata.schema)
        rows = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], schema).limit(0)
        )
        if metadata.upsert_key and len(paths) > 1:
            layer_window = Window.partitionBy(*metadata.upsert_key).orderBy(
                desc(_LAYER_COLUMN)
            )
            rows = rows.withColumn(_LAYER_COLUMN, rank().over(layer_window)).filter(
                col(_LAYER_COLUMN) == 1
            )
        return rows.drop(_LAYER_COLUMN)

    def star(self) -> Star:
        return Star(*(self.read(table) for table in STAR_TABLES))

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a hash that changes between snapshots if any of the given tables was written to."""
        return sha256(
            json.dumps(
                [self._folders(table) for table in tables], sort_keys=True
            ).encode()
        ).hexdigest()

    def _folders(self, table: str) -> dict[str, str]:
        return self._tables[table].folders if table in self else {}


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after commit."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._tables[table] = _Table(
            rows.schema.jsonValue(), {"all": self._write(table, rows)}
        )

    def put_part(self, table: str, part: str, rows: DataFrame) -> None:
        """Write `rows` as a named partition, overwriting any with the same name so that retries are idempotent."""
        self._tables[table] = _Table(
            rows.schema.jsonValue(),
            {**self._folders(table), part: self._write(table, rows)},
        )

    def put_parts(
        self,
        table: str,
        partition_col: Column,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Partition `rows` by `partition_col` in one write, adding or overwriting only the partitions present."""
        sorted_df = (
            rows.withColumn(_PART, partition_col)
            .hint("rebalance", _PART)
            .sortWithinPartitions(_PART, *sort_by)
        )
        folder = self._write(table, sorted_df, partition_by=[_PART])
        new_folders = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in (self.warehouse.root / folder).names()
        }
        self._tables[table] = _Table(
            rows.schema.jsonValue(), {**self._folders(table), **new_folders}
        )

    def merge_parts(self, table: str, parts: Sequence[str], target_part: str) -> None:
        """Compact several partitions into one."""
        rows = self.read(table, parts)
        self.drop_parts(table, parts)
        self.put_part(table, target_part, rows)

    def upsert(self, table: str, key: Sequence[str], rows: DataFrame) -> None:
        """Upsert `rows`, replacing all existing rows with the same key and writing only the changes."""
        if table in self and self._tables[table].upsert_key != list(key):
            raise ValueError(f"{table} is not a table of upserts by {', '.join(key)}")
        if len(self.parts(table)) >= MAX_LAYERS:
            current_df = self.read(table)
            self.drop(table)
            self.upsert(table, key, current_df)
        layer = len(self.parts(table))
        rows = rows.withColumn(_LAYER_COLUMN, lit(layer))
        folders = {**self._folders(table), str(layer): self._write(table, rows)}
        self._tables[table] = _Table(rows.schema.jsonValue(), folders, list(key))

    def create_if_absent(self, table: str, schema: StructType) -> None:
        self._tables.setdefault(table, _Table(schema.jsonValue(), {}))

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table, replacing any existing table called `new_name`. This is a metadata-only operation."""
        self._tables[new_name] = self._tables.pop(table)

    def drop(self, table: str) -> None:
        """Drop a table from the next version. Its files are retained for readers of earlier snapshots."""
        self._tables.pop(table, None)

    def drop_parts(self, table: str, parts: Collection[str]) -> None:
        """Drop the given partitions from the table if they exist."""
        if table in self:
            remaining_folders = {
                part: folder
                for part, folder in self._folders(table).items()
                if part not in parts
            }
            self._tables[table] = replace(
                self._tables[table], folders=remaining_folders
            )

    def _write(
        self, table: str, rows: DataFrame, partition_by: list[str] | None = None
    ) -> str:
        folder = f"tables/{table.rpartition('/')[2]}-{uuid4().hex}"
        rows.write.parquet(
            f"{self.warehouse.root.uri}/{folder}", partitionBy=partition_by
        )
        return folder


class Warehouse:
    """A collection of versioned tables under `location`, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Location(spark, location)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version for consistent reads across tables."""
        version = self._latest_version()
        manifest = (
            json.loads(self._version_file(version).read_text()) if version else {}
        )
        return Snapshot(
            self,
            version,
            {name: _Table(**metadata) for name, metadata in manifest.items()},
        )

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, parts)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit and is discarded if the block raises."""
        base_snapshot = self.snapshot()
        transaction = Transaction(self, base_snapshot.version, base_snapshot._tables)
        yield transaction
        with _COMMIT_LOCK:
            self._commit(base_snapshot._tables, transaction._tables)

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the current version, for a retention job to delete while no other job runs."""
        tables = self.snapshot()._tables.values()
        referenced = {
            folder.split("/")[1]
            for table in tables
            for folder in table.folders.values()
        }
        return [
            f"{self.root.uri}/tables/{name}"
            for name in (self.root / "tables").names()
            if name not in referenced
        ]

    def _commit(self, before: dict[str, _Table], after: dict[str, _Table]) -> None:
        modified_tables = {
            name for name in before | after if before.get(name) != after.get(name)
        }
        while modified_tables:
            latest = self.snapshot()
            if conflicts := sorted(
                name
                for name in modified_tables
                if latest._tables.get(name) != before.get(name)
            ):
                raise ConcurrentModificationError(
                    f"changed by another job in the meantime: {', '.join(conflicts)}"
                )
            merged_tables = latest._tables | {
                name: after.get(name) for name in modified_tables
            }
            manifest_json = json.dumps(
                {
                    name: asdict(metadata)
                    for name, metadata in merged_tables.items()
                    if metadata
                }
            )
            try:
                return self._version_file(latest.version + 1).create_text(manifest_json)
            except FileExistsError:
                continue

    def _version_file(self, version: int) -> Location:
        return self.root / f"_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the long history that a streaming job produces.
        """
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._version_file(version).exists(),
        )
