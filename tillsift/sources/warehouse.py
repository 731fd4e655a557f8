"""Parquet tables with atomic publishing.

Spark's overwrite mode deletes the old data before the new data is committed, let alone validated.
Instead, every write goes to a new folder, and a small release manifest then lists the folders that
make up the table:

    <root>/<layer>/<table>/load=<id>/...      immutable data files
    <root>/_releases/<group>/<number>.json    manifests, numbered from 1; the highest is current

Readers see only published folders. A DataFrame stays pinned to the release it was created from, and
a job that stops before writing its manifest has no visible effect.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift.operators.frames import create_small_dataframe
from tillsift.session import run_concurrently, set_defaults
from tillsift.sources.filesystem import FileSystem
from tillsift.sources.tables import PartitionLayout, Table, with_column_descriptions

log = logging.getLogger(__name__)

# State that must be committed atomically with the data, such as a stream's last batch ID.
ProgressMarkers = Mapping[str, int | str]

# After this many consecutive small loads, the next append compacts them into one.
GATHERED_LOADS = 32
SMALL_LOAD_BYTES = 256 << 20

_LISTING_TASKS_PER_CORE = 2
_RELEASE_NUMBER_DIGITS = 10
_RELEASE_FILE_GLOB = "[0-9]" * _RELEASE_NUMBER_DIGITS + ".json"


class TableNotPublished(LookupError):
    """Raised when a table has not been published yet."""


class ConcurrentPublish(RuntimeError):
    """Raised when another job published to the group after this draft began. Safe to rerun."""


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a release manifest. `folders` are relative to the table's root."""

    description: str
    schema: StructType
    layout: PartitionLayout | None = None
    folders: tuple[str, ...] = ()
    hidden: StructType = field(default_factory=StructType)

    @classmethod
    def of(
        cls,
        table: Table,
        layout: PartitionLayout | None = None,
        folders: Collection[str] = (),
    ) -> Self:
        return cls(
            table.description, table.schema, layout, tuple(folders), table.hidden
        )

    @property
    def loads(self) -> list[str]:
        """The distinct loads that contain the table's folders, oldest first."""
        return list(dict.fromkeys(folder.partition("/")[0] for folder in self.folders))

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the folders for the given partitions, specified as ISO dates."""
        partition_values = set(partitions)
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def to_json(self) -> dict:
        layout = asdict(self.layout) if self.layout else None
        schemas = {"schema": self.schema.jsonValue(), "hidden": self.hidden.jsonValue()}
        return {**vars(self), **schemas, "layout": layout}

    @classmethod
    def from_json(cls, entry: dict) -> Self:
        layout = entry["layout"]
        if layout:
            layout = PartitionLayout(
                layout["date_column"], layout["unit"], tuple(layout["cluster_by"])
            )
        schema = StructType.fromJson(entry["schema"])
        hidden = StructType.fromJson(entry.get("hidden", {"fields": []}))
        return cls(
            entry["description"], schema, layout, tuple(entry["folders"]), hidden
        )


@dataclass(frozen=True)
class Release:
    """A versioned snapshot of a table group. Release 0 is the state before the first publish."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)


class Warehouse:
    """Manages the tables under a root path. `on_publish` is called for each published table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_publish: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.on_publish = on_publish
        # By default, Spark lists a table with daily partitions using one task per partition.
        listing_parallelism = str(
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        set_defaults(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        )

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def note_path(self, group: str, number: int) -> str:
        return f"{self.root}/_releases/{group}/{number:0{_RELEASE_NUMBER_DIGITS}}.json"

    def release(self, group: str) -> Release:
        """Return a group's current release, ignoring older manifests and unrelated files."""
        manifest_name = self.files.last_name(
            f"{self.root}/_releases/{group}", _RELEASE_FILE_GLOB
        )
        if manifest_name is None:
            return Release()
        return self._read_note(group, int(manifest_name.removesuffix(".json")))

    def releases_before(self, group: str, number: int) -> Iterator[Release]:
        """Yield a group's releases before `number`, newest first, until a manifest is missing."""
        for previous_number in range(number - 1, 0, -1):
            if not self.files.exists(self.note_path(group, previous_number)):
                return
            yield self._read_note(group, previous_number)

    def _read_note(self, group: str, number: int) -> Release:
        manifest = json.loads(self.files.read_text(self.note_path(group, number)))
        tables = {
            name: StoredTable.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        return Release(number, tables, manifest["marks"])

    def tables(self) -> list[Table]:
        """List all published tables."""
        return [
            Table(
                *name.split("."),
                stored.description,
                stored.schema,
                group,
                stored.hidden,
            )
            for group in self.files.names(f"{self.root}/_releases")
            for name, stored in self.release(group).tables.items()
        ]

    def table(self, name: str) -> Table:
        """Look up a published table by its `<layer>.<table>` name."""
        for table in self.tables():
            if str(table) == name:
                return table
        raise TableNotPublished(f"{name} is not published in {self.root}")

    def exists(self, table: Table) -> bool:
        return str(table) in self.release(table.group).tables

    def describe(self, table: Table, release: Release | None = None) -> StoredTable:
        """Return a table's published metadata, including its description, schema and folders."""
        stored = (release or self.release(table.group)).tables.get(str(table))
        if stored is None:
            raise TableNotPublished(f"{table} is not published in {self.root}")
        return stored

    def read(self, table: Table, release: Release | None = None) -> DataFrame:
        """Read a table's current rows. Pass one `release` for consistent reads across tables."""
        stored = self.describe(table, release)
        return self.scan(table, stored.schema, stored.folders)

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions from the current release, without listing the others."""
        stored = self.describe(table)
        return self.scan(table, stored.schema, stored.folders_of(partitions))

    def scan(
        self, table: Table, schema: StructType, folders: Collection[str]
    ) -> DataFrame:
        """Read the given folders of a table, with columns in schema order."""
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        base_path = self.folder(table)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        # Spark moves the partition column to the end and drops its description, so restore both.
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).to(
            schema.toNullable()
        )

    def draft(self) -> "Draft":
        """Start a draft in which changes are staged for validation before publishing."""
        return Draft(self)

    def replace(
        self, table: Table, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Atomically overwrite a table with `rows`. A failed write leaves the old data intact."""
        with self.draft() as draft:
            draft.replace(table, rows, layout)
            draft.publish()

    def create(self, *tables: Table, layout: PartitionLayout | None = None) -> None:
        """Publish an empty table for each of `tables` that does not exist yet."""
        with self.draft() as draft:
            for table in tables:
                draft.create(table, layout)
            draft.publish()

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.draft() as draft:
            draft.replace(table, draft.read(table), draft.stored(table).layout)
            draft.publish()

    def unreleased_folders(self, table: Table) -> list[str]:
        """List the load folders that the current release does not reference.

        They are retained for in-flight readers. A retention job may delete those older than the
        longest-running job.
        """
        referenced_loads = set(self.describe(table).loads)
        base_path = self.folder(table)
        return [
            f"{base_path}/{load}"
            for load in self.files.names(base_path)
            if load not in referenced_loads
        ]


class Draft:
    """Staged writes that are not yet visible to readers, limited to one write per table.

    A draft uses optimistic concurrency control: it pins each group's release on first access, and
    publishing fails if a newer one exists. When used as a context manager, it deletes its
    unpublished data at the end of the block.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._load = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        self._bases: dict[str, Release] = {}
        self._changes: dict[Table, StoredTable] = {}
        self._unpublished: set[tuple[Table, str]] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for table, load in self._unpublished:
            self.warehouse.files.remove(f"{self.warehouse.folder(table)}/{load}")

    def base(self, group: str) -> Release:
        """Return this draft's base release for a group, pinning it on first access."""
        if group not in self._bases:
            self._bases.setdefault(group, self.warehouse.release(group))
        return self._bases[group]

    def stored(self, table: Table) -> StoredTable:
        """Return a table's metadata in the base release. A missing table is treated as empty."""
        return self.base(table.group).tables.get(str(table), StoredTable.of(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions from the base release, including hidden columns."""
        stored = self.stored(table)
        folders = (
            stored.folders if partitions is None else stored.folders_of(partitions)
        )
        return self._scan(table, folders)

    def read_since(self, table: Table, previous_release: Release) -> DataFrame:
        """Like `read`, but only for folders written after `previous_release`."""
        previous_folders = set(
            previous_release.tables.get(str(table), StoredTable.of(table)).folders
        )
        return self._scan(
            table, [f for f in self.stored(table).folders if f not in previous_folders]
        )

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this draft wrote to a table from the staged files."""
        return self.warehouse.scan(table, table.schema, [self._load])

    def create(self, table: Table, layout: PartitionLayout | None = None) -> None:
        """Stage an empty table if it does not already exist."""
        if str(table) not in self.base(table.group).tables:
            self._changes[table] = StoredTable.of(table, layout)

    def replace(
        self, table: Table, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Stage a full overwrite of a table."""
        self._write(table, rows, layout, kept=())

    def append(self, table: Table, rows: DataFrame) -> None:
        """Stage an append to a table.

        A long run of earlier small loads is also compacted into one, so the number of folders in a
        release grows with the table's size rather than with the number of batches.
        """
        self._write(
            table, rows, self.stored(table).layout, kept=self._gather_small_loads(table)
        )

    def replace_each(
        self,
        outputs: Mapping[Table, DataFrame],
        layouts: Mapping[Table, PartitionLayout | None] | None = None,
    ) -> None:
        """Run `replace` for several tables concurrently."""
        layouts = layouts or {}
        writes = (
            partial(self.replace, t, rows, layouts.get(t))
            for t, rows in outputs.items()
        )
        run_concurrently(self.warehouse.spark, writes)

    def append_each(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Run `append` for several tables concurrently."""
        writes = (partial(self.append, table, rows) for table, rows in outputs.items())
        run_concurrently(self.warehouse.spark, writes)

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Stage an overwrite of the given partitions. Those with no new rows are cleared."""
        stored = self.stored(table)
        replaced_folders = set(stored.folders_of(partitions))
        self._write(
            table,
            rows,
            stored.layout,
            [f for f in stored.folders if f not in replaced_folders],
        )

    def publish(self, *tables: Table, marks: ProgressMarkers | None = None) -> None:
        """Publish the given tables, or all changed tables. Each group is committed atomically."""
        tables = tables or tuple(self._changes)
        for group in dict.fromkeys(table.group for table in tables):
            group_tables = [table for table in tables if table.group == group]
            self._release(group, group_tables, marks or {})
            for table in group_tables:
                log.info("published %s", table)
                if self.warehouse.on_publish:
                    self.warehouse.on_publish(table)

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = StructType([*self.stored(table).schema, *table.hidden])
        return self.warehouse.scan(table, schema, folders)

    def _gather_small_loads(self, table: Table) -> Collection[str]:
        """Compact the last `GATHERED_LOADS` loads if all are small. Return the table's folders."""
        stored = self.stored(table)
        base_path = self.warehouse.folder(table)
        recent_loads = stored.loads[-GATHERED_LOADS:]
        sizes = (
            self.warehouse.files.size(f"{base_path}/{load}") for load in recent_loads
        )
        if len(recent_loads) < GATHERED_LOADS or any(
            size > SMALL_LOAD_BYTES for size in sizes
        ):
            return stored.folders
        small_folders = [
            folder
            for folder in stored.folders
            if folder.partition("/")[0] in recent_loads
        ]
        rows = self._scan(table, small_folders)
        older_folders = stored.folders[: -len(small_folders)]
        return (
            *older_folders,
            *self._write_load(table, rows, stored.layout, f"{self._load}-gathered"),
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        layout: PartitionLayout | None,
        kept: Collection[str],
    ) -> None:
        self.base(table.group)
        new_folders = self._write_load(table, rows, layout, self._load)
        self._changes[table] = StoredTable.of(table, layout, (*kept, *new_folders))

    def _write_load(
        self, table: Table, rows: DataFrame, layout: PartitionLayout | None, load: str
    ) -> list[str]:
        """Write rows as a new load, and return its folders."""
        rows = with_column_descriptions(rows, table)
        path = f"{self.warehouse.folder(table)}/{load}"
        if self.warehouse.files.exists(path):
            raise ValueError(f"this draft has already written {table}")
        self._unpublished.add((table, load))
        if not layout:
            rows.write.parquet(path)
            return [load]
        layout.arrange(rows).write.partitionBy(layout.partition_column).parquet(path)
        return [
            f"{load}/{name}" for name in self.warehouse.files.names(path) if "=" in name
        ]

    def _release(self, group: str, tables: list[Table], marks: ProgressMarkers) -> None:
        base, fs = self.base(group), self.warehouse.files
        changed_tables = {str(table): self._changes.pop(table) for table in tables}
        release = Release(
            base.number + 1, {**base.tables, **changed_tables}, {**base.marks, **marks}
        )
        entries = {name: stored.to_json() for name, stored in release.tables.items()}
        manifest = json.dumps({"tables": entries, "marks": release.marks})
        # A rename can succeed and still report an error, so exclude these loads from cleanup first.
        loads = {(table, load) for table, load in self._unpublished if table in tables}
        self._unpublished -= loads
        try:
            fs.publish_text(self.warehouse.note_path(group, release.number), manifest)
        except FileExistsError:
            self._unpublished |= loads
            raise ConcurrentPublish(
                f"{group} has moved on from release {base.number}"
            ) from None
        self._bases[group] = release
