"""Atomic commits to plain Parquet tables using the write-audit-publish pattern.

Spark's overwrite deletes the old rows before the new ones exist, and its append can fail partway through. Each change
is therefore staged in its own directory, invisible to readers. Publishing commits a small JSON manifest that lists the
active directories along with job metadata (`notes`), such as which months are loaded. Readers use the latest manifest,
and a named table is also registered as a view in the Spark catalog.

    <table>/_published/0000000007.json
    <table>/write=<random>/pickup_date=2025-01-31/part-*.parquet

A table supports one writer at a time; a writer that hits a commit conflict fails without changing the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from cabstand.filesystem import create_file, is_file, list_names, read_text
from cabstand.functions.clock import pickup_date, trip_date
from cabstand.schema import DATE_PARTITION_COLUMN
from cabstand.sources import views
from cabstand.sources.folders import arrange_for_folders
from cabstand.workspace import runs_on_one_machine

WRITE_PREFIX = "write="

_METADATA_DIR = "_published"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A pickup date as yyyy-MM-dd, or None for trips with a null pickup time.
PartitionDate = str | None

_process_write_paths: set[str] = set()


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Methods return modified copies, invisible to other readers until `publish`."""

    spark: SparkSession
    location: str
    schema: StructType
    by_pickup: bool
    name: str | None = None
    edition: int = 0
    folders: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def dates(self) -> list[PartitionDate]:
        """The partition date of each data directory. Dates that span several directories are repeated."""
        return [_parse_partition_date(folder) for folder in self.folders]

    def read(self, with_file: bool = False) -> DataFrame:
        """Read all rows, adding each row's file path as `file` if `with_file` is set.

        Tables partitioned by pickup date also include the partition column, which enables partition pruning.
        """
        schema = StructType(
            [
                *self.schema,
                *[StructField(DATE_PARTITION_COLUMN, DateType())] * self.by_pickup,
            ]
        )
        if self.folders:
            reader = self.spark.read.schema(schema).option("basePath", self.location)
            rows = reader.parquet(
                *(f"{self.location}/{folder}" for folder in self.folders)
            )
            file_path = col("_metadata.file_path")
        else:
            rows = self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
            file_path = lit("")
        return rows.select(*schema.names, *[file_path.alias("file")] * with_file)

    def only(self, dates: Collection[PartitionDate]) -> Table:
        """Return a copy with only the partitions for `dates`."""
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if _parse_partition_date(folder) in dates
            ),
        )

    def without(self, dates: Collection[PartitionDate]) -> Table:
        """Return a copy without the partitions for `dates`."""
        return self.only(set(self.dates).difference(dates))

    def apart_from(self, folders: Collection[str]) -> Table:
        """Return a copy without the given data directories."""
        return replace(
            self, folders=tuple(sorted(set(self.folders).difference(folders)))
        )

    def emptied(self) -> Table:
        """Return a copy with no rows."""
        return replace(self, folders=())

    def including(self, *staged_writes: Table) -> Table:
        """Return a copy with the rows of `staged_writes` appended."""
        return replace(
            self,
            folders=self.folders
            + tuple(folder for write in staged_writes for folder in write.folders),
        )

    def noting(self, **notes: Any) -> Table:
        """Return a copy with `notes` merged into its metadata. Values must be JSON-serializable."""
        return replace(self, notes={**self.notes, **notes})

    def draft(self, rows: DataFrame, arranged: bool = False) -> Table:
        """Stage `rows` in a new directory, cast to the table schema, and return a snapshot of only those rows.

        Set `arranged` to skip the shuffle for rows already repartitioned by `deal_into_files`.
        """
        write_dir = f"{WRITE_PREFIX}w{uuid.uuid4().hex}"
        path = f"{self.location}/{write_dir}"
        _process_write_paths.add(path)
        rows = rows.select(*(col(f.name).cast(f.dataType) for f in self.schema))
        if not self.by_pickup:
            rows.write.parquet(path)
            return replace(self, folders=(write_dir,))
        if arranged:
            rows = rows.withColumn(
                DATE_PARTITION_COLUMN, pickup_date()
            ).sortWithinPartitions(DATE_PARTITION_COLUMN, rows.columns[0])
        else:
            rows = arrange_for_folders(rows, DATE_PARTITION_COLUMN, pickup_date())
        rows.write.partitionBy(DATE_PARTITION_COLUMN).parquet(path)
        partition_dirs = [
            entry
            for entry in list_names(self.spark, path)
            if entry.startswith(DATE_PARTITION_COLUMN)
        ]
        return replace(
            self, folders=tuple(f"{write_dir}/{entry}" for entry in partition_dirs)
        )

    def publish(self, *staged_writes: Table) -> Table:
        """Commit this snapshot's rows and metadata, plus any `staged_writes`, as the next table version."""
        snapshot = replace(self.including(*staged_writes), edition=self.edition + 1)
        manifest = {
            attr: getattr(snapshot, attr)
            for attr in ("by_pickup", "name", "folders", "notes")
        }
        content = json.dumps(
            {"schema": snapshot.schema.jsonValue(), **manifest}
        ).encode()
        create_file(
            self.spark, _version_file_path(self.location, snapshot.edition), content
        )
        return snapshot.shown_by_name()

    def overwrite(self, rows: DataFrame) -> Table:
        """Atomically replace the table's contents with `rows`, which may be derived from the table itself."""
        return self.emptied().publish(self.draft(rows))

    def shown_by_name(self) -> Table:
        """Create or replace the catalog view over this snapshot, if the table has a name."""
        if self.name:
            views.create_or_replace_view(
                self.spark, self.name, self.location, self.schema, self.folders
            )
        return self


def find_table(spark: SparkSession, table: str, last_seen: int = 0) -> Table | None:
    """Return a table's latest version, or None if it does not exist. `table` is a path or a name in the warehouse.

    Jobs that reopen a table repeatedly can pass their `last_seen` version to avoid listing earlier ones.
    """
    location = _resolve_location(spark, table)
    edition = _find_latest_version(spark, location, last_seen)
    if not edition:
        return None
    manifest = json.loads(read_text(spark, _version_file_path(location, edition)))
    return Table(
        spark,
        location,
        StructType.fromJson(manifest["schema"]),
        manifest["by_pickup"],
        manifest["name"],
        edition,
        tuple(manifest["folders"]),
        manifest["notes"],
    )


def open_table(spark: SparkSession, table: str, last_seen: int = 0) -> Table:
    """Return a table's latest version. Raise `FileNotFoundError` if it does not exist."""
    snapshot = find_table(spark, table, last_seen)
    if snapshot is None:
        raise FileNotFoundError(f"no table at {_resolve_location(spark, table)}")
    return snapshot


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    by_pickup: bool = False,
    name: str | None = None,
) -> Table:
    """Create an empty table. If it already exists, keep its definition and rows and refresh its catalog view.

    A table specified by path is registered in the catalog only if `name` is also given.
    """
    existing = find_table(spark, table)
    if existing:
        return existing.shown_by_name()
    location = _resolve_location(spark, table)
    if "/" not in table:
        name = table
        if location.startswith("file:") and not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.sql.warehouse.dir to a folder that all executors share, or give a path"
            )
    if set(list_names(spark, location)) - {_METADATA_DIR}:
        raise FileExistsError(f"{location} already holds something other than a table")
    name = name and views.resolve_view_name(spark, name, location)
    return Table(spark, location, schema.toNullable(), by_pickup, name).publish()


def save_table(rows: DataFrame, table: str) -> DataFrame:
    """Overwrite a table with `rows`, creating it if needed, and return a DataFrame over the written data."""
    return create_table(rows.sparkSession, table, rows.schema).overwrite(rows).read()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, selecting only the columns in its declared schema."""
    snapshot = open_table(spark, table)
    return snapshot.read().select(*snapshot.schema.names)


def count_rows_by_date(trips: DataFrame) -> dict[PartitionDate, int]:
    """Return the number of trips per pickup date."""
    counts = trips.groupBy(trip_date(trips).alias("day")).count()
    return dict(counts.select(col("day").cast("string"), "count").collect())


def list_version_files(spark: SparkSession, location: str) -> list[str]:
    """Return the paths of a table's manifests, oldest first."""
    metadata_dir = f"{location}/{_METADATA_DIR}"
    return [
        f"{metadata_dir}/{name}"
        for name in list_names(spark, metadata_dir)
        if name.endswith(".json")
    ]


def written_by_this_process(write_path: str) -> bool:
    """Return whether `Table.draft` created `write_path` since the library was imported."""
    return write_path in _process_write_paths


def _version_file_path(location: str, edition: int) -> str:
    return f"{location}/{_METADATA_DIR}/{edition:010d}.json"


def _find_latest_version(spark: SparkSession, location: str, edition: int) -> int:
    """Return the latest version, or 0. Versions run consecutively from 1, so probe from `edition` if it exists."""
    if not edition or not is_file(spark, _version_file_path(location, edition)):
        files = list_version_files(spark, location)
        return int(files[-1].rpartition("/")[2].removesuffix(".json")) if files else 0
    while is_file(spark, _version_file_path(location, edition + 1)):
        edition += 1
    return edition


def _parse_partition_date(folder: str) -> PartitionDate:
    date = folder.rpartition("=")[2]
    return None if date == _NULL_PARTITION else date


def _resolve_location(spark: SparkSession, table: str) -> str:
    if "/" in table:
        return table.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"
