"""Versioned Parquet tables with atomic multi-table commits.

A load updates several tables, and plain Parquet has no transactions. Every write therefore goes
to a new folder, and a job commits by adding a numbered manifest to ``<root>/_published`` that
lists each table's current folders. Readers use the latest manifest, so they never see a partial
load, and a failed job leaves only unreferenced folders.

Nothing is overwritten or deleted. A root supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.stacking import create_empty_df
from tillhouse.sources import files

# The version in which each row was added. Null for rows in external files.
VERSION_COLUMN = "_version"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, keys and data folders.

    A row in ``upserts`` supersedes any older row with the same key. Columns whose names start
    with an underscore are internal: writers may omit them and readers do not see them.
    """

    schema: StructType
    key: Sequence[str] = ()
    refers_to: Mapping[str, str] = field(default_factory=dict)
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    clustered_by: Sequence[str] = ()

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort rows by ``clustered_by``, falling back to the key.

        Filtered scans can then skip most files and row groups using min/max statistics.
        """
        cluster_columns = self.clustered_by or self.key
        if not cluster_columns:
            return rows.hint("rebalance")
        return rows.repartitionByRange(*cluster_columns).sortWithinPartitions(
            *cluster_columns
        )

    def written_after(self, version: int) -> Table:
        """Return a copy of the table with only the folders written after ``version``."""
        folders, upserts = (
            [folder for folder in folder_list if get_folder_version(folder) > version]
            for folder_list in (self.folders, self.upserts)
        )
        return dataclasses.replace(self, folders=folders, upserts=upserts)


def _is_external_folder(folder: str) -> bool:
    """Return whether a folder is external (a full URI) rather than relative to the root."""
    return ":/" in folder


def get_folder_version(folder: str) -> int:
    """Return the version a folder was written for, or 0 if it is external."""
    return (
        0
        if _is_external_folder(folder)
        else int(posixpath.basename(folder).partition("-")[0])
    )


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def _get_manifest_path(root: str, version: int) -> str:
    return f"{root}/_published/{version:012d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search, to avoid listing every manifest.

    This relies on version numbers being contiguous.
    """
    version, step = 0, 1
    while step:
        if files.exists(spark, _get_manifest_path(root, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version


@dataclass(frozen=True)
class Snapshot:
    """The tables under a root at a given version. Version 0 has no tables.

    ``progress`` records the position of each job that writes to the tables, such as a stream's
    last micro-batch.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> Snapshot:
        """Load the snapshot at the given version, defaulting to the latest."""
        version = _find_latest_version(spark, root) if version is None else version
        if version == 0:
            return cls(spark, root)
        manifest = json.loads(files.read_text(spark, _get_manifest_path(root, version)))
        tables = {
            name: Table(**{**entry, "schema": StructType.fromJson(entry["schema"])})
            for name, entry in manifest["tables"].items()
        }
        return cls(spark, root, version, tables, manifest["progress"])

    def path(self, folder: str) -> str:
        """Return the full path of a folder listed in the manifest."""
        return folder if _is_external_folder(folder) else f"{self.root}/{folder}"

    def scan(self, table: Table) -> DataFrame:
        """Read a table with its upserts applied, including internal columns."""
        schema = StructType([*table.schema, StructField(VERSION_COLUMN, LongType())])

        def read_folders(folders: Sequence[str]) -> DataFrame:
            if not folders:
                return create_empty_df(self.spark, schema)
            return self.spark.read.schema(schema).parquet(*map(self.path, folders))

        base_df = read_folders(table.folders)
        if not table.upserts:
            return base_df
        upserts_df = read_folders(table.upserts)
        unchanged_df = base_df.join(upserts_df, list(table.key), "left_anti")
        if len(table.upserts) > 1:
            upserts_df = last_per_key(upserts_df, table.key, [VERSION_COLUMN])
        return upserts_df.unionByName(unchanged_df)

    def read(self, name: str) -> DataFrame:
        """Read a table. The DataFrame is unaffected by later commits."""
        return _drop_internal_columns(self.scan(self.tables[name]))

    def read_since(self, name: str, version: int) -> DataFrame:
        """Read the rows written after ``version`` without scanning older folders."""
        recent_df = self.scan(self.tables[name].written_after(version))
        return _drop_internal_columns(recent_df.filter(col(VERSION_COLUMN) > version))


class WriteTransaction:
    """Writes staged on top of a snapshot, invisible to readers until :meth:`publish`.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self.version = base.version + 1
        self.tables = dict(base.tables)
        self.progress = dict(base.progress)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return _drop_internal_columns(self.base.scan(self.tables[name]))

    def read_appended(self, name: str) -> DataFrame:
        """Read only the rows appended to a table in this transaction."""
        return _drop_internal_columns(
            self.base.scan(self.tables[name].written_after(self.base.version))
        )

    def write_folder(self, name: str, rows: DataFrame) -> str:
        """Write rows to a new data folder. A new table takes its schema from the rows."""
        table = self.tables.setdefault(name, Table(rows.schema))
        version = (
            col(VERSION_COLUMN)
            if VERSION_COLUMN in rows.columns
            else lit(self.version).cast("long")
        )
        columns = [
            c
            for c in table.schema
            if c.name in rows.columns or not c.name.startswith("_")
        ]
        rows = rows.select(
            *(column.name for column in columns), version.alias(VERSION_COLUMN)
        )
        for expected, actual in zip(columns, rows.schema):
            if expected.simpleString() != actual.simpleString():
                raise TypeError(
                    f"{name} has {expected.simpleString()}, not {actual.simpleString()}"
                )
        folder = f"{name}/{self.version:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(self.base.path(folder))
        return folder

    def add_folder(self, name: str, folder: str) -> None:
        """Register an existing data folder with a table."""
        self.amend(name, folders=[*self.tables[name].folders, folder])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        self.add_folder(name, self.write_folder(name, rows))

    def adopt(self, name: str, path: str) -> None:
        """Register external Parquet files with a table in place. They must not change later."""
        self.add_folder(name, files.qualify_path(self.base.spark, path))

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows, which must be unique by key. The cost depends only on the input size."""
        folder = self.write_folder(name, rows)
        if self.tables[name].folders:
            self.amend(name, key=key, upserts=[*self.tables[name].upserts, folder])
        else:
            self.amend(name, key=key, folders=[folder])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table's contents with the given rows."""
        self.amend(name, folders=[self.write_folder(name, rows)], upserts=[])

    def amend(self, name: str, **fields: Sequence[str]) -> None:
        """Update fields of a table's metadata."""
        self.tables[name] = dataclasses.replace(self.tables[name], **fields)

    def publish(self) -> Snapshot:
        """Commit all writes atomically. Raises ``FileExistsError`` if another job committed first."""
        spark, root = self.base.spark, self.base.root
        tables = {
            name: {**vars(table), "schema": table.schema.jsonValue()}
            for name, table in self.tables.items()
        }
        manifest = json.dumps({"tables": tables, "progress": self.progress})
        files.create_file_atomically(
            spark, _get_manifest_path(root, self.version), manifest
        )
        changed = [
            name
            for name in self.tables
            if self.tables[name] != self.base.tables.get(name)
        ]
        _log.info(
            "Published version %d of %s with %s", self.version, root, ", ".join(changed)
        )
        return Snapshot(
            spark, root, self.version, dict(self.tables), dict(self.progress)
        )


def create_tables(
    spark: SparkSession, root: str, tables: Mapping[str, Table]
) -> Snapshot:
    """Create and publish an empty table for each of ``tables`` that does not exist yet."""
    snapshot = Snapshot.open(spark, root)
    if tables.keys() <= snapshot.tables.keys():
        return snapshot
    txn = WriteTransaction(snapshot)
    txn.tables = {**tables, **snapshot.tables}
    return txn.publish()
