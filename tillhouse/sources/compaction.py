"""Compact the small folders created by frequent loads to keep reads fast."""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.published import WriteTransaction, Snapshot, get_folder_version

SMALL_FOLDER_BYTES = 256 * 1024 * 1024


def _find_compaction_start(sizes: list[int], small: int) -> int:
    """Return the index of the first folder to compact.

    Starting from the newest, folders are included while their size is at most ``small`` bytes or
    the total size of all newer folders. A large folder is only rewritten when that would at least
    double its size, so old facts are rarely rewritten.
    """
    start, total_bytes = len(sizes), 0
    while start > 0 and sizes[start - 1] <= max(small, total_bytes):
        start -= 1
        total_bytes += sizes[start]
    return start


def _compact_table(draft: WriteTransaction, name: str, small: int) -> None:
    """Merge a table's most recent small folders into one without changing its rows."""
    snapshot, table = draft.base, draft.tables[name]
    all_folders = [*table.folders, *table.upserts]
    start = _find_compaction_start(
        [
            files.get_size_in_bytes(snapshot.spark, snapshot.path(f))
            for f in all_folders
        ],
        small,
    )
    if len(all_folders) - start < 2:
        return
    upsert_start = max(start - len(table.folders), 0)
    table_to_compact = dataclasses.replace(
        table, folders=table.folders[start:], upserts=table.upserts[upsert_start:]
    )
    compacted_folder = draft.write_folder(
        name, table.clustered(snapshot.scan(table_to_compact))
    )
    if table.upserts and start > 0:
        upserts = [*table.upserts[:upsert_start], compacted_folder]
        draft.amend(name, folders=table.folders[:start], upserts=upserts)
    else:
        draft.amend(
            name, folders=[*table.folders[:start], compacted_folder], upserts=[]
        )


def stage_compaction(draft: WriteTransaction, small: int = SMALL_FOLDER_BYTES) -> None:
    """Compact all tables in a transaction concurrently, without publishing."""
    tasks = [partial(_compact_table, draft, name, small) for name in draft.tables]
    run_concurrently(draft.base.spark, tasks)


def compact(
    spark: SparkSession, root: str, small: int = SMALL_FOLDER_BYTES
) -> Snapshot:
    """Compact every table under a root."""
    draft = WriteTransaction(Snapshot.open(spark, root))
    stage_compaction(draft, small)
    return draft.publish() if draft.tables != draft.base.tables else draft.base


def find_unreferenced_folders(
    latest: Snapshot, *retained_snapshots: Snapshot
) -> list[str]:
    """Return folders from earlier versions and failed jobs that no given snapshot references.

    They are safe to delete once no reader is using another version. Deletion is up to the caller.
    """
    tables = [
        table
        for snapshot in (latest, *retained_snapshots)
        for table in snapshot.tables.values()
    ]
    referenced = {
        folder for table in tables for folder in (*table.folders, *table.upserts)
    }
    existing = [
        f"{name}/{child}"
        for name in latest.tables
        for child in files.list_child_names(latest.spark, latest.path(name))
        if child[0].isdigit()
    ]
    # A folder with a later version may belong to a job that is still running.
    candidates = [
        folder for folder in existing if get_folder_version(folder) <= latest.version
    ]
    return [latest.path(folder) for folder in candidates if folder not in referenced]
