"""Tests for CSV files, published tables and scratch space. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import make_df, sort_rows, collect_sorted, write_parquet, write_text
from tillhouse.schemas import CUSTOMER_MASTER, ID, TEXT, build_schema
from tillhouse.sources.arrivals import Deliveries
from tillhouse.sources.compaction import compact, find_unreferenced_folders
from tillhouse.sources.csv_files import scan_csv
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.sources.scratch import generate_scratch_path, temporary_folder

ID_VALUE_SCHEMA = build_schema(id=ID, value=TEXT)


def scan(spark, tmp_path, text):
    return collect_sorted(
        scan_csv(spark, write_text(tmp_path / "in.csv", text), CUSTOMER_MASTER)
    )


def test_csv_round_trip_preserves_special_characters_and_long_fields(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        tuple(
            "".join(rng.choices('ab ,"\\#é🧺\t', k=rng.randrange(5))) for _ in range(3)
        )
        for _ in range(2_000)
    ]
    rows.append(("1", '"long", ' * 5_000, "x" * 50_000))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows)
    expected = [(*(field or None for field in row), None) for row in rows]
    assert scan(spark, tmp_path, buffer.getvalue()) == sort_rows(expected * 2)


def test_headers_and_blank_lines_are_skipped_anywhere(spark, tmp_path):
    header = "customer_id,customer_name,gender"
    text = f"\ufeff{header}\r\n1,A,F\r\n\r\n   \r\n{header}\n1,A,F"
    assert scan(spark, tmp_path, text) == [("1", "A", "F", None)] * 2


def test_malformed_lines_are_preserved_without_affecting_valid_rows(spark, tmp_path):
    malformed = ["1,A", "1,A,F,", '1,"open,F', '1,"A,F"', '"x",' * 30_000, "," * 30_000]
    actual = scan(spark, tmp_path, "\n".join([*malformed, '2,5" nail,M']))
    expected = [(None, None, None, line) for line in malformed] + [
        ("2", '5" nail', "M", None)
    ]
    assert actual == sort_rows(expected)


def test_deliveries_are_read_by_batch_number(spark, tmp_path):
    for batch_no in (-1, 2, 10):
        write_parquet(
            tmp_path / f"batch_no={batch_no}" / "a.parquet",
            [(batch_no, "x")],
            ID_VALUE_SCHEMA,
        )
    deliveries = Deliveries(spark, str(tmp_path), ID_VALUE_SCHEMA)
    assert deliveries.batch_nos() == [-1, 2, 10]
    assert collect_sorted(deliveries.read([-1, 3, 10])) == [
        (-1, "x", -1),
        (10, "x", 10),
    ]
    assert collect_sorted(deliveries.read([3])) == []


def publish(spark, root, method, rows, *args):
    txn = WriteTransaction(Snapshot.open(spark, str(root)))
    getattr(txn, method)("pairs", make_df(spark, rows, ID_VALUE_SCHEMA), *args)
    return txn.publish()


def test_uncommitted_writes_are_invisible_and_snapshots_are_immutable(spark, tmp_path):
    first = publish(spark, tmp_path, "append", [(1, "a")])
    WriteTransaction(first).append(
        "pairs", make_df(spark, [(2, "abandoned")], ID_VALUE_SCHEMA)
    )
    assert collect_sorted(Snapshot.open(spark, str(tmp_path)).read("pairs")) == [
        (1, "a")
    ]
    second = publish(spark, tmp_path, "replace", [(3, "c")])
    assert collect_sorted(second.read("pairs")) == [(3, "c")]
    assert collect_sorted(first.read("pairs")) == [(1, "a")]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    for rows in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(3, None), (4, "c")]):
        latest = publish(spark, tmp_path, "upsert", rows, ["id"])
    assert collect_sorted(latest.read("pairs")) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "c"),
    ]
    assert collect_sorted(latest.read_since("pairs", 2)) == [(3, None), (4, "c")]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    base = publish(spark, tmp_path, "append", [(1, "a")])
    WriteTransaction(base).publish()
    with pytest.raises(FileExistsError):
        WriteTransaction(base).publish()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    base = publish(spark, tmp_path, "append", [(1, "a")])
    with pytest.raises(TypeError, match="id:bigint"):
        WriteTransaction(base).append(
            "pairs", make_df(spark, [("1", "a")], "id string, value string")
        )


def test_snapshot_opens_latest_version(spark, tmp_path):
    for version in range(40):
        current = Snapshot.open(spark, str(tmp_path))
        assert current.version == version
        WriteTransaction(current).publish()


@pytest.mark.parametrize(
    "write", [("append",), ("upsert", ["id"])], ids=["append", "upsert"]
)
@pytest.mark.parametrize("small, folders_left", [(10**9, 1), (50_000, 2)])
def test_compaction_preserves_rows_and_deletes_no_files(
    spark, tmp_path, write, small, folders_left
):
    method, *args = write
    rng = random.Random(2)
    publish(
        spark,
        tmp_path,
        method,
        [(i, rng.randbytes(40).hex()) for i in range(3_000)],
        *args,
    )
    for step in range(3):
        before = publish(
            spark, tmp_path, method, [(1, str(step)), (-step - 1, "new")], *args
        )
    files = set(tmp_path.rglob("*.parquet"))

    after = compact(spark, str(tmp_path), small)
    table = after.tables["pairs"]
    assert len([*table.folders, *table.upserts]) == folders_left
    assert collect_sorted(after.read("pairs")) == collect_sorted(before.read("pairs"))
    assert collect_sorted(after.read_since("pairs", 3)) == [(-3, "new"), (1, "2")]
    assert files < set(tmp_path.rglob("*.parquet"))
    assert len(find_unreferenced_folders(after)) == 5 - folders_left


def make_fake_session(master, settings):
    """Return a stub SparkSession, since tests cannot start a cluster."""
    state = {}
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda folder: state.update(folder=folder),
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert generate_scratch_path(session, "x").startswith("hdfs:///shared/x-")
    assert generate_scratch_path(session, "x") != generate_scratch_path(session, "x")


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(
        generate_scratch_path(make_fake_session("local[2]", {}), "x")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(make_fake_session("yarn", {}), "x")


def test_temporary_folder_cleans_up_only_its_own_files_on_error(spark, scratch):
    write_text(scratch / "someone-elses.txt", "x")
    before = set(scratch.iterdir())
    with pytest.raises(KeyError), temporary_folder(spark) as folder:
        write_text(Path(folder) / "rows" / "part", "x")
        assert set(scratch.iterdir()) > before
        raise KeyError
    assert set(scratch.iterdir()) == before
