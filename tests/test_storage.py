"""Tests for table storage, versioned documents and scratch folders."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, get_file_scans
from wickline.functions.times import DAY_MS
from wickline.operators.lookups import TimeSpan, get_covering_spans
from wickline.sources import table as table_module
from wickline.sources.files import (
    ManagedFolder,
    list_names,
    load_document,
    save_document,
)
from wickline.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_root,
    create_local_df,
)
from wickline.sources.table import TableSpec

SCHEMA = "name string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return TableSpec(SCHEMA, ("name",)).at(spark, str(tmp_path / "a table"))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def test_missing_table_reads_as_empty_and_empty_writes_create_no_files(table, frame):
    assert table.append(frame()) == table.upsert(frame()) == 0
    assert not table.exists()
    assert list(Path(table.path).iterdir()) == []
    assert_same_rows(table.read(), [])


def test_tagged_write_is_idempotent(table, frame):
    assert table.append(frame(("a", 1)), "first") == 1
    table.append(frame(("b", 2)), "second")
    assert table.append(frame(("b", 2)), "second") == 0
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1)])
    assert_same_rows(table.last_write(), [("b", 2)])


def test_appended_rows_are_plain_parquet(spark, table, frame):
    table.append(frame(("a", 1)))
    table.append(frame(("a", 1)))
    assert_same_rows(
        spark.read.parquet(table.path).drop("commit"), [("a", 1), ("a", 1)]
    )


def test_upserts_insert_update_and_delete(table, frame):
    table.replace(frame(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(frame(("b", 2), ("d", 2), (None, 2)))
    table.upsert(
        frame(("b", None), ("c", 0), ("d", 0)), deleted=col("amount").eqNullSafe(0)
    )
    table.upsert(frame(("c", 4)))
    assert_same_rows(table.read(), [("a", 1), ("b", None), ("c", 4), (None, 2)])


def test_upserts_are_compacted_without_rewriting_base_commit(table, frame, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_COMMITS", 4)
    unchanged_rows = [(f"untouched {i}", 0) for i in range(100)]
    table.replace(frame(("a", 0), ("gone", 0), *unchanged_rows))
    table.upsert(frame(("gone", 0)), deleted=lit(True))
    for amount in range(1, 9):
        table.upsert(frame(("a", amount), (f"only {amount}", 0)), f"batch_{amount}")

    commit_dirs = {
        Path(file_path).parent.name for file_path in table.read().inputFiles()
    }
    assert len(commit_dirs) <= 4 and "commit=0000000001-102-replace" in commit_dirs
    assert_same_rows(
        table.read(),
        [("a", 8), *unchanged_rows, *[(f"only {amount}", 0) for amount in range(1, 9)]],
    )
    assert table.upsert(frame(("a", 99)), "batch_8") == 0
    assert_same_rows(table.read(before="batch_8").filter("name = 'a'"), [("a", 7)])
    assert_same_rows(
        table.look_up(frame(("a", 0), ("gone", 0)), before="batch_8"), [("a", 7)]
    )


def test_compaction_is_transparent_to_batch_and_streaming_reads(
    spark, table, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_COMMITS", 2)
    for row in [("a", 1), ("b", 2), ("c", 3)]:
        table.append(frame(row))
    assert any("merged" in file_path for file_path in table.read().inputFiles())
    writer = table.stream().writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    for df in (table.read(), spark.read.parquet(str(tmp_path / "copy"))):
        assert_same_rows(df, [("a", 1), ("b", 2), ("c", 3)])


def test_directory_listings_stay_bounded_as_batches_accumulate(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_COMMITS", 4)
    table.retain = 2
    for batch_id in range(24):
        table.append(frame(("a", batch_id)), f"batch_{batch_id}")
    assert (
        len(list_names(spark, table.path)) <= 3 * 4
        and len(list_names(spark, f"{table.path}/_head")) <= 8
    )
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(24)])


def test_write_interrupted_before_rename_is_not_committed(table, frame, monkeypatch):
    table.append(frame(("a", 1)), "first")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(ManagedFolder, "publish_as", lambda *_: 1 / 0)
        table.append(frame(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1)])
    assert table.append(frame(("b", 2)), "second") == 1
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_time_span_filter_prunes_every_scan_of_upserted_table(spark, frame, tmp_path):
    table = TableSpec(SCHEMA, ("name", "amount"), time="amount").at(
        spark, str(tmp_path)
    )
    table.replace(
        frame(("a", -DAY_MS - 1), ("a", -1), ("a", DAY_MS), ("a", 9 * DAY_MS))
    )
    table.upsert(
        frame(("b", -DAY_MS), ("a", DAY_MS), ("b", 9 * DAY_MS)),
        deleted=col("name") == "a",
    )
    single_span_df = table.read(during=[TimeSpan(-DAY_MS, 2 * DAY_MS)])
    assert_same_rows(single_span_df, [("a", -1), ("b", -DAY_MS)])
    pruning_pattern = (
        r"PartitionFilters: .*<= 2\).*\nPushedFilters: .*GreaterThanOrEqual\(amount"
    )
    assert [
        bool(re.search(pruning_pattern, scan))
        for scan in get_file_scans(single_span_df)
    ] == [True] * 3

    multi_span_df = table.read(
        during=get_covering_spans(
            frame(*[("", (2 - 3 * day) * DAY_MS) for day in range(200)]), "amount"
        )
    )
    assert_same_rows(multi_span_df.filter("name = 'b'"), [("b", -DAY_MS)])
    assert [
        bool(re.search(pruning_pattern, scan)) for scan in get_file_scans(multi_span_df)
    ] == [True] * 3


def test_failed_write_preserves_existing_data(spark, table, frame):
    table.replace(frame(("a", 1)))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "'b' as name", "if(id < 8, id, raise_error('broken')) as amount"
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_replace_retains_previous_version_and_files_from_other_writers(
    spark, table, frame
):
    TableSpec(SCHEMA).at(spark, table.path).replace(frame(("earlier run", 0)))
    Path(table.path, "notes.txt").write_text("not ours")
    for amount in range(1, 5):
        previous_df = table.read()
        table.replace(previous_df.withColumn("amount", lit(amount)))
        assert_same_rows(previous_df, [("earlier run", amount - 1)])
    retained_commits = [f"commit=000000000{version}-1-replace" for version in (1, 4, 5)]
    assert list_names(spark, table.path) == ["_head", *retained_commits, "notes.txt"]


def test_documents_are_versioned(spark, tmp_path):
    folder = str(tmp_path / "document")
    assert load_document(spark, folder) is None
    assert [save_document(spark, folder, {"text": text}) for text in ("星", "two")] == [
        1,
        2,
    ]
    assert load_document(spark, folder) == {"text": "two"}
    assert load_document(spark, folder, version=1) == {"text": "星"}


def test_list_names_handles_special_characters(spark, tmp_path):
    names = ["a,b}", "{c d", "星%41+"]
    for name in names:
        (tmp_path / name).touch()
    assert list_names(spark, str(tmp_path)) == sorted(names)


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    with scratch_scope():
        materialized_df = materialize(session.range(3))
        file_path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert file_path.is_relative_to(get_shared_root(session).removeprefix("file:"))
        assert materialized_df.count() == 3
    assert not file_path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_root(cluster_session) == "hdfs:///shared"
