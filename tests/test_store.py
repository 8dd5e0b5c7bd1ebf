"""Check that table commits are atomic and never delete existing files."""

from unittest.mock import Mock

import pytest

from playtally.sources import files
from playtally.sources.store import Store, Table
from playtally.sources.workspace import (
    materialize,
    new_scratch_path,
    scratch_folder,
    get_checkpoint_dir,
)
from tests.helpers import assert_rows_equal, make_df, get_sample_dir

SCHEMA = {"id": "string", "value": "int"}
UNKEYED_TABLE = Table("plain", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def write(store, table, rows, replace=False):
    with store.commit("load", replace) as commit:
        commit.write(table, make_df(store.spark, rows, SCHEMA))


def test_new_store_is_empty(store):
    assert store.read(KEYED_TABLE).collect() == []
    with pytest.raises(FileNotFoundError):
        store.latest()


def test_commits_append_unless_replace_is_set(store):
    write(store, UNKEYED_TABLE, [("a", 1)])
    write(store, UNKEYED_TABLE, [("a", 1)])
    snapshot_df = store.read(UNKEYED_TABLE)
    write(store, UNKEYED_TABLE, [("b", 2)], replace=True)

    assert_rows_equal(store.read(UNKEYED_TABLE), [("b", 2)])
    assert_rows_equal(snapshot_df, [("a", 1), ("a", 1)])
    assert len(store.obsolete_folders()) == 2


def test_upsert_replaces_all_existing_rows_for_matching_keys(store):
    write(store, KEYED_TABLE, [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)])
    write(store, KEYED_TABLE, [("a", 5), ("c", 6)])
    write(store, KEYED_TABLE, [("c", 7), ("c", 8)])
    assert_rows_equal(
        store.read(KEYED_TABLE),
        [("a", 5), ("b", 3), ("b", 3), (None, 4), ("c", 7), ("c", 8)],
    )


def test_failed_commit_is_not_visible_and_becomes_obsolete_after_next_commit(store):
    with pytest.raises(ZeroDivisionError), store.commit("load") as commit:
        commit.write(UNKEYED_TABLE, make_df(store.spark, [("lost", 1)], SCHEMA))
        raise ZeroDivisionError
    assert not store.has("load")
    assert store.obsolete_folders() == []

    write(store, UNKEYED_TABLE, [("kept", 1)])
    assert_rows_equal(store.read(UNKEYED_TABLE), [("kept", 1)])
    assert store.obsolete_folders() == [commit.folder(UNKEYED_TABLE.name)]


def test_commit_fails_on_concurrent_write_conflict(store):
    with pytest.raises(RuntimeError, match="another writer"), store.commit("slow"):
        write(store, UNKEYED_TABLE, [("fast", 1)])
    assert_rows_equal(store.read(UNKEYED_TABLE), [("fast", 1)])


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_scratch_folder_is_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark) as folder:
        files.write_text(spark, f"{folder}/part", "text")
        raise ZeroDivisionError
    assert not files.exists(spark, folder)
    assert files.exists(spark, get_checkpoint_dir(spark))


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert spark.conf.get("spark.checkpoint.dir", checkpoint_dir) == checkpoint_dir
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")
    assert materialize(spark.range(3)).count() == 3


def test_interrupted_atomic_write_preserves_existing_file(spark, tmp_path, monkeypatch):
    report_path = tmp_path / "the report.json"
    original_write_text = files.write_text

    def fail_after_partial_write(spark, path, text):
        original_write_text(spark, path, text[:3])
        raise OSError("power cut")

    files.write_text_atomically(spark, str(report_path), "earlier")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_after_partial_write)
        files.write_text_atomically(spark, str(report_path), "later")
    assert report_path.read_text() == "earlier"
    files.write_text_atomically(spark, str(report_path), "later")
    assert files.read_bytes(spark, str(report_path)) == b"later"


def test_unset_sample_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(RuntimeError, match="set TEST_DATA_DIR"):
        get_sample_dir("sf0.001")
