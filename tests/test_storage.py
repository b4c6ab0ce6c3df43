"""Test versioned tables, scratch tables and the source catalog."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from duecourse.concurrency import run_in_parallel
from duecourse.errors import IntegrityError, SourceError, StorageError
from duecourse.operators.integrity import require_unique
from duecourse.session import temporary_settings
from duecourse.sources import tables
from duecourse.sources.catalog import Source
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset
from duecourse.sources.schemas import SELLERS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.plans import count_shuffled_rows


def make_key_value_df(spark, *rows: str):
    return spark.sql(
        f"SELECT INT(key), value FROM VALUES {', '.join(rows)} AS t(key, value)"
    )


def read_as_dict(table: Table) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def table(spark, folder) -> Table:
    table = Table(folder, ["key"])
    table.replace(
        make_key_value_df(spark, "(1, 'a')", "(2, 'b')", "(NULL, 'c')"), note="first"
    )
    return table


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, "(5, 'x')"))
    assert read_as_dict(Table(table.root)) == {5: "x"}
    assert snapshot_df.count() == 3
    assert len(VersionedDataset(table.root).superseded_folders()) == 1


def test_rejected_and_failed_writes_leave_table_unchanged(spark, table):
    duplicates_df = make_key_value_df(spark, "(1, 'x')", "(1, 'y')")
    for write in (table.replace, table.merge):
        with pytest.raises(IntegrityError, match="key"):
            write(duplicates_df, check=lambda df: require_unique(df, ["key"]))
    with pytest.raises(PySparkException):
        table.replace(spark.range(3).selectExpr("INT(assert_true(id < 2)) AS key"))
    assert read_as_dict(table) == {1: "a", 2: "b", None: "c"}


def test_merge_inserts_updates_deletes_and_reinserts(spark, table):
    is_deleted = col("value") == "gone"
    table.merge(
        make_key_value_df(spark, "(1, 'gone')", "(NULL, 'd')", "(3, 'e')"), is_deleted
    )
    assert read_as_dict(table) == {2: "b", None: "d", 3: "e"}
    table.merge(
        make_key_value_df(spark, "(1, 'back')", "(3, 'gone')", "(9, 'gone')"),
        is_deleted,
    )
    assert read_as_dict(Table(table.root)) == {1: "back", 2: "b", None: "d"}
    assert table.properties()["note"] == "first"


def test_compacted_table_is_plain_parquet_and_accepts_merges(spark, table):
    table.merge(
        make_key_value_df(spark, "(1, 'gone')", "(NULL, 'gone')"),
        col("value") == "gone",
        batch=4,
    )
    assert spark.read.parquet(Table(table.root).compact().uri).collect() == [(2, "b")]
    assert table.has_batch(4)
    table.merge(make_key_value_df(spark, "(2, 'c')"))
    assert read_as_dict(table) == {2: "c"}


def test_replayed_batch_is_skipped(spark, table):
    table.merge(make_key_value_df(spark, "(1, 'once')"), batch=0)
    table.merge(make_key_value_df(spark, "(1, 'twice')"), batch=0)
    assert read_as_dict(table)[1] == "once"


@pytest.mark.parametrize("base_rows, folders_left", [(3, 1), (5000, 2)])
def test_exceeding_change_folder_limit_triggers_compaction(
    spark, folder, monkeypatch, base_rows, folders_left
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    table = Table(folder, ["key"])
    table.replace(spark.range(base_rows).selectExpr("INT(id) AS key", "'old' AS value"))
    for change in ("(0, 'gone')", "(1, 'newer')", "(1, 'newest')"):
        table.merge(make_key_value_df(spark, change), col("value") == "gone")
    assert len(VersionedDataset(folder).current().folders) == folders_left
    assert read_as_dict(table) == {
        1: "newest",
        **dict.fromkeys(range(2, base_rows), "old"),
    }


def test_changes_are_compacted_before_reaching_base_size(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "MIN_FOLDED_BYTES", 0)
    table = Table(folder, ["key"])
    df = spark.range(9000).selectExpr("id AS key", "hash(id) AS v")
    table.replace(df)
    for changed_row_count, expected_folder_count in [(10, 2), (4000, 1)]:
        table.merge(df.where(col("key") < changed_row_count))
        assert len(VersionedDataset(folder).current().folders) == expected_folder_count
    assert table.read().count() == 9000


@pytest.mark.usefixtures("any_size")
def test_filtered_reads_return_only_current_rows(spark, table):
    table.merge(
        make_key_value_df(spark, "(1, 'x')", "(2, 'gone')", "(3, 'b')"),
        col("value") == "gone",
    )
    table.merge(make_key_value_df(spark, "(NULL, 'a')", "(4, 'x')"))
    lookup_df = make_key_value_df(spark, "(1, 'a')", "(2, 'b')", "(NULL, 'gone')")
    assert dict(table.read_for(lookup_df.select("key")).collect()) == {
        1: "x",
        None: "a",
    }
    assert dict(table.read_for(lookup_df.select("value")).collect()) == {
        3: "b",
        None: "a",
    }
    assert dict(table.read_where(col("value") < "x").collect()) == {3: "b", None: "a"}


def test_key_lookup_shuffles_only_matching_rows_after_large_merges(spark, folder):
    table = Table(folder, ["key"])
    table.replace(spark.range(50_000).selectExpr("id AS key", "0 AS value"))
    for value in (1, 2):
        table.merge(spark.range(20_000).selectExpr("id AS key", f"{value} AS value"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        result_df = table.read_for(spark.range(7, 8).toDF("key"))
        assert result_df.collect() == [(7, 2)]
    assert 0 < count_shuffled_rows(result_df) <= 3


def test_conflicting_commit_of_same_version_raises(table):
    dataset = VersionedDataset(table.root)
    base_version = dataset.latest()
    dataset.commit(base_version, base_version.folders, base_version.properties)
    with pytest.raises(StorageError, match="another job"):
        dataset.commit(base_version, [])


def test_existing_and_new_readers_resolve_latest_version(folder):
    writer = VersionedDataset(folder)
    idle_reader = VersionedDataset(folder)
    for version in range(1, 20):
        writer.commit(writer.latest(), [])
        assert VersionedDataset(folder).latest().number == version
    assert idle_reader.latest().number == 19


def test_reading_unpublished_table_raises(folder):
    with pytest.raises(StorageError, match="Nothing has been published"):
        Table(folder).read()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    assert materialize(outer_df) is outer_df
    assert (
        get_shared_folder(spark).uri.removeprefix("file:") in outer_df.inputFiles()[0]
    )
    with scratch_scope():
        (inner_df,) = run_in_parallel(spark, materialize, [spark.range(5)])
        scratch_file = ClusterPath(spark, inner_df.inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_source_discovers_only_raw_tables(spark, folder):
    with pytest.raises(SourceError, match="No raw_"):
        Source(spark, folder.uri).discover()
    for name in ("raw_new.parquet", "raw_plain", "unrelated.parquet"):
        spark.range(2).write.parquet((folder / name).uri)
    Table(folder / "raw_loaded").replace(spark.range(3))
    Path(folder.uri, "raw_notes.txt").write_text("not a table")
    counts = {
        name: df.count() for name, df in Source(spark, folder.uri).discover().items()
    }
    assert counts == {"raw_loaded": 3, "raw_new": 2, "raw_plain": 2}


def test_schema_error_lists_all_missing_columns(spark, folder):
    incomplete_df = spark.range(1).selectExpr(
        "'s' AS seller_id", "1 AS seller_zip_code_prefix"
    )
    incomplete_df.write.parquet((folder / SELLERS).uri)
    with pytest.raises(
        SourceError, match="raw_sellers.seller_city, raw_sellers.seller_state$"
    ):
        Source(spark, folder.uri).table(SELLERS)
