"""End-to-end build tests: phase ordering, failure handling, reruns and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from duecourse.cli import main
from duecourse.errors import IntegrityError, SourceError
from duecourse.plans.cleaning.stored import open_clean_tables, store_clean_tables
from duecourse.plans.cleaning.tables import VIEW_NAMES, CleanTables
from duecourse.plans.features import store
from duecourse.plans.phases import run_all_phases
from duecourse.sources.publication import VersionedDataset
from duecourse.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from duecourse.sources.tables import Table
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.sources import write_table


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(folder).iterdir()}


def test_failed_phase_preserves_outputs_and_rerun_is_idempotent(
    spark, awkward, folder, monkeypatch
):
    original_files = read_folder_contents(awkward)
    first_run = run_all_phases(spark, awkward, folder.uri, phase=3).collect()
    assert {row.phase for row in first_run} == {3} and len(first_run) == 8
    assert folder.children() == [
        "clean_tables",
        "feature_store",
        "feature_store_export",
    ]
    published_versions = [
        VersionedDataset(folder / name).current() for name in folder.children()
    ]

    def raise_disk_full(*args):
        raise OSError("no space left")

    features_df = store.get_feature_table(folder).read()
    faults = [
        (
            "finish_features",
            lambda context: features_df.union(features_df),
            IntegrityError,
        ),
        ("export_sorted", raise_disk_full, OSError),
    ]
    for function_name, stub, expected_error in faults:
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(store, function_name, stub)
            run_all_phases(spark, awkward, folder.uri, phase=3)
        assert [
            VersionedDataset(folder / name).current() for name in folder.children()
        ] == published_versions

    assert_same_rows(
        run_all_phases(spark, awkward, folder.uri, phase=3).collect(), first_run
    )
    assert_matches_definition(store.read_export(folder), awkward, "feature_store")
    assert_matches_definition(spark.table("clean_products"), awkward, "clean_products")
    assert read_folder_contents(awkward) == original_files


@pytest.mark.parametrize("failing", [store.TABLE_NAME, store.EXPORT_NAME])
def test_export_references_published_table_version_after_failed_commit(
    spark, empty, small_sample, folder, monkeypatch, failing
):
    store.publish_features(CleanTables.read(spark, empty), folder, export=True)
    original_commit = VersionedDataset.commit

    def commit_or_fail(dataset, *args):
        if dataset.root == folder / failing:
            raise OSError("no space left")
        original_commit(dataset, *args)

    monkeypatch.setattr(VersionedDataset, "commit", commit_or_fail)
    with pytest.raises(OSError):
        store.publish_features(
            CleanTables.read(spark, small_sample), folder, export=True
        )
    export = VersionedDataset(folder / store.EXPORT_NAME).current()
    assert export.properties == {"records": 0, "table_version": 1}
    assert store.get_feature_table(folder).version() == (
        1 if failing == store.TABLE_NAME else 2
    )


def test_clean_tables_persist_across_sessions_and_update_atomically(
    spark, awkward, empty, folder, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("no space left")

    store_clean_tables(spark, awkward, folder.uri)
    monkeypatch.setattr(
        "duecourse.plans.cleaning.tables.translate_categories", raise_disk_full
    )
    with pytest.raises(OSError):
        store_clean_tables(spark, empty, folder.uri)
    new_session = spark.newSession()
    open_clean_tables(new_session, folder.uri)
    for name in VIEW_NAMES.values():
        assert_matches_definition(new_session.table(name), awkward, name)


def test_missing_tables_fail_build_before_any_write(spark, tmp_path, folder):
    for table in (ORDERS, ITEMS, CUSTOMERS, PRODUCTS):
        write_table(tmp_path / f"{table}.parquet", table, [])
    with pytest.raises(SourceError, match=": raw_order_payments, raw_sellers$"):
        run_all_phases(spark, str(tmp_path), folder.uri)
    assert main(["build", str(tmp_path), folder.uri], spark) == 1
    assert not folder.exists()


def test_rejects_invalid_phase(spark, empty):
    with pytest.raises(ValueError, match="not 4"):
        run_all_phases(spark, empty, phase=4)


def test_cli_runs_phase_and_job(spark, small_sample, folder, capsys):
    assert main(["build", small_sample, folder.uri, "--phase", "1"], spark) == 0
    assert "raw_order_items" in capsys.readouterr().out
    assert main(["run", "target_rate", small_sample, folder.uri], spark) == 0
    result_df = Table(folder / "results" / "target_rate").read()
    assert_matches_definition(result_df, small_sample, "target_rate")
