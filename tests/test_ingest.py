"""Tests for CSV dump ingestion and database snapshots, both of which must preserve dirty data."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from duecourse.cli import main
from duecourse.plans.audit.keys import declared_constraint_audit, key_violations
from duecourse.plans.features.store import get_feature_table
from duecourse.plans.ingest.dumps import load_dumps
from duecourse.sources.catalog import Source
from duecourse.sources.csv import write_csv
from duecourse.sources.schemas import FEATURE_INPUT_TABLES, SELLERS
from duecourse.sources.tables import Table
from tests.comparison import assert_same_rows

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
UNPREFIXED_TABLE_NAMES = [name.removeprefix("raw_") for name in FEATURE_INPUT_TABLES]


def assert_same_tables(spark, actual_source: str, expected_source: str) -> None:
    actual_tables = Source(spark, actual_source).discover()
    for name, expected_df in (
        Source(spark, expected_source).tables(*FEATURE_INPUT_TABLES).items()
    ):
        assert actual_tables[name].dtypes == expected_df.dtypes
        assert_same_rows(actual_tables[name].collect(), expected_df.collect())


def test_csv_dumps_round_trip(spark, awkward, folder):
    for name, df in Source(spark, awkward).tables(*FEATURE_INPUT_TABLES).items():
        write_csv(df.repartition(2), folder / "dumps" / name)
    load_dumps(spark, (folder / "dumps").uri, folder.uri)
    assert_same_tables(spark, folder.uri, awkward)


# Synthetic, deliberately malformed dumps.
@pytest.mark.parametrize(
    "text, complaint",
    [
        (
            HEADER.replace("seller_city", "town") + "s,1,a,b\n",
            "header does not conform",
        ),
        (HEADER + "s,one,a,b\n", "MALFORMED_RECORD"),
        (HEADER + "s,1,a\n", "MALFORMED_RECORD"),
        (HEADER + "s,1,a,b,c\n", "MALFORMED_RECORD"),
    ],
)
def test_malformed_dump_preserves_previous_load(
    spark, tmp_path, folder, text, complaint
):
    def write_and_load(contents: str):
        Path(tmp_path, f"{SELLERS}.csv").write_text(contents)
        return load_dumps(spark, str(tmp_path), folder.uri, [SELLERS], record_end="\n")

    write_and_load(HEADER + 'good,,"", x\n')
    with pytest.raises(Exception, match=complaint):
        write_and_load(text)
    assert_same_rows(
        Table(folder / SELLERS).read().collect(), [("good", None, "", " x")]
    )


def test_load_dumps_is_idempotent(spark, tmp_path, folder):
    Path(tmp_path, f"{SELLERS}.csv").write_text(
        HEADER + "é,1,,\né,,,\n", encoding="utf-8"
    )
    for _ in range(2):
        profile_df = load_dumps(
            spark, str(tmp_path), folder.uri, [SELLERS], record_end="\n"
        )
    assert_same_rows(
        profile_df.drop("table_name").collect(),
        [
            ("seller_id", "string", 2, 0, 1, 4),
            ("seller_zip_code_prefix", "int", 2, 1, 1, None),
            ("seller_city", "string", 2, 2, 0, 0),
            ("seller_state", "string", 2, 2, 0, 0),
        ],
    )


def test_cli_snapshots_catalog_database(spark, tmp_path, folder):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path / 'shop'}'")
    spark.range(3).toDF("Lead").write.saveAsTable("shop.leads")
    for _ in range(2):
        assert main(["snapshot", "shop", folder.uri], spark) == 0
    ((name, snapshot_df),) = Source(spark, folder.uri).discover().items()
    assert (name, snapshot_df.columns, snapshot_df.count()) == (
        "raw_leads",
        ["lead"],
        3,
    )
