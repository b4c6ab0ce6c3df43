"""Tests for the exact bytes of CSV output and its compatibility with Python's CSV parser."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, translate

from duecourse.sources.csv import export_sorted, publish_report, read_csv, write_csv
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset
from tests.sources import EDGE_CASE_STRINGS, parse_timestamp, money


def list_csv_files(folder: ClusterPath) -> list[Path]:
    return sorted(Path(folder.uri).glob("*.csv"))


def records(file: Path) -> list[list[str]]:
    with file.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


@pytest.mark.usefixtures("as_if_large")
def test_writes_expected_csv_dialect(spark, folder):
    rows = [
        ("plain", parse_timestamp("2023-03-12 02:30"), money("1.5")),
        ('say "a,b"\n', parse_timestamp("2023-01-01 00:00:00.120"), money(0)),
        ("", None, None),
        (None, parse_timestamp("2023-01-01 00:00:00.000001"), money(-2)),
    ]
    df = spark.createDataFrame(
        rows, "text string, time timestamp_ntz, amount decimal(14,2)"
    )
    write_csv(df.coalesce(1), folder)
    assert [file.read_bytes() for file in list_csv_files(folder)] == [
        b"text,time,amount\r\n"
        b"plain,2023-03-12 02:30:00,1.50\r\n"
        b'"say ""a,b""\n",2023-01-01 00:00:00.120000,0.00\r\n'
        b'"",,\r\n'
        b",2023-01-01 00:00:00.000001,-2.00\r\n"
    ]
    assert list(map(tuple, read_csv(folder, df.schema).collect())) == rows


def test_edge_case_strings_round_trip(spark, folder):
    # Synthetic strings that CSV parsers often mishandle.
    texts = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\N",
        "NULL",
        "#note",
        "\r\n",
        "\n\n",
        "a\0b",
        "x" * 50_000,
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, place int, last string")
    assert list(map(tuple, publish_report(df, folder, ["place"]).collect())) == rows
    (file,) = list_csv_files(VersionedDataset(folder).current_folder())
    assert [record[0] for record in records(file)[1:]] == [text or "" for text in texts]


def test_dense_quotes_and_line_breaks_round_trip_across_read_buffers(spark, folder):
    def make_special_chars_column(seed: int):
        """Build a column of synthetic text from characters that need special handling in CSV."""
        hex_digits = expr(f"left(hex(xxhash64(id, {seed})), pmod(hash(id, {seed}), 9))")
        return translate(
            hex_digits, "0123456789ABCDE", '"""\r\r\r\n\n\n,,\\ \té'
        ).alias(f"t{seed}")

    expected_df = spark.range(0, 300_000, 1, 1).select(
        make_special_chars_column(1),
        "id",
        make_special_chars_column(2),
        make_special_chars_column(3),
    )
    write_csv(expected_df, folder)
    actual_df = read_csv(folder, expected_df.schema)
    assert (
        expected_df.exceptAll(actual_df).union(actual_df.exceptAll(expected_df)).take(3)
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_part_file_names_follow_global_sort_order(spark, folder):
    keys_df = spark.range(200).selectExpr("200 - id AS key")
    exported_df = export_sorted(keys_df, folder, ["key"], numbered=True).publish()
    parts = list(
        map(records, list_csv_files(VersionedDataset(folder).current_folder()))
    )
    assert len(parts) > 1 and all(part[0] == ["key"] for part in parts)
    assert [int(key) for part in parts for (key,) in part[1:]] == list(range(1, 201))
    assert sorted(map(tuple, exported_df.collect())) == [
        (key, key) for key in range(1, 201)
    ]


def test_empty_report_replaces_previous_version_and_keeps_header(spark, folder):
    publish_report(spark.range(5), folder, ["id"])
    assert publish_report(spark.range(0), folder, ["id"]).count() == 0
    (file,) = list_csv_files(VersionedDataset(folder).current_folder())
    assert file.read_bytes() == b"id\r\n"
