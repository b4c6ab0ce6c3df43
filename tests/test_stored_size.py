"""Test on-disk compression of the stored clean tables."""

from __future__ import annotations

from pyarrow import parquet

from duecourse.plans.cleaning.stored import StoredCleanTables
from duecourse.plans.cleaning.tables import CleanTables


def test_clean_tables_are_compressed_with_zstandard(spark, awkward, folder, tmp_path):
    StoredCleanTables.write(CleanTables.read(spark, awkward), folder)
    footers = map(parquet.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
