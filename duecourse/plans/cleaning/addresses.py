"""Suggest corrections for addresses whose state is still invalid after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from duecourse.functions.amounts import null_to_zero
from duecourse.functions.text import is_state_code
from duecourse.operators.integrity import key_sizes
from duecourse.operators.joins import join_dimension, with_known_size
from duecourse.operators.reshape import union_with_label
from duecourse.plans.cleaning.tables import CleanTables
from duecourse.sources.schemas import CUSTOMERS, SELLERS
from duecourse.sources.workspace import materialize

ZIP_PREFIX_COL = "zip_code_prefix"
# Column name prefix for each table that contains addresses.
ADDRESS_ENTITY_BY_TABLE = {CUSTOMERS: "customer", SELLERS: "seller"}


def suggest_state_corrections(addresses: DataFrame) -> DataFrame:
    """Return addresses with an invalid ``current_state`` and their zip prefix's majority state."""
    addresses = materialize(addresses)
    is_valid = coalesce(is_state_code(col("current_state")), lit(False))
    state_counts = key_sizes(
        addresses.where(is_valid & (col(ZIP_PREFIX_COL) > 0)),
        [ZIP_PREFIX_COL, "current_state"],
    )
    total_count = F.sum("row_count")
    max_count = F.max("row_count")
    zip_stats = state_counts.groupBy(ZIP_PREFIX_COL).agg(
        total_count.alias("neighbour_count"),
        max_count.alias("top_state_count"),
        when(2 * max_count > total_count, max_by("current_state", "row_count")).alias(
            "proposed"
        ),
    )
    invalid_df = addresses.where(~is_valid)
    return join_dimension(
        invalid_df,
        with_known_size(zip_stats),
        [ZIP_PREFIX_COL],
        "left",
        census=invalid_df,
    ).select(
        *addresses.columns,
        *[
            null_to_zero(col(name)).alias(name)
            for name in ("neighbour_count", "top_state_count")
        ],
        col("proposed").alias("proposed_state"),
    )


def address_state_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a state for each clean customer and seller whose state is not two ASCII letters.

    An address's neighbours are the customers and sellers with a valid state and the same positive
    zip prefix. A state is suggested only if more than half of them share it. No data is modified.
    """
    tables = CleanTables.read(spark, source, *ADDRESS_ENTITY_BY_TABLE)
    addresses = {
        table: tables[table]
        .select(f"{entity}_id", f"{entity}_{ZIP_PREFIX_COL}", f"{entity}_state")
        .toDF("record_id", ZIP_PREFIX_COL, "current_state")
        for table, entity in ADDRESS_ENTITY_BY_TABLE.items()
    }
    return suggest_state_corrections(union_with_label("table_name", addresses))
