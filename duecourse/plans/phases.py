"""End-to-end build pipeline: validate the source, profile it, then build the feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from duecourse.operators.profiling import row_counts
from duecourse.operators.reshape import union_with_label
from duecourse.plans.audit.profiles import source_readiness
from duecourse.plans.audit.reports import publish_reports
from duecourse.plans.cleaning.stored import StoredCleanTables, get_clean_tables_dataset
from duecourse.plans.cleaning.tables import VIEW_NAMES, CleanTables, register_temp_views
from duecourse.plans.features.store import (
    EXPORT_NAME,
    TABLE_NAME,
    publish_features,
    read_export,
)
from duecourse.sources.files import ClusterPath
from duecourse.sources.workspace import materialize, resolve_output_folder

_log = logging.getLogger(__name__)


def _check_readiness(
    spark: SparkSession, source: str, output: ClusterPath
) -> DataFrame:
    return source_readiness(spark, source)


def _write_reports(spark: SparkSession, source: str, output: ClusterPath) -> DataFrame:
    return row_counts(publish_reports(spark, source, output.uri))


def _prepare_features(
    spark: SparkSession, source: str, output: ClusterPath
) -> DataFrame:
    staged_version = get_clean_tables_dataset(output).draft()
    tables = StoredCleanTables.write(
        CleanTables.read(spark, source), staged_version.folder
    )
    features_df = publish_features(tables, output, export=True)
    staged_version.commit()
    register_temp_views(tables)
    clean_views = {view_name: tables[table] for table, view_name in VIEW_NAMES.items()}
    return row_counts(
        {**clean_views, TABLE_NAME: features_df, EXPORT_NAME: read_export(output)}
    )


PHASES = {1: _check_readiness, 2: _write_reports, 3: _prepare_features}


def run_all_phases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    phase: int | None = None,
) -> DataFrame:
    """Run all three phases in order, or only ``phase``, and return the row count of each output.

    1. Check that the required tables exist and count their rows.
    2. Publish the summary and the audit report.
    3. Publish the clean tables and their views, plus the derived feature table and its export.

    No phase depends on another's output. An error stops subsequent phases; audit findings do not.
    """
    if phase is not None and phase not in PHASES:
        raise ValueError(f"The phases are {list(PHASES)}, not {phase!r}")
    output_folder = resolve_output_folder(spark, output)
    results = {}
    for phase_number in PHASES if phase is None else [phase]:
        results[phase_number] = materialize(
            PHASES[phase_number](spark, source, output_folder)
        )
        _log.info(
            "Finished phase %d of the build in %s", phase_number, output_folder.uri
        )
    return union_with_label("phase", results).withColumnRenamed("table_name", "name")
