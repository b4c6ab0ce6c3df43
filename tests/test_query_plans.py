"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from duecourse.plans.audit.defects import defect_counts
from duecourse.plans.audit.outcomes import missing_delivery_by_status
from duecourse.plans.audit.profiles import column_profile
from duecourse.plans.audit.reports import build_audit_report
from duecourse.plans.cleaning.tables import clean_order_items
from duecourse.plans.features.store import feature_store
from duecourse.sources.catalog import Source


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_deduplication_uses_single_shuffle_with_partial_aggregation(
    spark, small_sample, plan_of
):
    plan = plan_of(clean_order_items(spark, small_sample))
    assert parse_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_item_id)]" in plan


def test_scans_prune_unused_columns(spark, small_sample, plan_of):
    plan = plan_of(missing_delivery_by_status(spark, small_sample))
    assert (
        "struct<order_status:string,order_delivered_customer_date:timestamp_ntz>"
        in plan
    )


def test_column_profile_scans_each_table_once(spark, small_sample, plan_of):
    assert (
        parse_operators(plan_of(column_profile(spark, small_sample))).count("Scan")
        == 10
    )


def test_orphans_are_counted_without_a_join(spark, small_sample, plan_of):
    assert "Join" not in plan_of(defect_counts(spark, small_sample))


def test_audit_scans_each_table_at_most_twice_after_fitting_thresholds(
    spark, small_sample, plan_of
):
    plan = plan_of(build_audit_report(Source(spark, small_sample).discover()))
    scanned_tables = re.findall(r"^Location: .*/(raw_\w+)\.parquet", plan, re.MULTILINE)
    assert (
        scanned_tables.count("raw_order_items")
        == max(map(scanned_tables.count, scanned_tables))
        == 2
    )
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_feature_build_salts_hot_keys_and_avoids_python_udfs(
    spark, awkward, plan_of, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    feature_store(spark, awkward)
    plan = "\n".join(plans)
    for join_key in ("product_id", "seller_id", "customer_id"):
        assert re.search(rf"hashpartitioning\({join_key}#\d+, _salt", plan)
    assert re.search(r"hashpartitioning\(customer_key#\d+, _slice", plan)
    assert not re.search("Python|Cartesian|NestedLoop|ObjectHashAggregate", plan)
