"""Check that skew-safe joins match standard joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from duecourse.operators.joins import (
    add_membership_flags,
    join_many_to_many,
    join_dimension,
    filter_by_keys,
)
from duecourse.operators.skew import find_hot_keys, repeat_rows
from duecourse.session import temporary_settings
from tests.comparison import assert_same_rows


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    return spark.range(0, 600, 1, 10).selectExpr(key_expr, "id AS fact")


@pytest.fixture
def dimension(spark):
    return spark.range(40).selectExpr("nullif(id, 0) AS key", "-id AS detail")


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_standard_join(facts, dimension, how):
    expected = facts.join(dimension, "key", how).collect()
    assert_same_rows(join_dimension(facts, dimension, ["key"], how).collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_key_filter_and_membership_flags_are_null_safe(facts, dimension):
    null_key_df = dimension.where("detail = 0").select("key")
    assert filter_by_keys(facts, null_key_df).count() == 200
    flagged_rows = add_membership_flags(facts, {"listed": null_key_df}).collect()
    assert len(flagged_rows) == 600
    assert all(row.listed == (row.key is None) for row in flagged_rows)


def test_join_dimension_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        join_dimension(facts, dimension, ["key"], "full")


@pytest.mark.usefixtures("as_if_large")
def test_find_hot_keys_flags_only_keys_above_threshold(facts):
    hot_keys_df = (
        facts.where(find_hot_keys(facts, ["key"]).is_hot).select("key").distinct()
    )
    assert {row.key for row in hot_keys_df.collect()} == {1, None}
    assert not find_hot_keys(facts, ["fact"])
    assert not find_hot_keys(facts.where("fact < 0"), ["key"])


@pytest.mark.usefixtures("as_if_large")
def test_salt_count_scales_with_key_frequency(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 33 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(0, 300_000, 1, 6).selectExpr(key_expr)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        hot_keys = find_hot_keys(df, ["key"])
    assert dict(
        df.where("key < 3").select("key", hot_keys.pieces).distinct().collect()
    ) == {
        -1: 100,
        -2: 8,
        2: 1,
    }


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("kind", ["int", "decimal(9,2)", "double"])
def test_join_keys_match_across_numeric_types(facts, dimension, kind):
    facts = facts.withColumn("key", col("key").cast(kind))
    expected = facts.join(dimension, "key").drop("key").collect()
    for joined_df in (
        join_dimension(facts, dimension, ["key"]),
        join_many_to_many(facts, dimension, ["key"]),
        join_many_to_many(dimension, facts, ["key"]),
    ):
        assert_same_rows(joined_df.select("fact", "detail").collect(), expected)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, dimension):
    duplicates_df = spark.range(0, 1000, 1, 10).select(lit(1).cast("long").alias("key"))
    partition_sizes = get_partition_sizes(
        join_dimension(duplicates_df, dimension, ["key"], census=duplicates_df)
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 600


@pytest.mark.usefixtures("any_size")
def test_join_many_to_many_handles_skew_on_both_sides(facts):
    right_df = facts.where("fact < 60").toDF("key", "partner")
    assert_same_rows(
        join_many_to_many(facts, right_df, ["key"]).collect(),
        facts.join(right_df, "key").collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_repeat_rows_spreads_large_expansions_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(3).selectExpr("id", "id * id * id * 25 AS copies"), "copies"
    )
    assert_same_rows(repeated_df.groupBy("id").count().collect(), [(1, 25), (2, 200)])
    assert max(get_partition_sizes(repeated_df)) < 100
