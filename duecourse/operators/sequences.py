"""Running aggregates over the preceding rows of a group, with skew handling.

A window function sorts each group in one task, which fails on a customer or seller with a third
of all rows. Here only non-skewed groups use a plain window. Hot groups are range-partitioned into
consecutive slices, each slice is aggregated independently, and one summary row per slice
propagates its result to the subsequent slices. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
)

from duecourse.functions.amounts import null_to_zero
from duecourse.operators.joins import join_on, with_known_size
from duecourse.operators.reshape import explode_records
from duecourse.operators.skew import find_hot_keys
from duecourse.session import get_shuffle_partitions
from duecourse.sources.workspace import materialize

_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate that can be applied to both rows and per-slice partial results."""

    value: Column
    """The input value of each row; null if the row does not contribute."""
    preceding: Callable[[str, WindowSpec], Column]
    """Aggregates the named column over the rows preceding the current row."""
    combine: Callable[[Column, Column], Column]
    """Merges an earlier partial result with a later one."""


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, optionally only those matching ``condition``."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_sum(value: Column) -> RunningAggregate:
    """Sum the preceding values, returning 0 if there are none."""
    return RunningAggregate(
        value,
        lambda name, window: null_to_zero(F.sum(name).over(_preceding_window(window))),
        lambda earlier, later: earlier + null_to_zero(later),
    )


def group_total(value: Column) -> RunningAggregate:
    """Sum the whole group. Unlike the other aggregates, this includes the current and later rows."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return RunningAggregate(
        value,
        lambda name, window: F.sum(name).over(window.rowsBetween(*unbounded_frame)),
        lambda total, _: total,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value,
        lambda name, window: F.max(name).over(_preceding_window(window)),
        greatest,
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value, lambda name, window: F.min(name).over(_preceding_window(window)), least
    )


def preceding_values(
    value: Column, count: int = 1, where: Column | None = None
) -> RunningAggregate:
    """Collect up to ``count`` preceding values into an array, most recent first.

    Rows that do not match ``where`` are skipped. The result is null if no preceding rows remain.
    """

    def concat_and_truncate(*arrays: Column) -> Column:
        concatenated = concat(*[coalesce(array, F.array()) for array in arrays])
        return when(coalesce(*arrays).isNotNull(), F.slice(concatenated, 1, count))

    def collect_preceding(name: str, window: WindowSpec) -> Column:
        offsets = range(1, count + 1)
        return concat_and_truncate(
            *[expr(f"lag(`{name}`, {n}) IGNORE NULLS").over(window) for n in offsets]
        )

    value_array = F.array(value) if where is None else when(where, F.array(value))
    return RunningAggregate(
        value_array,
        collect_preceding,
        lambda earlier, later: concat_and_truncate(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same keys.

    The current row is excluded from its own result. Null keys form a group, and with no keys the
    whole table is a single group. The order of rows that tie on ``order_by`` is nondeterministic.
    """
    df = with_known_size(df)
    hot_keys = find_hot_keys(df, keys, min_hot_rows)
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not hot_keys:
        return _scan(df, keys, order_by, aggregates)
    hot_result_df = _scan_in_slices(
        df.where(hot_keys.is_hot), keys, order_by, aggregates
    )
    return _scan(df.where(~hot_keys.is_hot), keys, order_by, aggregates).unionByName(
        hot_result_df
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but safe for skewed groups."""
    return with_running_aggregates(
        df, keys, order_by, {name: running_count()}
    ).withColumn(name, col(name) + 1)


def with_point_in_time_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    known_at_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the group's rows whose ``known_at_col`` is strictly before ``as_of_col``.

    This avoids a non-equi self-join, which would be quadratic in the group size. Each row is
    exploded into a query event and a fact event, and one ordered scan resolves all query events.
    """
    events = explode_records(
        [
            {"_at": col(as_of_col), "_is_fact": False},
            {"_at": col(known_at_col), "_is_fact": True},
        ]
    )
    fact_aggregates = {
        name: replace(agg, value=when(col("_is_fact"), agg.value))
        for name, agg in aggregates.items()
    }
    timeline_df = with_running_aggregates(
        df.select("*", events), keys, ["_at", "_is_fact"], fact_aggregates
    )
    return timeline_df.where(~col("_is_fact")).drop("_at", "_is_fact")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    known_at_col: str,
    lookback: timedelta,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add sums like :func:`with_point_in_time_aggregates`, going back at most ``lookback``.

    A value is added to the running sum when it becomes known and subtracted when it expires, so use
    integers or decimals, which cancel exactly.
    """
    events = explode_records(
        [
            {"_at": col(as_of_col), "_sign": 0},
            {"_at": col(known_at_col), "_sign": 1},
            {"_at": col(known_at_col) + lit(lookback), "_sign": -1},
        ]
    )
    sums = {name: running_sum(col("_sign") * value) for name, value in values.items()}
    timeline_df = with_running_aggregates(
        df.select("*", events), keys, ["_at", F.abs("_sign")], sums
    )
    return timeline_df.where(col("_sign") == 0).drop("_at", "_sign")


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: agg.preceding(name, window) for name, agg in aggregates.items()}
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Use the input partition ID as the last sort key so that tied rows can also be split.
    sliced_df = (
        df.withColumn(_SLICE, spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by, _SLICE
        )
        .withColumn(_SLICE, spark_partition_id())
    )
    window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    partial_aggs = {
        f"_within_{name}": agg.preceding(name, window)
        for name, agg in aggregates.items()
    }
    is_slice_end = lead(lit(1)).over(window).isNull()
    # Range bounds are sampled. Materialize so that both reads below see the same slices.
    scanned_df = materialize(
        sliced_df.withColumns({**partial_aggs, _IS_SLICE_END: is_slice_end})
    )

    slice_totals_df = scanned_df.where(_IS_SLICE_END).select(
        *keys,
        _SLICE,
        *[
            agg.combine(col(f"_within_{name}"), col(name)).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    carryover_df = _scan(
        slice_totals_df,
        keys,
        [_SLICE],
        {f"_carried_{name}": agg for name, agg in aggregates.items()},
    )
    # Safe to broadcast: slices are consecutive and outnumber the hot keys, so there are fewer than
    # two summary rows per shuffle partition.
    joined_df = join_on(
        scanned_df, broadcast(carryover_df), [*keys, _SLICE], nulls_match=True
    )
    result_columns = {
        name: agg.combine(col(f"_carried_{name}"), col(f"_within_{name}"))
        for name, agg in aggregates.items()
    }
    return joined_df.withColumns(result_columns).select(*df.columns)
