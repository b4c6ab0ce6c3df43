"""Helpers for inspecting the operators and metrics of an executed query plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def iter_executed_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan operators of a DataFrame that has already been collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written for a collected DataFrame."""
    shuffles = [
        node for node in iter_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle in a collected DataFrame's plan."""
    shuffles = [
        node for node in iter_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    return [list(node.schema().fieldNames()) for node in shuffles]
