"""Connected components by alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, the edge count never grows, and a node's neighbours
are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from duecourse.operators.joins import join_dimension
from duecourse.operators.reshape import explode_records
from duecourse.sources.workspace import (
    materialize,
    materialize_step,
    drop_scratch_table,
)


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that have only self-loops are omitted.
    """
    src_col, dst_col = edge_list_df.columns
    edges = materialize(
        edge_list_df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize_step(edge_list_df.sparkSession, _contract, edges)
        drop_scratch_table(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _contract(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours_df = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_dimension(edges, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    joined_df = join_dimension(edges, _smallest_neighbours(edges), ["high"])
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = explode_records(
        {"node": col(end), "is_high": end == "high"} for end in ("high", "low")
    )
    is_internal = bool_or("is_high") & (count("*") > 1)
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_internal.alias("inner"))
        .where("inner")
        .isEmpty()
    )
