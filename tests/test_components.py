"""Tests that connected components match a breadth-first search reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from duecourse.operators.components import connected_components


def compute_expected_components(edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots.update(dict.fromkeys(frontier, start))
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - roots.keys()
    return {node: root for node, root in roots.items() if node != root}


def assert_components_found(spark, edges) -> None:
    actual = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        compute_expected_components(edges).items()
    )


def test_long_chain_forms_single_component(spark):
    assert_components_found(
        spark, list(pairwise(random.Random(1).sample(range(300), 300)))
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_hubs_cycles_duplicate_edges_and_self_loops(spark):
    hub_edges = [(50, spoke) for spoke in range(20, 80)]
    assert_components_found(
        spark, [*hub_edges, *hub_edges, (79, 5), (1, 2), (2, 3), (3, 1), (9, 9)]
    )
