"""Tests for connected components and chain resolution against pure Python references."""

import random

import pytest

from shelfready.operators.graph import resolve_chain_ends, connected_components
from shelfready.sources.tables import create_small_table
from tests.support import bag

RNG = random.Random(4)
SHUFFLED = RNG.sample(range(1000), 1000)
GRAPHS = {
    "chain in order": [(n, n + 1) for n in range(1000)],
    "chain out of order": list(zip(SHUFFLED, SHUFFLED[1:])),
    "hub with the highest id": [(n, 1000) for n in range(1000)],
    "scattered": [(RNG.randrange(1500), RNG.randrange(1500)) for _ in range(1000)],
    "dense": [(a, b) for a in range(35) for b in range(35)],
    "no edges": [],
}


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {(node, min(component)): 1 for node, component in components.items()}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_across_partitions(spark, shape):
    edges_df = create_small_table(spark, "a bigint, b bigint", GRAPHS[shape])
    assert bag(
        connected_components(edges_df, edges_per_task=150)
    ) == reference_connected_components(GRAPHS[shape])


def test_string_nodes_are_ordered_by_code_point(spark):
    edges = [("é", "z"), ("z", "Z"), ("😀", "\uffee"), ("", "0")]
    components_df = connected_components(
        create_small_table(spark, "a string, b string", edges)
    )
    assert bag(components_df) == reference_connected_components(edges)


def test_resolves_chain_ends_and_returns_null_for_cycles(spark):
    chain = {n: n + 1 for n in range(100)}
    cycle_with_tail = {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 300}
    edges_df = create_small_table(
        spark, "a int, b int", (chain | cycle_with_tail).items()
    )
    expected = [(n, 100, 100 - n) for n in chain] + [
        (n, None, None) for n in cycle_with_tail
    ]
    assert bag(resolve_chain_ends(edges_df)) == dict.fromkeys(expected, 1)


def test_components_are_independent_of_range_partition_count(spark, monkeypatch):
    chain_df = spark.range(200).selectExpr("id", "id + 1")
    original_repartition = type(chain_df).repartitionByRange
    monkeypatch.setattr(
        type(chain_df),
        "repartitionByRange",
        lambda df, n, *keys: original_repartition(df, n + 10, *keys),
    )
    assert bag(connected_components(chain_df)) == {(node, 0): 1 for node in range(201)}
