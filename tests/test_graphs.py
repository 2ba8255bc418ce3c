"""Tests for graph traversals against sequential Python references on graphs with long paths."""

import random

from fleetledger.operators import graphs
from tests.builders import values


def test_finds_roots_and_depths_in_graph_with_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        110: 111,
        111: 110,
        120: None,
        121: 33,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = graphs.find_roots(
        spark.createDataFrame(parents.items(), "node INT, parent INT")
    )
    assert values(roots_df, "node", "root", "depth") == [
        (node, *find_root_and_depth(node)) for node in parents
    ]


def test_traverses_chains_independently_per_key(spark):
    rng = random.Random(5)
    successors = {
        (key, node): node + rng.randint(1, 4) for key in "ab" for node in range(150)
    }
    successors = {
        source: target if target < 150 else None
        for source, target in successors.items()
    }
    start_nodes = [("a", 0), ("a", 77), ("b", 140)]
    expected = set()
    for key, node in start_nodes:
        while node is not None:
            expected.add((key, node))
            node = successors[key, node]

    rows = [
        (*source, target, source in start_nodes)
        for source, target in successors.items()
    ]
    edges_df = spark.createDataFrame(
        rows, "key STRING, node INT, next INT, is_start BOOLEAN"
    )
    assert values(graphs.traverse_chains(edges_df, ["key"]), "key", "node") == sorted(
        expected
    )


def test_connected_components(spark):
    rng = random.Random(8)
    path = rng.sample(range(100), 100)
    edges = list(zip(path, path[1:])) + [(199, leaf) for leaf in range(150, 190)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    components = []
    for edge in edges:
        to_merge = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in to_merge
        ] + [set(edge).union(*to_merge)]

    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a INT, b INT")
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert values(components_df, "node", "component") == expected
