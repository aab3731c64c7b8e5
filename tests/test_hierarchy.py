"""Test hierarchical rollups against a brute-force ancestor traversal."""

import random

import pytest

from staycast.operators.hierarchy import sum_descendants
from tests.support import assert_rows_equal, make_df

rng = random.Random(3)

TREES = {
    "deep chain": {i: i + 1 for i in range(70)},
    "star": {0: None, **{i: 0 for i in range(1, 300)}},
    "own parent": {0: 0, 1: 0, 2: 1},
    "no links": {0: None, 1: 99},
}
CYCLES = {
    "pair": {0: 1, 1: 0},
    "ring": {i: (i + 1) % 37 for i in range(37)},
    "ring of eight": {i: (i + 1) % 8 for i in range(8)},
    "ring with a tail": {
        **{i: (i + 1) % 5 for i in range(5)},
        **{i: i - 1 for i in range(5, 25)},
    },
    **{
        f"random {n}": {i: rng.randrange(n + 1) for i in range(n)}
        for n in range(3, 90, 3)
    },
}


def brute_force_descendant_sums(parents):
    sums = {}
    for node in parents:
        path, ancestor = [node], parents[node]
        while ancestor in parents and ancestor not in path:
            n_children, depth, total = sums.get(ancestor, (0, 0, 0))
            sums[ancestor] = (
                n_children + (len(path) == 1),
                max(depth, len(path)),
                total + node,
            )
            path.append(ancestor)
            ancestor = parents[ancestor]
    return sums


@pytest.mark.parametrize("graphs", [TREES, TREES | CYCLES], ids=["trees", "cycles"])
def test_sum_descendants_matches_brute_force_traversal(spark, graphs):
    edges = [
        (name, i, parent, i)
        for name, graph in graphs.items()
        for i, parent in graph.items()
    ]
    nodes_df = make_df(
        spark, "graph string, node bigint, boss bigint, amount bigint", edges
    )
    expected = [
        (name, i, *sums)
        for name in graphs
        for i, sums in brute_force_descendant_sums(graphs[name]).items()
    ]
    assert_rows_equal(
        sum_descendants(nodes_df, "node", "boss", ["amount"], by=["graph"]), expected
    )


def test_sum_descendants_raises_on_duplicate_nodes(spark):
    nodes_df = make_df(
        spark, "node int, boss int, amount int", [(0, 1, 1), (0, 1, 1), (1, 0, 1)]
    )
    with pytest.raises(ValueError, match="more than once"):
        sum_descendants(nodes_df, "node", "boss", ["amount"])
