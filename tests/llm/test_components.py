import random

import pytest

from riskflow.llm.components import connected_components
from tests.llm.corpus import find_connected_components


def generate_graph_edges() -> list[tuple[int, int]]:
    rng = random.Random(1)
    path = rng.sample(range(1000, 1200), 120)
    star_edges = [(5000, leaf) for leaf in range(4000, 4100)]
    random_edges = [
        (rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(160)
    ]
    return [*zip(path, path[1:]), *star_edges, *random_edges, (7000, 7000)]


def assert_components(spark, edges):
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "node long, other long")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("links", [generate_graph_edges(), []], ids=["tangle", "none"])
def test_labels_nodes_with_min_id_in_component(spark, links):
    assert_components(spark, links)


def test_salting_high_degree_node_preserves_components(spark, as_if_large):
    assert_components(spark, [(50, leaf) for leaf in range(100)])
