import random

from newsloom.llm.components import connected_components
from tests.helpers import table, collect_tuples
from tests.llm.corpora import find_connected_components


def test_handles_chains_stars_self_loops_and_duplicate_edges(spark, without_broadcasts):
    chain = random.Random(0).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(200, 500)),
        (600, 600),
        (701, 700),
        (700, 701),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "a long, b long", *edges, (None, 800))
    )
    assert collect_tuples(components_df) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
