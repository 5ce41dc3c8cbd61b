import random

from footfall.llm.components import connected_components
from footfall.llm.steps import working_tables
from footfall.session import overridden, create_small_dataframe
from tests.llm.corpora import collect_sorted_tuples


def test_connected_components_handles_chain_star_self_loop_and_null_edges(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    chain = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 60)),
        (7, 7),
        (None, 3),
    ]
    with overridden(spark, no_coalesce_conf), working_tables(spark) as materialise:
        edges_df = create_small_dataframe(spark, edges * 2, "x long, y long")
        roots = dict(collect_sorted_tuples(connected_components(edges_df, materialise)))
    assert roots == {node: 100 for node in range(101, 130)} | {
        node: 10 for node in range(11, 60)
    }
