import random

from seriesmart.llm import components
from tests.llm.corpus import find_connected_components
from tests.support import frame


def test_merges_components_with_edges_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(1)
    nodes = rng.sample(range(400), 400)
    edges = [
        *zip(nodes[:20], nodes[1:21], strict=True),
        *((nodes[30], leaf) for leaf in nodes[31:300]),
    ]
    edges_df = frame(spark, "node bigint, other bigint", edges).repartition(4)
    nodes_df = spark.range(400).selectExpr("id AS node", "id AS first_id")
    labelled = components.with_component_ids(nodes_df, components.components(edges_df))
    assert [
        row.component_id for row in labelled.orderBy("node").collect()
    ] == find_connected_components(400, edges)
