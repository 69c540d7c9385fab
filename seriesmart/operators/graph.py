"""Connected components for graphs of any size, computed by iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.joins import salted_join
from seriesmart.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected node (`member`) of the (`node`, `other`) edges to its component's representative (`leader`).

    Each iteration merges every node into the minimum of itself and its neighbours. The first orders by id,
    which contracts star graphs; later ones order by a reseeded hash, which halves even a path of increasing
    ids. The iteration count is therefore logarithmic in the longest path, and the graph shrinks each time.
    """
    edges = edges.filter("node <> other")
    mappings = []
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (member, neighbour)"
        )
        candidates = symmetric_edges.selectExpr(
            "member", "stack(2, member, neighbour) AS choice"
        )
        sort_key = f"xxhash64({seed}, choice)" if seed else "choice"
        mapping = materialize(
            candidates.groupBy("member").agg(
                F.expr(f"min_by(choice, {sort_key}) AS leader")
            )
        )
        mappings.append(mapping)
        contracted = map_to_representatives(
            map_to_representatives(edges, "node", mapping, "other"),
            "other",
            mapping,
            "node",
            counted_in=edges,
        )
        remaining_edges = contracted.filter("node <> other").selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
        edges = materialize(remaining_edges.distinct())
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(
            map_to_representatives(mapping, "leader", components, "member")
        )
    return components


def map_to_representatives(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    salt_column: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in `column` with their representatives. Nodes missing from `mapping` are unchanged."""
    representatives = mapping.selectExpr(f"member AS {column}", "leader AS replacement")
    joined = salted_join(
        df, representatives, [column], salt_column, counted_in=counted_in
    )
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )
