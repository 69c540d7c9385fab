"""Entity resolution for area rows, linked transitively by shared area codes and FIPS ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.graph import connected_components, map_to_representatives
from seriesmart.operators.joins import salted_join
from seriesmart.operators.keys import build_area_lookup
from seriesmart.sources.files import materialize

AREA_KEY = ["prefix", "area_code"]


def link_area_identities(areas: DataFrame) -> DataFrame:
    """Return each area id with the minimum id, maximum id and row count of its place (connected component).

    Rows are linked if they share a prefix and code, or a non-empty `area_fips_id` regardless of dataset.
    Each row gets an edge only to the first row with the same value, which avoids all-pairs edges.
    """
    first_id_by_code = build_area_lookup(areas).selectExpr(
        *AREA_KEY, "area_id AS first_id"
    )
    nodes = materialize(
        salted_join(areas, first_id_by_code, AREA_KEY, spread_by="area_id").selectExpr(
            "area_id",
            "coalesce(first_id, area_id) AS node",
            "nullif(area_fips_id, '') AS area_fips_id",
        )
    )
    min_node_by_fips = nodes.groupBy("area_fips_id").agg(F.min("node").alias("other"))
    edges = salted_join(
        nodes, min_node_by_fips, ["area_fips_id"], spread_by="area_id", how="inner"
    )
    components = connected_components(edges.select("node", "other"))
    labelled = materialize(
        map_to_representatives(nodes, "node", components, "area_id").select(
            "area_id", "node"
        )
    )
    places = labelled.groupBy("node").agg(
        F.min("area_id").alias("place_id"),
        F.max("area_id").alias("newest_area_id"),
        F.count("*").alias("n_rows"),
    )
    return salted_join(
        labelled, places, ["node"], spread_by="area_id", how="inner"
    ).drop("node")
