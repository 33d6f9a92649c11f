"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.runtime import reliable_checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge list. The root is the component's minimum.

    No step increases the edge count or collects adjacency lists, so a high-degree node costs only a partial aggregate
    and a skewed join that adaptive query execution (AQE) can split.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = reliable_checkpoint(edges.filter("node > root").distinct())
    while not _has_converged(edges):
        edges = reliable_checkpoint(
            _small_star(reliable_checkpoint(_large_star(edges)))
        )
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Checkpoint because AQE splits a skewed join only if neither side comes directly from an aggregate.
    return reliable_checkpoint(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
