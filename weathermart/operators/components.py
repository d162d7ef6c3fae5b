"""Connected components of a graph represented as a DataFrame of edges.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). These steps shorten paths geometrically and never increase the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.sources.scratch import drop_materialized, materialize

_NUM_SALTS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Roots and isolated nodes are omitted from the result.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        prev_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        drop_materialized(prev_edges)
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    salted = _add_salt(edges)
    candidates = edges.select(F.col("node").alias("root"), F.col("root").alias("lower"))
    min_ids = _min_neighbour_by_salt(
        candidates.unionByName(salted.drop("node"), allowMissingColumns=True), "root"
    )
    return salted.join(min_ids, ["root", "salt"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    salted = _add_salt(edges)
    joined = salted.join(
        _min_neighbour_by_salt(salted.withColumnRenamed("root", "lower"), "node"),
        ["node", "salt"],
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _add_salt(edges: DataFrame) -> DataFrame:
    """Add a ``salt`` join key that mitigates skew by spreading a high-degree node's edges across tasks."""
    return edges.withColumn("salt", F.pmod(F.hash("node", "root"), F.lit(_NUM_SALTS)))


def _min_neighbour_by_salt(df: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum ``lower`` per node, replicated for each salt used by the node's edges."""
    nodes = df.groupBy(node_col).agg(
        F.min("lower").alias("lowest"), F.collect_set("salt").alias("salts")
    )
    return nodes.filter(F.col("lowest").isNotNull()).select(
        node_col, "lowest", F.explode("salts").alias("salt")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("links") > 1)).isEmpty()
