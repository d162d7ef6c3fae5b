"""Compute link counts and connected components from candidate buckets without materializing pairs.

A similarity join deduplicates rows into *nodes* and assigns each node a few *buckets* (the ``homes`` column), so that
any two potentially similar nodes share one. A node is shuffled once per bucket, and each pair is counted in its lowest
shared bucket. A bucket too large for one task is split into blocks, with one task per block pair (a *tile*).

A large cluster of near-duplicates would still have quadratic cost. To avoid this, nodes within half the threshold
distance of the cluster's centre form a *clique*: by the triangle inequality they all match, so their link counts
follow from the clique size. Only nodes outside the clique are compared with the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.documents import DOC_KEY, DOC_KEY_FIELDS, NULL_ID_SENTINEL
from weathermart.llm.skew import join_salted
from weathermart.llm.tasks import Record, map_groups, map_rows, stage
from weathermart.operators.components import connected_components
from weathermart.operators.joins import skew_join
from weathermart.operators.picking import last_per_key

_LINK_SCHEMA = pa.schema(
    [*DOC_KEY_FIELDS, ("links", pa.int64()), ("linked_to", pa.struct(DOC_KEY_FIELDS))]
)
_CENTRE_SCHEMA = pa.schema([("home", pa.int64()), ("centre", pa.binary())])
_CLIQUE_SCHEMA = pa.schema(
    [*DOC_KEY_FIELDS, ("copies", pa.int64()), ("clique", pa.int64())]
)


class Similarity(Protocol):
    """A threshold on a distance metric, applied to the nodes of one task."""

    def matches(self, nodes: list[Record]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node's index and the indices of all other nodes that match it."""

    def centre(self, nodes: list[Record]) -> bytes:
        """Return a point representative of most nodes. A poor choice affects performance only."""

    def is_central(self, node: Record, centre: bytes) -> bool:
        """Return whether the node is close enough to the centre to match every other central node."""


def link_within_buckets(
    nodes: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return each linked node's key, its number of ``links`` to rows of other nodes, and its component's ``lowest`` id.

    ``nodes`` must be materialized and contain the key, the number of ``copies``, the buckets (``homes``), the
    ``weight`` the node adds to a task, and any columns that ``similarity`` reads.
    """
    cliques = _find_cliques(nodes, similarity, block_weight)
    tiles = _assign_tiles(
        _explode_buckets(nodes.join(cliques.drop("copies"), DOC_KEY, "left")),
        block_weight,
    )
    tile_links = map_groups(
        tiles,
        ["home", "low", "high"],
        DOC_KEY,
        partial(_join_tile, similarity=similarity),
        _LINK_SCHEMA,
    )
    clique_sizes = cliques.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min(F.struct(*DOC_KEY)).alias("linked_to")
    )
    clique_links = skew_join(cliques, clique_sizes, ["clique"]).selectExpr(
        *DOC_KEY, "rows - copies AS links", "linked_to"
    )
    links = stage(tile_links.unionByName(clique_links))
    roots = connected_components(
        links.select(F.struct(*DOC_KEY).alias("member"), "linked_to")
    )
    links_and_roots = links.drop("linked_to").unionByName(
        roots.select("node.*", F.col("root.doc").alias("root")), True
    )
    return links_and_roots.groupBy(*DOC_KEY).agg(
        F.sum("links").alias("links"), F.min(F.coalesce("root", "doc")).alias("lowest")
    )


def with_components(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` by joining rows to nodes on ``digest``. A null digest means no node."""
    node_components = nodes.join(links, DOC_KEY, "left").select(
        "digest",
        "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("lowest", "doc").alias("component_id"),
    )
    return join_salted(
        rows,
        stage(node_components.filter(F.col("n_links") > 0)),
        ["digest"],
        "copies",
        "left",
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.nullif(
                F.coalesce("component_id", "doc"), F.lit(NULL_ID_SENTINEL)
            ),
        }
    )


def assign_blocks(
    members: DataFrame, key_columns: list[str], block_weight: int
) -> DataFrame:
    """Add the number of ``blocks`` each bucket needs for its total weight, and hash each member to a ``block``."""
    block_counts = members.groupBy("home").agg(
        F.ceil(_total_weight(block_weight) / block_weight)
    )
    hot_buckets = block_counts.toDF("home", "blocks").filter(F.col("blocks") > 1)
    with_block_counts = skew_join(members, hot_buckets, ["home"], "left").fillna(
        {"blocks": 1}
    )
    return with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64(*key_columns), "blocks")
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("home", F.explode("homes"))


def _total_weight(block_weight: int) -> Column:
    return F.sum(F.least("weight", F.lit(block_weight)))


def _find_cliques(
    nodes: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return the nodes that are central to their largest hot bucket, using that bucket's id as the ``clique``."""

    def find_centre(rows: Iterator[Record]) -> Iterator[tuple]:
        block = list(rows)
        yield block[0]["home"], similarity.centre(block)

    def filter_central_nodes(rows: Iterator[Record]) -> Iterator[tuple]:
        for row in rows:
            if similarity.is_central(row, row["centre"]):
                yield row["doc"], row["variant"], row["copies"], row["home"]

    hot_bucket_members = assign_blocks(
        _explode_buckets(nodes), DOC_KEY, block_weight
    ).filter(F.col("blocks") > 1)
    centres = map_groups(
        hot_bucket_members.filter(F.col("block") == 0),
        ["home"],
        DOC_KEY,
        find_centre,
        _CENTRE_SCHEMA,
    )
    with_centre = skew_join(
        last_per_key(hot_bucket_members, DOC_KEY, ["blocks", "home"]), centres, ["home"]
    )
    return stage(map_rows(with_centre, filter_central_nodes, _CLIQUE_SCHEMA))


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every block pair (``low``, ``high``) that includes its ``block``.

    A bucket's largest clique gets dedicated blocks, which are paired only with the blocks of the other members.
    """
    weights = members.groupBy("home", "clique").agg(
        _total_weight(block_weight).alias("weight")
    )
    total_weight = F.sum("weight")
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))
    )
    clique_weight = F.zeroifnull(largest_clique["weight"])
    layouts = weights.groupBy("home").agg(
        (total_weight > block_weight).alias("is_crowded"),
        largest_clique["clique"].alias("core"),
        F.ceil(clique_weight / block_weight).alias("inner"),
        F.ceil((total_weight - clique_weight) / block_weight).alias("outer"),
    )
    with_layout = skew_join(members, layouts.filter("is_crowded"), ["home"], "left")
    num_clique_blocks = F.zeroifnull("inner")
    num_other_blocks = F.coalesce("outer", F.lit(1))
    key_hash = F.xxhash64(*DOC_KEY)
    in_largest_clique = F.col("clique") == F.col("core")
    num_tiles = F.when(in_largest_clique, num_other_blocks).otherwise(
        num_other_blocks + num_clique_blocks
    )
    return (
        with_layout.withColumn(
            "block",
            F.when(
                in_largest_clique,
                num_other_blocks + F.pmod(key_hash, num_clique_blocks),
            ).otherwise(F.pmod(key_hash, num_other_blocks)),
        )
        .withColumn(
            "other",
            F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def _join_tile(rows: Iterator[Record], similarity: Similarity) -> Iterator[tuple]:
    """Count each node's links within a tile and emit an edge to its local component's representative.

    Pairs counted elsewhere are skipped: those sharing a lower bucket, a clique, or one block of a two-block tile.
    """
    nodes = list(rows)
    bucket = nodes[0]["home"]
    is_cross_block = nodes[0]["low"] != nodes[0]["high"]
    exclusion_masks = defaultdict(lambda: np.zeros(len(nodes), bool))
    for index, node in enumerate(nodes):
        node["places"] = [
            other_bucket for other_bucket in node["homes"] if other_bucket < bucket
        ]
        if node["clique"] is not None:
            node["places"].append(f"clique {node['clique']}")
        if is_cross_block:
            node["places"].append(f"block {node['block']}")
        for group in node["places"]:
            exclusion_masks[group][index] = True
    if len(nodes) < 2 or any(mask.all() for mask in exclusion_masks.values()):
        return

    copies = np.array([node["copies"] for node in nodes])
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for index, neighbours in similarity.matches(nodes):
        for group in nodes[index]["places"]:
            neighbours = neighbours[~exclusion_masks[group][neighbours]]
        link_counts[index] = copies[neighbours].sum()
        labels_to_merge = np.append(labels[neighbours], labels[index])
        if labels_to_merge.min() != labels_to_merge.max():
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    keys = [(node["doc"], node["variant"]) for node in nodes]
    for index in np.flatnonzero(link_counts):
        yield *keys[index], link_counts[index], keys[labels[index]]
