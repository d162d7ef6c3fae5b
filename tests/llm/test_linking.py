import numpy as np
from pyspark.sql import functions as F

from weathermart.llm.linking import link_within_buckets
from weathermart.sources.scratch import materialize


def test_dense_cluster_is_linked_exactly_without_all_pairs_comparison(spark):
    num_comparisons = spark.sparkContext.accumulator(0)

    class DistanceMatcher:
        def matches(self, nodes):
            positions = np.array([node["spot"] for node in nodes])
            num_comparisons.add(len(nodes) ** 2)
            for index, position in enumerate(positions):
                yield index, np.setdiff1d(
                    np.flatnonzero(abs(positions - position) <= 10), [index]
                )

        def centre(self, nodes):
            return np.median([node["spot"] for node in nodes]).tobytes()

        def is_central(self, node, centre):
            return abs(node["spot"] - np.frombuffer(centre)[0]) <= 5

    positions = np.array([i % 5 for i in range(4000)] + [12, 14, 22, 32, 60, 65, 99])
    copy_counts = 1 + np.arange(len(positions)) % 3
    rows = [
        (doc_id, int(positions[doc_id]), int(copy_counts[doc_id]), [7, doc_id % 2])
        for doc_id in range(len(positions))
    ]
    nodes_df = spark.createDataFrame(
        rows, "doc long, spot long, copies long, homes array<long>"
    )
    nodes_df = materialize(
        nodes_df.withColumns({"variant": F.lit(0), "weight": F.lit(1)})
    )
    actual = (
        link_within_buckets(nodes_df, DistanceMatcher(), block_weight=100)
        .select("doc", "links", "lowest")
        .collect()
    )

    is_similar = abs(positions[:, None] - positions) <= 10
    link_counts = is_similar @ copy_counts - copy_counts
    min_ids = [0] * 4004 + [4004] * 2
    assert sorted(map(tuple, actual)) == [
        (doc_id, link_counts[doc_id], root) for doc_id, root in enumerate(min_ids)
    ]
    assert num_comparisons.value < len(positions) ** 2 / 10
