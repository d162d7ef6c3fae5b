"""Near-duplicate detection for embeddings, using lattice LSH for candidates and exact cosine for verification.

Identical vectors are deduplicated first. The rest probe lattice cells in multiple hash tables, initially by id only,
and float16 copies are compared only in cells with collisions. Candidates are then assigned to a shared bucket (the
``home`` column), where each pair is verified once in float64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.arrays import union_components
from weathermart.llm.documents import DOC_KEY, DOC_KEY_FIELDS, sortable_id
from weathermart.llm.lattice import LatticeHash
from weathermart.llm.linking import link_within_buckets, with_components
from weathermart.llm.skew import join_salted
from weathermart.llm.tasks import (
    Batches,
    Record,
    chunk_by_size,
    map_batches,
    map_groups,
    map_rows,
    iter_records,
    stage,
)
from weathermart.sources.scratch import drop_materialized

BLOCK_VECTORS = 2000

# Upper bound on the dot product error from rounding two unit vectors to float16.
_FLOAT16_TOLERANCE = 2e-3
_ROUNDING_MARGIN = 1e-9
_HOT_CELL_THRESHOLD = 128
_VECTOR_BATCH_SIZE = 1024
_VECTOR_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        *DOC_KEY_FIELDS,
        ("digest", pa.binary()),
        ("vector", pa.binary()),
    ]
)
_PROBE_SCHEMA = "doc long, variant int, cell long, own boolean"
_BUCKET_SCHEMA = pa.schema([*DOC_KEY_FIELDS, ("home", pa.int64())])


def link_vectors(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.97,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``cosine``, with no false positives.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are pairs of
    different dimensions. Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked
    directly), ``component_id`` (the minimum id in the connected component; null if all its ids are null) and ``kept``
    (whether ``vec_id`` equals ``component_id``).
    """
    if not 0 < cosine < 1 or not 0 < recall < 1:
        raise ValueError("cosine and recall must lie between 0 and 1")
    vector = F.col("embedding").cast("array<double>")
    clean_vector = (
        F.when(~F.exists(vector, F.isnull), vector).otherwise(F.array()).alias("vector")
    )
    inputs = embeddings.select(
        F.col("vec_id").cast("long"), sortable_id("vec_id").alias("doc"), clean_vector
    )
    fingerprinted = stage(map_rows(inputs, _fingerprint_vectors, _VECTOR_SCHEMA))
    vector_groups = fingerprinted.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "variant", "vector"
    )
    nodes = stage(
        vector_groups.agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )

    lattice = LatticeHash.for_recall(cosine, nodes.count(), recall)
    probes = stage(
        map_batches(nodes, partial(_probe_cells, lattice=lattice), _PROBE_SCHEMA)
    )
    cell_stats = probes.groupBy("cell").agg(
        F.count("*").alias("visitors"),
        F.max("own").alias("inhabited"),
        F.min("doc").alias("home"),
    )
    shared_cells = stage(
        cell_stats.filter(F.col("inhabited") & (F.col("visitors") > 1))
    )
    flagged_cells = shared_cells.select(
        "cell",
        "home",
        "visitors",
        (F.col("visitors") > _HOT_CELL_THRESHOLD).alias("is_crowded"),
    )
    collisions = stage(join_salted(probes, flagged_cells, ["cell"], "visitors"))
    is_hot_cell = F.col("is_crowded")
    drop_materialized(probes, shared_cells)

    # Hot cells skip the float16 prefilter and go straight to a bucket, so they are compared once, not once per table.
    quantised = map_rows(
        nodes, _quantise_to_float16, pa.schema([*DOC_KEY_FIELDS, ("half", pa.binary())])
    )
    cell_vectors = (
        collisions.filter(~is_hot_cell)
        .select(*DOC_KEY, "cell")
        .join(quantised, DOC_KEY)
    )
    candidates = map_groups(
        cell_vectors,
        ["cell"],
        DOC_KEY,
        partial(_bucket_cell_candidates, cosine=cosine),
        _BUCKET_SCHEMA,
    )
    buckets = candidates.unionByName(
        collisions.filter(is_hot_cell).select(*DOC_KEY, "home")
    )
    bucketed_nodes = stage(
        nodes.join(
            buckets.groupBy(*DOC_KEY).agg(F.collect_set("home").alias("homes")), DOC_KEY
        )
    )
    links = link_within_buckets(
        bucketed_nodes.withColumn("weight", F.lit(1)),
        _CosineSimilarity(cosine),
        block_vectors,
    )
    drop_materialized(collisions, bucketed_nodes)
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return with_components(fingerprinted.drop("vector"), nodes, links).select(
        "vec_id", "n_links", "component_id", is_canonical
    )


def _fingerprint_vectors(rows: Iterator[Record]) -> Iterator[tuple]:
    for row in rows:
        max_abs = np.abs(row["vector"]).max(initial=0)
        if 0 < max_abs < np.inf:
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            vector = np.ldexp(row["vector"], -np.frexp(max_abs)[1]).tobytes()
            digest = xxhash.xxh3_128_digest(vector)
            yield row["vec_id"], row["doc"], int.from_bytes(
                digest[:4], signed=True
            ), digest, vector
        else:
            yield row["vec_id"], row["doc"], 0, None, None


def _stack_vectors(
    rows: list[Record], col_name: str = "vector", dtype: type = np.float64
) -> np.ndarray:
    return np.frombuffer(b"".join(row[col_name] for row in rows), dtype).reshape(
        len(rows), -1
    )


def _unit_vector_batches(
    rows: Iterator[Record],
) -> Iterator[tuple[list[Record], np.ndarray]]:
    """Yield batches of rows with the same dimension, along with their normalised vectors."""

    def byte_length(row: Record) -> int:
        return len(row["vector"])

    for chunk in chunk_by_size(rows, lambda row: 1, _VECTOR_BATCH_SIZE):
        for _, group in groupby(sorted(chunk, key=byte_length), byte_length):
            records = list(group)
            vectors = _stack_vectors(records)
            yield records, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _probe_cells(batches: Batches, lattice: LatticeHash) -> Batches:
    cells_per_table = 1 + lattice.probes
    for records, unit_vectors in _unit_vector_batches(iter_records(batches)):
        keys = {
            name: pa.array(
                np.repeat([row[name] for row in records], cells_per_table), dtype
            )
            for name, dtype in DOC_KEY_FIELDS
        }
        is_primary = np.tile(np.arange(cells_per_table) == 0, len(records))
        for table in range(lattice.tables):
            yield pa.record_batch(
                {
                    **keys,
                    "cell": lattice.cells(unit_vectors, table).ravel(),
                    "own": is_primary,
                }
            )


def _quantise_to_float16(rows: Iterator[Record]) -> Iterator[tuple]:
    for records, unit_vectors in _unit_vector_batches(rows):
        for row, unit_vector in zip(records, unit_vectors.astype(np.float16)):
            yield row["doc"], row["variant"], unit_vector.tobytes()


def _bucket_cell_candidates(rows: Iterator[Record], cosine: float) -> Iterator[tuple]:
    """Group a cell's candidate pairs into connected components, using each component's minimum id as its bucket."""
    records = list(rows)
    unit_vectors = _stack_vectors(records, "half", np.float16).astype(np.float32)
    left, right = np.nonzero(
        unit_vectors @ unit_vectors.T >= cosine - _FLOAT16_TOLERANCE
    )
    if len(left) > len(records):
        labels = np.arange(len(records))
        union_components(labels, left, right)
        for index in np.unique(left[left != right]):
            yield records[index]["doc"], records[index]["variant"], records[
                labels[index]
            ]["doc"]


@dataclass(frozen=True)
class _CosineSimilarity:
    threshold: float

    def matches(self, nodes: list[Record]) -> Iterator[tuple[int, np.ndarray]]:
        lengths = np.array([len(node["vector"]) for node in nodes])
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            vectors = _stack_vectors([nodes[index] for index in indices])
            norms = np.linalg.norm(vectors, axis=1)
            for start in range(0, len(indices), _VECTOR_BATCH_SIZE):
                batch = slice(start, start + _VECTOR_BATCH_SIZE)
                similarities = (
                    vectors[batch] @ vectors.T / np.outer(norms[batch], norms)
                )
                for index, is_match in zip(
                    indices[batch], similarities >= self.threshold
                ):
                    yield index, indices[is_match & (indices != index)]

    def centre(self, nodes: list[Record]) -> bytes:
        _, unit_vectors = next(_unit_vector_batches(iter(nodes)))
        return np.median(unit_vectors, axis=0).tobytes()

    def is_central(self, node: Record, centre_bytes: bytes) -> bool:
        if len(node["vector"]) != len(centre_bytes):
            return False
        vector = np.frombuffer(node["vector"])
        centre = np.frombuffer(centre_bytes)
        half_angle_cosine = np.sqrt((1 + self.threshold) / 2)
        return (
            vector @ centre
            > half_angle_cosine * np.linalg.norm(vector) * np.linalg.norm(centre)
            + _ROUNDING_MARGIN
        )
