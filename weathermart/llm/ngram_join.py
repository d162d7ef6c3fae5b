"""An exact Jaccard self-join of documents on their word shingles.

Text is never shuffled. Shingles are sorted by ascending document frequency, so those unique to a document come first
and only need to be counted; documents with too many of them are pruned. The rest get one bucket per prefix shingle,
keyed by the lowest document id with that shingle in its prefix. ``set_relations`` finds the matches in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.arrays import mix64, lengths_to_offsets, concat_ranges, find_runs
from weathermart.llm.documents import DOC_KEY, select_with_key
from weathermart.llm.jaccard import JaccardThreshold
from weathermart.llm.linking import link_within_buckets, with_components
from weathermart.llm.set_relations import SetIndex
from weathermart.llm.skew import join_salted
from weathermart.llm.tasks import (
    Batches,
    Record,
    chunk_by_size,
    pack_partitions,
    unpack_column,
    map_batches,
    get_num_partitions,
    stage,
    iter_text_chunks,
)
from weathermart.llm.words import hash_words
from weathermart.sources.scratch import drop_materialized

BLOCK_SHINGLES = 300_000

_SHINGLES_PER_PARTITION = 1 << 20
# This layout keeps the bytes that vary between document keys adjacent, which improves shuffle compression.
_DOC_KEY_DTYPE = np.dtype([("variant", "<i4"), ("doc", "<i8")])


def link_documents(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    A shorter text produces a single shingle. Null texts and texts without words produce none and are never linked.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected
    component; null if all are null) and ``n_links`` (the number of other directly linked rows, including duplicates).

    ``block_shingles`` limits the data held by one task and does not affect the result.
    """
    return _compute_document_links(docs, words, percent, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each connected component. Rows with the same id and text are deduplicated."""
    duplicates = _compute_document_links(docs, words, percent, BLOCK_SHINGLES).filter(
        ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    duplicate_keys = duplicates.select("doc", F.col("text_variant").alias("variant"))
    return (
        select_with_key(docs, F.struct("*").alias("row"))
        .join(duplicate_keys, DOC_KEY, "left_anti")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )


def _compute_document_links(
    docs: DataFrame, words: int, percent: int, block_shingles: int
) -> DataFrame:
    texts = select_with_key(
        docs, F.col("doc_id").cast("long"), "text"
    ).withColumnRenamed("variant", "text_variant")
    schema = "doc_id long, doc long, text_variant int, n_shingles long, digest binary, variant int"
    fingerprints = stage(
        map_batches(texts, partial(_fingerprint_documents, words=words), schema)
    )
    by_fingerprint = fingerprints.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "variant", "n_shingles"
    )
    nodes = stage(
        by_fingerprint.agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )

    num_partitions = get_num_partitions(
        docs, nodes.agg(F.sum("n_shingles")).first()[0] or 0, _SHINGLES_PER_PARTITION
    )
    schema = "part long, shingle binary, holder binary, is_shared binary"
    # A posting's partition depends on the other rows in its chunk, so row order must be deterministic across retries.
    sorted_texts = texts.sortWithinPartitions("doc", "text_variant")
    postings = map_batches(
        sorted_texts,
        partial(_partition_postings, words=words, parts=num_partitions),
        schema,
    )
    shared_postings = stage(
        postings.groupBy("part").applyInArrow(
            _filter_shared_postings, "doc long, variant int, shingle long"
        )
    )

    candidate_sets = _build_candidate_sets(shared_postings, nodes, percent)
    bucketed_sets = _with_buckets(candidate_sets, percent)
    links = link_within_buckets(
        bucketed_sets, _JaccardSimilarity(JaccardThreshold(percent)), block_shingles
    )
    drop_materialized(shared_postings, candidate_sets, bucketed_sets)
    return with_components(fingerprints, nodes, links)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    for _, chunk in iter_text_chunks(texts):
        hashes, _, counts = hash_words(chunk)
        # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
        starts = lengths_to_offsets(counts + words)
        padded = np.zeros(starts[-1] + words, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = hashes
        shingles = padded[: starts[-1]]
        for shift in range(1, words):
            shingles = (
                shingles * np.uint64(0x9E3779B97F4A7C15)
                + padded[shift : starts[-1] + shift]
            )
        shingles = mix64(shingles)
        for start, count in zip(starts.tolist(), counts.tolist()):
            doc_shingles = np.sort(
                shingles[start : start + max(count - words + 1, min(count, 1))]
            )
            yield np.append(
                doc_shingles[:1],
                doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
            )


def _fingerprint_shingles(shingles: np.ndarray) -> tuple[bytes | None, int]:
    """Return the set's digest (``None`` if empty) and the digest prefix used as the key's ``variant``."""
    digest = xxhash.xxh3_128_digest(shingles)
    return digest if len(shingles) else None, int.from_bytes(digest[:4], signed=True)


def _fingerprint_documents(batches: Batches, words: int) -> Batches:
    for batch in filter(len, batches):
        sizes, digests, variants = zip(
            *(
                (len(doc_shingles), *_fingerprint_shingles(doc_shingles))
                for doc_shingles in shingle_sets(batch["text"], words)
            )
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "doc", "text_variant")},
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "variant": pa.array(variants, pa.int32()),
            }
        )


def _partition_postings(batches: Batches, words: int, parts: int) -> Batches:
    """Partition each shingle's first posting in a chunk by shingle hash.

    Its other postings are already known to be shared and can go to any partition, so they are hashed by document id.
    """
    documents = (
        pair
        for batch in batches
        for pair in zip(batch["doc"].tolist(), shingle_sets(batch["text"], words))
    )
    for chunk in chunk_by_size(
        documents, lambda pair: len(pair[1]) + 50, _SHINGLES_PER_PARTITION // 2
    ):
        min_doc_by_fingerprint = {
            _fingerprint_shingles(doc_shingles): (doc, doc_shingles)
            for doc, doc_shingles in sorted(chunk, key=lambda pair: -pair[0])
        }
        keys = np.array(
            [
                (variant, doc)
                for (_, variant), (doc, _) in min_doc_by_fingerprint.items()
            ],
            _DOC_KEY_DTYPE,
        )
        sets = [doc_shingles for _, doc_shingles in min_doc_by_fingerprint.values()]
        shingles = np.concatenate(sets)
        doc_keys = keys.repeat([len(doc_shingles) for doc_shingles in sets])

        duplicate_indices, non_first_indices = _find_duplicate_indices(shingles)
        is_shared = np.zeros(len(shingles), np.uint8)
        is_shared[duplicate_indices] = 1
        partition_keys = shingles.copy()
        partition_keys[non_first_indices] = mix64(
            doc_keys["doc"][non_first_indices].view(np.uint64)
        )
        yield pack_partitions(
            partition_keys % np.uint64(parts),
            shingle=shingles,
            holder=doc_keys,
            is_shared=is_shared,
        )


def _find_duplicate_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated values, and the same indices excluding each value's first occurrence."""
    order = values.argsort()
    starts, counts = find_runs(values[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    indices = order[concat_ranges(starts, counts)]
    return (
        indices,
        indices[
            indices
            != np.minimum.reduceat(indices, lengths_to_offsets(counts)[:-1]).repeat(
                counts
            )
        ],
    )


def _filter_shared_postings(part: pa.Table) -> pa.Table:
    """Return the postings in a partition whose shingle also occurs in another document."""
    shingles = unpack_column(part, "shingle", np.int64)
    is_shared = unpack_column(part, "is_shared", np.uint8) > 0
    is_shared[_find_duplicate_indices(shingles)[0]] = True
    doc_keys = unpack_column(part, "holder", _DOC_KEY_DTYPE)
    return pa.table(
        {
            **{name: doc_keys[name][is_shared] for name in DOC_KEY},
            "shingle": shingles[is_shared],
        }
    )


def _build_candidate_sets(
    shared_postings: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the nodes with enough shared ``shingles`` to reach the threshold, with those shingles rarest first."""
    shared_counts = (
        shared_postings.groupBy(*DOC_KEY)
        .agg(F.count("*").alias("n_shared"))
        .join(nodes, DOC_KEY)
    )
    candidates = stage(
        shared_counts.filter(F.col("n_shared") >= _min_overlap(percent)).select(
            *DOC_KEY, "n_shingles", "copies"
        )
    )
    postings = shared_postings.join(candidates, DOC_KEY, "left_semi")
    doc_frequencies = stage(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    with_frequency = join_salted(
        postings,
        doc_frequencies.withColumn("postings", F.col("count")),
        ["shingle"],
        "postings",
    )
    sorted_sets = with_frequency.groupBy(*DOC_KEY).agg(
        F.array_distinct(shingles_by_frequency).alias("shingles")
    )
    candidate_sets = stage(
        sorted_sets.join(candidates, DOC_KEY).filter(
            F.size("shingles") >= _min_overlap(percent)
        )
    )
    drop_materialized(candidates, doc_frequencies)
    return candidate_sets


def _with_buckets(candidate_sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set a bucket per shared prefix shingle: the lowest document id with that shingle in its prefix."""
    prefix = F.slice(
        "shingles", 1, (F.size("shingles") - _min_overlap(percent) + 1).cast("int")
    )
    postings = candidate_sets.select(*DOC_KEY, F.explode(prefix).alias("shingle"))
    shingle_buckets = postings.groupBy("shingle").agg(
        F.min("doc").alias("home"), F.count("*").alias("holders")
    )
    shared_buckets = stage(shingle_buckets.filter(F.col("holders") > 1))
    bucketed_postings = join_salted(postings, shared_buckets, ["shingle"], "holders")
    buckets_by_doc = bucketed_postings.groupBy(*DOC_KEY).agg(
        F.collect_set("home").alias("homes")
    )
    bucketed_sets = stage(
        candidate_sets.join(buckets_by_doc, DOC_KEY).withColumn(
            "weight", F.size("shingles") + 50
        )
    )
    drop_materialized(shared_buckets)
    return bucketed_sets


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(n_shingles * {percent} + 99) div 100")


@dataclass(frozen=True)
class _JaccardSimilarity:
    threshold: JaccardThreshold

    def matches(self, nodes: list[Record]) -> Iterator[tuple[int, np.ndarray]]:
        sizes = np.array([node["n_shingles"] for node in nodes])
        return SetIndex(
            [node["shingles"] for node in nodes], sizes, self.threshold
        ).answers()

    def centre(self, nodes: list[Record]) -> bytes:
        shingles, doc_frequencies = np.unique(
            np.concatenate([node["shingles"] for node in nodes]), return_counts=True
        )
        return shingles[2 * doc_frequencies > len(nodes)].tobytes()

    def is_central(self, node: Record, centre: bytes) -> bool:
        centre_shingles = np.frombuffer(centre, np.int64)
        overlap = len(
            np.intersect1d(node["shingles"], centre_shingles, assume_unique=True)
        )
        return 200 * overlap >= (100 + self.threshold.percent) * (
            node["n_shingles"] + len(centre_shingles) - overlap
        )
