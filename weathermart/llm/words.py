"""Vectorized word hashing and approximate corpus word counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from weathermart.llm.arrays import mix64, lengths_to_offsets
from weathermart.llm.tasks import (
    Batches,
    Record,
    pack_partitions,
    map_batches,
    map_groups,
    get_num_partitions,
    iter_text_chunks,
)

COUNTER_BITS = 22

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_PARTIAL_SUMS_SCHEMA = pa.schema([("part", pa.int64()), ("sums", pa.binary())])


class TokenizedTexts(NamedTuple):
    """Flattened word hashes and lengths for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def slots(self, bits: int) -> np.ndarray:
        """Return each word's bucket index in a hash table of ``2 ** bits`` entries."""
        return hash_buckets(self.hashes, bits)


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the top ``bits`` bits of each hash as its bucket index."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def hash_words(texts: list[bytes]) -> TokenizedTexts:
    """Hash the tokens of ``text.lower().split()`` in 8-byte blocks, without allocating an object per word."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = blocks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(
            hashes[pending] * np.uint64(0x9E3779B97F4A7C15) ^ next_blocks
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            joined[starts[index] : starts[index] + lengths[index]]
        )

    text_starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    return TokenizedTexts(
        hashes, lengths, np.diff(np.searchsorted(starts, text_starts))
    )


def count_words(docs: DataFrame, bits: int = COUNTER_BITS) -> np.ndarray:
    """Count words across all texts in ``2 ** bits`` hash buckets, regardless of corpus size.

    Colliding words share a counter, so each count is an upper bound. Each task pre-aggregates before the shuffle.
    """
    num_partitions = get_num_partitions(docs, 1 << bits, 1 << 20)
    partition_size = -(-(1 << bits) // num_partitions)

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                np.add.at(counters, hash_words(texts).slots(bits), 1)
        buckets = np.flatnonzero(counters)
        yield pack_partitions(
            buckets // partition_size,
            slots=(buckets % partition_size).astype(np.int32),
            counts=counters[buckets],
        )

    def merge_counts(rows: Iterator[Record]) -> Iterator[tuple]:
        sums = np.zeros(partition_size, np.int64)
        for row in rows:
            sums[np.frombuffer(row["slots"], np.int32)] += np.frombuffer(
                row["counts"], np.int64
            )
        yield row["part"], sums.astype(np.float32).tobytes()

    partial_counts = map_batches(
        docs.select("text"), count_partition, "part long, slots binary, counts binary"
    )
    totals = np.zeros((num_partitions, partition_size), np.float32)
    for partition_id, sums in map_groups(
        partial_counts, ["part"], [], merge_counts, _PARTIAL_SUMS_SCHEMA
    ).collect():
        totals[partition_id] = np.frombuffer(sums, np.float32)
    return totals.ravel()[: 1 << bits]
