"""Near-duplicate line removal using an exact set-similarity self-join over all lines of a corpus.

Follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008):

1. Sort each line's words by ascending corpus frequency. Deduplicate identical word sets, keeping the first line.
2. Build an inverted index on each set's prefix (its rarest words). Apply length, positional and bitmap filters to
   the pairs in each posting list. Lines connected by candidate pairs share a bucket (the ``home`` column).
3. Fetch text for candidate lines only. Verify each line against earlier lines in its bucket until one matches.

The filters have no false negatives and apply to every posting list, regardless of length. Pairs are never shuffled,
and large clusters of similar lines avoid an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import xor
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    count_pairs,
    union_components,
)
from weathermart.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_with_key,
    join_result_column,
)
from weathermart.llm.expressions import let
from weathermart.llm.jaccard import JaccardThreshold
from weathermart.llm.linking import assign_blocks
from weathermart.llm.skew import join_salted
from weathermart.llm.tasks import (
    Batches,
    Record,
    pack_partitions,
    unpack_column,
    map_batches,
    map_groups,
    get_num_partitions,
    stage,
    iter_text_chunks,
)
from weathermart.llm.words import COUNTER_BITS, hash_buckets, hash_words, count_words
from weathermart.operators.joins import skew_join
from weathermart.sources.scratch import drop_materialized

HOT_KEY_THRESHOLD = 1000

_LINE_KEY = [*DOC_KEY, "line"]
_SET_SIGNATURE_COLUMNS = ["set_id", "size", "low_bits", "high_bits"]
_LINE_KEY_SCHEMA = pa.schema([*DOC_KEY_FIELDS, ("line", pa.int32())])
_LINE_SCHEMA = (
    "doc long, variant int, line int, set_id long, size int, low_bits long, high_bits long, "
    "prefix array<int>, n_common int"
)
_POSTING_DTYPES = {
    "word": np.int32,
    "position": np.int32,
    "set_id": np.int64,
    "size": np.int32,
}
_POSTING_DTYPES |= {"low_bits": np.uint64, "high_bits": np.uint64}
_POSTINGS_PER_PARTITION = 1 << 18
_PAIR_BATCH_SIZE = 1 << 18
_POSTINGS_PER_HOT_KEY_LINE = 128
_NEIGHBOURS = 8
_MIN_CHAIN_SIZE = 64
_BYTES_PER_WEIGHT = 2000
_PASS_BYTES_PER_WORD = 3
_FEWEST_PASS_BYTES = 64 << 20


def remove_similar_lines(
    docs: DataFrame,
    percent: int = 80,
    crowd: int = HOT_KEY_THRESHOLD,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``percent`` with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then by position; the earlier line may itself be
    removed. Lines without words are always kept. Rows with the same id and text count as one document, so neither is
    earlier. Every row is returned with ``removed_lines`` (zero-based) and ``kept_text`` (null if the text is null).

    ``crowd`` limits how many lines a task compares with each other and scales the block size for oversized posting
    lists. ``counter_bits`` sizes the word count table. Both affect performance only.
    """
    duplicate_lines = find_duplicate_lines(
        docs, JaccardThreshold(percent), crowd, counter_bits
    )
    removed_by_doc = duplicate_lines.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )
    removed_lines = F.col("removed_lines")
    kept_text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        _drop_lines(F.col("text"), removed_lines)
    )
    joined = join_result_column(docs, removed_by_doc, "removed_lines")
    return joined.withColumns(
        {"removed_lines": F.coalesce(removed_lines, F.array()), "kept_text": kept_text}
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def find_duplicate_lines(
    docs: DataFrame, threshold: JaccardThreshold, crowd: int, counter_bits: int
) -> DataFrame:
    """Return the document key and ``line`` number of each line that matches an earlier one. Rows may repeat."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(
        _log_scale_counts(count_words(docs, counter_bits))
    )
    block_size = crowd * _POSTINGS_PER_HOT_KEY_LINE
    compute_signatures = partial(
        _compute_line_signatures,
        levels=levels,
        threshold=threshold,
        block_size=block_size,
    )
    lines = stage(
        map_batches(select_with_key(docs, "text"), compute_signatures, _LINE_SCHEMA)
    )

    line_key = F.struct(*_LINE_KEY)
    by_signature = lines.groupBy(*_SET_SIGNATURE_COLUMNS, "prefix", "n_common")
    sets = stage(
        by_signature.agg(F.min(line_key).alias("first"), F.count("*").alias("copies"))
    )
    duplicate_sets = sets.filter(F.col("copies") > 1).select(
        *_SET_SIGNATURE_COLUMNS, "first", "copies"
    )
    with_first = join_salted(
        lines.select(*_LINE_KEY, *_SET_SIGNATURE_COLUMNS),
        duplicate_sets,
        _SET_SIGNATURE_COLUMNS,
        "copies",
    )
    exact_duplicates = stage(
        with_first.filter(line_key != F.col("first")).select(*_LINE_KEY)
    )
    drop_materialized(lines)

    buckets = (
        _find_candidate_buckets(sets, threshold, block_size)
        .groupBy("set_id")
        .agg(F.collect_set("home").alias("homes"))
    )
    candidates = stage(sets.join(buckets, "set_id").select("first.*", "homes"))
    total_words = sets.agg(F.sum("size")).first()[0] or 0
    drop_materialized(sets)

    candidates_by_doc = candidates.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("line", "homes")).alias("wanted")
    )
    lines_with_text = let(
        F.split("text", "\n"),
        lambda texts: F.transform(
            "wanted",
            lambda line: line.withField("text", texts[line["line"]].cast("binary")),
        ),
    )
    texts = stage(
        select_with_key(docs, "text")
        .join(candidates_by_doc, DOC_KEY)
        .select(*DOC_KEY, F.inline(lines_with_text))
    )
    near_duplicates = _verify_in_passes(
        texts,
        threshold,
        crowd,
        max(total_words * _PASS_BYTES_PER_WORD, _FEWEST_PASS_BYTES),
    )
    drop_materialized(candidates, texts)
    return exact_duplicates.unionByName(near_duplicates)


def _log_scale_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to log-scale levels that fit in a byte. Level 0 means the word occurs once."""
    return np.ceil(5 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def _compute_line_signatures(
    batches: Batches,
    levels: Broadcast[np.ndarray],
    threshold: JaccardThreshold,
    block_size: int,
) -> Batches:
    """Yield the key, set signature and prefix of each line with words. Prefixes omit words that occur only once."""
    level_table = levels.value
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            lines_per_doc = np.array([text.count(b"\n") + 1 for text in texts])
            hashes, _, words_per_line = hash_words(b"\n".join(texts).split(b"\n"))

            vocabulary, word_ids = np.unique(hashes, return_inverse=True)
            word_levels = level_table[
                hash_buckets(vocabulary, len(level_table).bit_length() - 1)
            ]
            frequency_order = word_levels.argsort(kind="stable")
            ranks = np.empty(len(vocabulary), np.int64)
            ranks[frequency_order] = np.arange(len(vocabulary))
            line_indices, sorted_ranks, _ = count_pairs(
                parent_indices(words_per_line), ranks[word_ids]
            )
            hashes = vocabulary[frequency_order][sorted_ranks]
            word_levels = word_levels[frequency_order]

            starts, sizes = find_runs(line_indices)
            prefix_indices = concat_ranges(starts, threshold.prefix(sizes))
            prefix_parents = parent_indices(threshold.prefix(sizes))
            prefix_levels = word_levels[sorted_ranks[prefix_indices]]
            is_indexed = prefix_levels > 0
            prefix_offsets = lengths_to_offsets(
                np.bincount(prefix_parents[is_indexed], minlength=len(sizes))
            )
            common_word_counts = np.bincount(
                prefix_parents[
                    is_indexed & (prefix_levels >= _log_scale_counts(block_size))
                ],
                minlength=len(sizes),
            )
            # Each word flips one of 128 bits, so the Hamming distance is a lower bound on the symmetric difference.
            bit_positions = hashes >> np.uint64(32) & np.uint64(127)
            doc_indices = parent_indices(lines_per_doc)[line_indices[starts]]
            yield pa.record_batch(
                {
                    "doc": batch["doc"][rows].take(doc_indices),
                    "variant": batch["variant"][rows].take(doc_indices),
                    "line": (
                        line_indices[starts]
                        - lengths_to_offsets(lines_per_doc)[doc_indices]
                    ).astype(np.int32),
                    "set_id": np.add.reduceat(hashes, starts).view(np.int64),
                    "size": sizes.astype(np.int32),
                    "low_bits": np.bitwise_xor.reduceat(
                        np.uint64(1) << bit_positions, starts
                    ).view(np.int64),
                    "high_bits": np.bitwise_xor.reduceat(
                        np.uint64(1) << (bit_positions ^ np.uint64(64)), starts
                    ).view(np.int64),
                    "prefix": pa.ListArray.from_arrays(
                        prefix_offsets,
                        hashes[prefix_indices[is_indexed]].astype(np.int32),
                    ),
                    "n_common": common_word_counts.astype(np.int32),
                }
            )


def _find_candidate_buckets(
    sets: DataFrame, threshold: JaccardThreshold, block_size: int
) -> DataFrame:
    """Return (``set_id``, ``home``) rows such that matching sets share a bucket.

    Posting lists longer than ``block_size`` are filtered two blocks at a time, so no task has to hold a whole list.
    """
    common_words = sets.select(
        F.explode(F.slice(F.reverse("prefix"), 1, F.col("n_common"))).alias("word")
    )
    hot_words = (
        common_words.groupBy("word")
        .count()
        .filter(F.col("count") > block_size)
        .toArrow()
        .sort_by("word")
    )
    block_counts = -(-hot_words["count"].to_numpy() // block_size)
    hot_words_broadcast = sets.sparkSession.sparkContext.broadcast(
        (hot_words["word"].to_numpy(), block_counts)
    )
    num_partitions = get_num_partitions(
        sets, sets.agg(F.sum(F.size("prefix"))).first()[0] or 0, _POSTINGS_PER_PARTITION
    )

    def partition_postings(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["prefix"].flatten().to_numpy()
            counts = batch["prefix"].value_lengths().to_numpy()
            positions = concat_ranges(
                threshold.prefix(batch["size"].to_numpy().astype(np.int64)) - counts,
                counts,
            )
            row_indices = parent_indices(counts)
            posting_indices, list_ids = _assign_posting_lists(
                words,
                batch["set_id"].to_numpy()[row_indices],
                *hot_words_broadcast.value,
            )
            columns = {
                name: batch[name].to_numpy()[row_indices[posting_indices]]
                for name in _SET_SIGNATURE_COLUMNS
            }
            yield pack_partitions(
                list_ids % num_partitions,
                word=list_ids,
                position=positions[posting_indices].astype(np.int32),
                **columns,
            )

    schema = ", ".join(["part long", *(f"{name} binary" for name in _POSTING_DTYPES)])
    postings = map_batches(
        sets.select(*_SET_SIGNATURE_COLUMNS, "prefix"), partition_postings, schema
    )
    return postings.groupBy("part").applyInArrow(
        lambda part: _filter_posting_lists(part, threshold), "set_id long, home long"
    )


def _assign_posting_lists(
    words: np.ndarray,
    set_ids: np.ndarray,
    hot_words: np.ndarray,
    block_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return posting indices and their posting list ids, replicating hot words to each pair that includes their block.

    Other postings use their word as the list id. An id collision merges two lists, which never drops a pair.
    """
    is_hot = np.isin(words, hot_words)
    regular_indices = np.flatnonzero(~is_hot)
    hot_indices = np.flatnonzero(is_hot)
    num_blocks = block_counts[hot_words.searchsorted(words[hot_indices])]
    replicated_indices = hot_indices.repeat(num_blocks - 1)
    own_block = (set_ids[hot_indices] % num_blocks).repeat(num_blocks - 1)
    other_block = (
        own_block + concat_ranges(np.ones_like(num_blocks), num_blocks - 1)
    ) % num_blocks.repeat(num_blocks - 1)
    block_pairs = np.minimum(own_block, other_block) << 32 | np.maximum(
        own_block, other_block
    )
    list_ids = words[replicated_indices] ^ mix64(block_pairs.view(np.uint64)).astype(
        np.int32
    )
    return np.append(regular_indices, replicated_indices), np.append(
        words[regular_indices], list_ids
    )


def _filter_posting_lists(part: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return a partition's sets that occur in a candidate pair, bucketed by their component's minimum ``set_id``."""
    columns = {
        name: unpack_column(part, name, dtype)
        for name, dtype in _POSTING_DTYPES.items()
    }
    keys = columns["word"].astype(np.int64) << 32 | columns["size"]
    order = keys.argsort()
    keys = keys[order]
    positions = columns["position"][order]
    set_ids = columns["set_id"][order]
    sizes = keys & 0xFFFFFFFF
    low_bits = columns["low_bits"][order]
    high_bits = columns["high_bits"][order]

    # Posting lists are sorted by size, so the length filter and the smaller set's positional filter select a range.
    indices = np.arange(len(keys))
    max_sizes = threshold.largest_partner(sizes, positions).clip(0, 0xFFFFFFFF)
    ends = keys.searchsorted(keys - sizes + max_sizes, "right")
    max_hamming = (
        (sizes + max_sizes) * (100 - threshold.percent) // (100 + threshold.percent)
    )
    labels = indices.copy()

    def union_candidate_pairs(
        probe_indices: np.ndarray, build_indices: np.ndarray, ends: np.ndarray
    ) -> None:
        range_starts = build_indices.searchsorted(probe_indices, "right")
        pair_counts = (
            build_indices.searchsorted(ends[probe_indices]) - range_starts
        ).clip(min=0)
        for start, count in zip(*find_runs(pair_counts.cumsum() // _PAIR_BATCH_SIZE)):
            chunk = slice(start, start + count)
            small = probe_indices[chunk].repeat(pair_counts[chunk])
            large = build_indices[
                concat_ranges(range_starts[chunk], pair_counts[chunk])
            ]
            hamming = np.bitwise_count(low_bits[small] ^ low_bits[large])
            hamming += np.bitwise_count(high_bits[small] ^ high_bits[large])
            within_bound = np.flatnonzero(hamming <= max_hamming[small])
            small = small[within_bound]
            large = large[within_bound]
            hamming = hamming[within_bound]
            min_overlap = threshold.overlap(sizes[small], sizes[large])
            is_candidate = sizes[large] - positions[large] >= min_overlap
            is_candidate &= hamming <= sizes[small] + sizes[large] - 2 * min_overlap
            union_components(labels, small[is_candidate], large[is_candidate])

    # Comparing only neighbours is enough to connect a dense cluster. The large components of a posting list are
    # merged into one bucket, so pairs among them need no filtering.
    union_candidate_pairs(indices, indices, np.minimum(ends, indices + 1 + _NEIGHBOURS))
    is_clustered = np.bincount(labels)[labels] >= _MIN_CHAIN_SIZE
    clustered = indices[is_clustered]
    unclustered = indices[~is_clustered]
    in_same_list = np.diff(keys[clustered] >> 32) == 0
    union_components(labels, clustered[:-1][in_same_list], clustered[1:][in_same_list])
    union_candidate_pairs(unclustered, indices, ends)
    union_candidate_pairs(clustered, unclustered, ends)

    paired = np.flatnonzero(np.bincount(labels)[labels] > 1)
    bucket_ids = set_ids.copy()
    np.minimum.at(bucket_ids, labels[paired], set_ids[paired])
    return pa.table({"set_id": set_ids[paired], "home": bucket_ids[labels[paired]]})


def _verify_in_passes(
    texts: DataFrame, threshold: JaccardThreshold, crowd: int, bytes_per_pass: int
) -> DataFrame:
    """Verify all buckets in passes of about ``bytes_per_pass`` bytes of text each.

    A line is replicated to each of its buckets. Long lines can have dozens, as the bitmap filter is weak for them.
    """
    replicated_bytes = (
        texts.agg(F.sum(F.length("text").cast("long") * F.size("homes"))).first()[0]
        or 0
    )
    num_passes = replicated_bytes // bytes_per_pass + 1

    def run_pass(pass_index: int) -> DataFrame:
        buckets = F.filter(
            "homes",
            lambda bucket: F.pmod(F.xxhash64(bucket), F.lit(num_passes)) == pass_index,
        )
        return _verify(texts.withColumn("homes", buckets), threshold, crowd)

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _verify(texts: DataFrame, threshold: JaccardThreshold, crowd: int) -> DataFrame:
    """Return the keys of lines that match an earlier line in one of their buckets.

    Large buckets are first verified block by block, which resolves almost every line in a near-duplicate cluster.
    Only the unmatched lines then probe the other blocks.
    """

    def find_matches(rows: DataFrame) -> DataFrame:
        verify_group = partial(_verify_block, threshold=threshold)
        return stage(
            map_groups(
                rows,
                ["home", "block", "lane"],
                _LINE_KEY,
                verify_group,
                _LINE_KEY_SCHEMA,
            )
        )

    weight = F.ceil(F.length("text") / _BYTES_PER_WEIGHT).alias("weight")
    members = assign_blocks(
        texts.select(*_LINE_KEY, "text", weight, F.explode("homes").alias("home")),
        _LINE_KEY,
        crowd,
    )
    intra_block_matches = find_matches(
        members.withColumns(
            {"lane": F.lit(0), "asks": F.lit(True), "answers": F.lit(True)}
        )
    )

    hot_bucket_members = members.filter(F.col("blocks") > 1)
    if hot_bucket_members.isEmpty():
        return intra_block_matches
    unmatched = hot_bucket_members.join(
        intra_block_matches, _LINE_KEY, "left_anti"
    ).withColumnsRenamed({"block": "own", "blocks": "all"})
    probes = assign_blocks(stage(unmatched), _LINE_KEY, crowd).withColumnsRenamed(
        {"block": "lane", "blocks": "lanes"}
    )
    replicated_members = skew_join(
        hot_bucket_members, probes.select("home", "lane").distinct(), ["home"]
    )
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("all") - 1), F.col("own"))
    replicated_probes = probes.withColumn("block", F.explode(other_blocks))
    probe_side = replicated_probes.withColumns(
        {"asks": F.lit(True), "answers": F.lit(False)}
    )
    build_side = replicated_members.withColumns(
        {"asks": F.lit(False), "answers": F.lit(True)}
    )
    return intra_block_matches.unionByName(
        find_matches(probe_side.unionByName(build_side, allowMissingColumns=True))
    )


class _Line(NamedTuple):
    size: int
    bits: int
    words: frozenset[bytes]
    place: tuple[int, int, int]


def _verify_block(
    rows: Iterator[Record], threshold: JaccardThreshold
) -> Iterator[tuple]:
    """Yield the key of each probe row (``asks``) that matches an earlier build row (``answers``).

    Compares the actual words rather than their hashes. Rows must be sorted by line key.
    """
    earlier_lines: list[_Line] = []
    bound_numerator = 100 - threshold.percent
    bound_denominator = 100 + threshold.percent
    for row in rows:
        words = frozenset(row["text"].lower().split())
        bits = reduce(xor, (1 << crc32(word) % 256 for word in words))
        line = _Line(len(words), bits, words, (row["doc"], row["variant"], row["line"]))
        if row["asks"] and any(
            len(words & other_words) >= threshold.overlap(line.size, other_size)
            and other_key != line.place
            for other_size, other_bits, other_words, other_key in earlier_lines
            if (bits ^ other_bits).bit_count() * bound_denominator
            <= (line.size + other_size) * bound_numerator
        ):
            yield line.place
        if row["answers"]:
            earlier_lines.append(line)
