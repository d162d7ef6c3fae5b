"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with its top unpacked BM25 neighbours from the whole corpus.
The overflow of the last document seeds the next window if its neighbour list is available. Otherwise it stays
unpacked and gets priority in the next seed selection. As a result, only the last sequence needs padding.

Packing runs in passes. A block of seeds queries all index shards, and a single task fills their windows sequentially
from neighbour lists of bounded total size. A seed whose list has been exhausted by earlier windows is skipped and
retried later, so limiting the list length never loses a neighbour.
"""

from __future__ import annotations

import logging
import math
import struct
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from weathermart.llm.bm25 import (
    LAST_DOC,
    CorpusStatistics,
    ShardIndex,
    document_frequencies,
    integers,
    query_block,
    search,
)
from weathermart.llm.bpe import vocabulary_path
from weathermart.llm.bulk_tokens import BulkTokenizer
from weathermart.llm.tasks import (
    Record,
    chunk_by_size,
    map_groups,
    map_rows,
    release_memory,
    with_memory_release,
    stage,
)
from weathermart.operators.joins import BROADCAST_BYTES
from weathermart.sources.scratch import drop_materialized

log = logging.getLogger(__name__)

WINDOW = 2048
END_OF_DOCUMENT = 1
SHARD_BYTES = 8 << 20

_ID_BYTES = 4
_BYTES_PER_ROW = 500
_BYTES_PER_CANDIDATE = 16
_SHARDS_PER_BLOCK = 4
_MAX_TABLES = 64
_TOKENIZE_BATCH_SIZE = 2 << 20
# By default, Parquet checks page sizes only every 100 rows and stores full values in column statistics.
_SINGLE_SHARD_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}
_SHARD_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("shard", "n_terms")),
        ("index", pa.binary()),
        ("key", pa.list_(pa.binary())),
        *((name, pa.list_(pa.int64())) for name in ("size", "doc_tokens")),
    ]
)
_QUERY_SCHEMA = pa.schema([("doc", pa.int64()), ("terms", pa.binary())])
_PLACEMENT_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc", "left", "length", "sequence_id", "offset")
        ),
        ("is_seed", pa.bool_()),
    ]
)
_PIECE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ),
        ("ids", pa.binary()),
    ]
)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_token_id: int = END_OF_DOCUMENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_token_id``, and pack into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, ``offset`` within that sequence, and the token ``ids`` as little-endian 32-bit integers. Every
    input row counts as a document, including duplicates; a null or empty text yields only ``end_token_id``. A seed's
    query consists of all its distinct words. The low 32 bits of ``sequence_id`` number the windows in fill order, and
    the high bits identify the seed's shard. ``shard_bytes`` controls per-task memory use, not the search scope.
    """
    if window < 1:
        raise ValueError("window must be positive")
    n_docs, total_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    if n_docs > LAST_DOC:
        raise OverflowError("Too many documents to number")
    corpus_stats = CorpusStatistics(n_docs, total_bytes or 0)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        BulkTokenizer(tokenizer_path or vocabulary_path())
    )

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    key = F.unhex(
        F.sha2(F.concat(F.format_string("%d:", "doc_id").cast("binary"), "text"), 256)
    )
    texts = docs.select(F.col("doc_id").cast("long"), text).withColumn("key", key)
    with _single_shard_batches(docs.sparkSession):
        index, doc_metadata = _build_index(texts, corpus_stats, tokenizer, shard_bytes)
        placements = _compute_placements(
            index, doc_metadata, corpus_stats, window, shard_bytes
        )
    drop_materialized(index)

    def split_into_pieces(rows: Iterator[Record]) -> Iterator[tuple]:
        for chunk in chunk_by_size(rows, _row_bytes, _TOKENIZE_BATCH_SIZE):
            for row, encoded in zip(
                chunk, tokenizer.value.encode([row["text"] for row in chunk])
            ):
                ids = encoded + struct.pack("<I", end_token_id)
                doc_tokens = len(ids) // _ID_BYTES
                for remaining, length, sequence_id, offset in (
                    row["places"].reshape(-1, 4).tolist()
                ):
                    start = doc_tokens - remaining
                    piece = ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
                    yield row[
                        "doc_id"
                    ], start, length, doc_tokens, sequence_id, offset, piece

    placement_list = F.flatten(
        F.collect_list(F.array("left", "length", "sequence_id", "offset"))
    ).alias("places")
    by_document = (
        placements.groupBy("doc")
        .agg(placement_list)
        .join(doc_metadata, "doc")
        .select("key", "places")
    )
    return map_rows(
        by_document.join(texts.dropDuplicates(["key"]), "key"),
        with_memory_release(split_into_pieces),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with columns ``sequence_id``, ``n_tokens`` and ``ids``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        ).alias("ids"),
    )
    padded = F.rpad("ids", window * _ID_BYTES, F.lit(struct.pack("<I", pad_id)))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def fill_windows(
    seeds: np.ndarray,
    neighbour_lists: np.ndarray,
    remaining: np.ndarray,
    window: int,
    *,
    lists_are_whole: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield pieces as (document, tokens remaining before the piece, length, window offset).

    Decrements ``remaining`` in place. A seed whose neighbours cannot fill its window is skipped, unless
    ``lists_are_whole`` indicates that each list contains every unpacked document.
    """

    def take_piece(document: int, offset: int) -> tuple[int, int, int, int]:
        available = int(remaining[document])
        length = min(available, window - offset)
        remaining[document] -= length
        return document, available, length, offset

    def take_full_windows(document: int) -> Iterator[tuple[int, int, int, int]]:
        while remaining[document] >= window:
            yield take_piece(document, 0)

    neighbours_by_seed = dict(zip(seeds, neighbour_lists))
    for seed in seeds:
        yield from take_full_windows(seed)
        while remaining[seed] and seed in neighbours_by_seed:
            neighbours = neighbours_by_seed[seed]
            candidates = np.append(
                seed, neighbours[(remaining[neighbours] > 0) & (neighbours != seed)]
            )
            ends = remaining[candidates].cumsum()
            if ends[-1] < window and not lists_are_whole:
                break
            offsets = ends - remaining[candidates]
            for document, offset in zip(candidates, offsets[offsets < window].tolist()):
                yield take_piece(document, offset)
            seed = document
            yield from take_full_windows(seed)


@contextmanager
def _single_shard_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark write, read and transfer one shard at a time instead of batching these large rows."""
    previous_conf = {
        name: spark.conf.get(name, None) for name in _SINGLE_SHARD_BATCH_CONF
    }
    for name, value in _SINGLE_SHARD_BATCH_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_bytes(row: Record) -> int:
    return len(row["text"]) + _BYTES_PER_ROW


def _build_index(
    texts: DataFrame,
    corpus_stats: CorpusStatistics,
    tokenizer: Broadcast[BulkTokenizer],
    shard_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the index (one row per shard) and document metadata (one row per document, keyed by ``doc``)."""
    n_groups = (
        corpus_stats.size + corpus_stats.documents * _BYTES_PER_ROW
    ) // shard_bytes + 1

    def build_shards(rows: Iterator[Record]) -> Iterator[tuple]:
        for i, shard in enumerate(
            chunk_by_size(rows, _row_bytes, 3 * shard_bytes // 2)
        ):
            shard_texts = [row["text"] for row in shard]
            encoded = map(
                tokenizer.value.encode,
                chunk_by_size(shard_texts, len, _TOKENIZE_BATCH_SIZE),
            )
            index = ShardIndex.of(shard_texts)
            lengths = [len(ids) // _ID_BYTES + 1 for batch in encoded for ids in batch]
            doc_metadata = [row["key"] for row in shard], index.sizes.tolist(), lengths
            yield i * n_groups + shard[0]["group"], len(
                index.terms
            ), index.to_bytes(), *doc_metadata

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.col("shard").cast("int")).repartitionById(
            n_groups, "shard"
        )

    grouped = texts.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(n_groups)))
    shards = stage(
        map_groups(
            grouped,
            ["group"],
            ["doc_id", "key"],
            with_memory_release(build_shards),
            _SHARD_SCHEMA,
        )
    )
    first_doc = F.sum("count").over(Window.orderBy("shard")) - F.col("count")
    shard_offsets = shards.select("shard", F.size("size").alias("count")).select(
        "shard", first_doc.alias("first")
    )
    shard_stats = stage(document_frequencies(shards).join(shard_offsets, "shard"))
    # Balance the partitions: every pass waits for its slowest task, and hash-partitioned shard files would be skewed.
    index = stage(
        repartition_by_shard(shards.select("shard", "index")).join(
            repartition_by_shard(shard_stats), "shard"
        )
    )
    exploded = shards.select(
        "shard", F.posexplode(F.arrays_zip("key", "size", "doc_tokens"))
    )
    doc = (F.col("first") + F.col("pos")).alias("doc")
    doc_metadata = stage(
        exploded.join(shard_stats.select("shard", "first"), "shard").select(
            doc, "shard", "col.*"
        )
    )
    drop_materialized(shards, shard_stats)
    return index, doc_metadata


def _compute_placements(
    index: DataFrame,
    doc_metadata: DataFrame,
    corpus_stats: CorpusStatistics,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Assign every piece to a sequence and offset.

    When many seeds need a retry, the neighbour lists grow and the seed blocks shrink proportionally.
    """
    spark = index.sparkSession
    n_pending = corpus_stats.documents
    windows = 0
    max_hits = shard_bytes // 4 + 1
    initial_state = F.struct(
        "doc", "size", "doc_tokens", F.col("doc_tokens").alias("left")
    )
    pending = stage(
        doc_metadata.groupBy("shard").agg(
            F.sort_array(F.collect_list(initial_state)).alias("own")
        )
    )
    tables = [stage(spark.createDataFrame(_PLACEMENT_SCHEMA.empty_table()))]
    top_k = math.isqrt(max_hits) // 4 + 1
    while n_pending:
        top_k = (
            n_pending if n_pending * n_pending <= max_hits else min(top_k, n_pending)
        )
        candidates = _select_next_seeds(
            pending, n_pending, max(max_hits // top_k, 1), windows
        )
        seeds = next(
            chunk_by_size(
                candidates,
                lambda seed: seed.size + _BYTES_PER_ROW,
                _SHARDS_PER_BLOCK * shard_bytes,
            )
        )
        seeds.sort()
        block = stage(query_block(_read_seed_queries(index, seeds)))
        release_memory()
        neighbour_lists = search(
            index.join(_get_shard_candidates(pending, n_pending), "shard"),
            block,
            corpus_stats,
            top_k,
        )

        pack_block = partial(
            _pack_seed_block,
            seeds=seeds,
            window=window,
            windows=windows,
            lists_are_whole=top_k == n_pending,
        )
        observation = Observation()
        is_last = F.col("left") == F.col("length")
        metrics = {
            "windows": F.col("offset") == 0,
            "documents": is_last,
            "seeds": is_last & F.col("is_seed"),
        }
        placements = map_rows(
            neighbour_lists.repartition(1),
            with_memory_release(pack_block),
            _PLACEMENT_SCHEMA,
        )
        tables.append(
            stage(
                placements.observe(
                    observation,
                    *(F.count_if(cond).alias(name) for name, cond in metrics.items()),
                )
            )
        )
        drop_materialized(block)
        n_pending = n_pending - observation.get["documents"]
        windows = windows + observation.get["windows"]
        log.info(
            "Placed %d of %d seeds from lists of %d; %d unused",
            observation.get["seeds"],
            len(seeds),
            top_k,
            n_pending,
        )
        if windows > 1 << 32:
            raise OverflowError("Too many sequences to number")
        if observation.get["seeds"] < len(seeds) / 2:
            top_k *= 2
        elif observation.get["seeds"] > 0.95 * len(seeds):
            top_k = max(top_k // 2, math.isqrt(max_hits) // 8 + 1)

        stale_tables = [pending]
        pending = stage(_remove_placed_pieces(pending, tables[-1]))
        if len(tables) >= _MAX_TABLES:
            stale_tables = stale_tables + tables
            tables = [stage(reduce(DataFrame.union, tables))]
        drop_materialized(*stale_tables)
    drop_materialized(pending)
    return reduce(DataFrame.union, tables)


def _select_next_seeds(
    pending: DataFrame, n_pending: int, max_seeds: int, windows: int
) -> list[Row]:
    """Select seeds from the pending documents: partially packed ones first, then the rest, each in hash order.

    Only partially packed documents and those up to a hash cutoff are exploded and sorted. The cutoff is raised until
    the sample contains enough documents.
    """

    def sample_seeds(max_hash: int) -> list[Row]:
        def is_candidate(entry: Column) -> Column:
            return (entry["left"] < entry["doc_tokens"]) | (
                F.xxhash64(entry["doc"], F.lit(windows)) <= max_hash
            )

        candidates = pending.select("shard", F.inline(F.filter("own", is_candidate)))
        ranked = candidates.orderBy(
            F.col("left") == F.col("doc_tokens"),
            F.xxhash64("doc", F.lit(windows)),
            "doc",
        )
        return ranked.limit(max_seeds).select("doc", "shard", "size", "left").collect()

    seeds = []
    sample_size = max_seeds + max_seeds // 4
    while len(seeds) < min(max_seeds, n_pending):
        seeds = sample_seeds(
            ((1 << 64) - 1) * min(sample_size, n_pending) // n_pending - (1 << 63)
        )
        sample_size *= 2
    return seeds


def _remove_placed_pieces(pending: DataFrame, placements: DataFrame) -> DataFrame:
    """Update each shard's remaining token counts after a pass and drop fully packed documents.

    The range join relies on document numbers being contiguous within a shard.
    """
    bounds = pending.select(
        "shard",
        F.array_min("own.doc").alias("low"),
        F.array_max("own.doc").alias("high"),
    )
    updates = placements.groupBy("doc").agg(
        F.min(F.col("left") - F.col("length")).alias("left")
    )
    with_shard = updates.join(
        F.broadcast(bounds), F.col("doc").between(F.col("low"), F.col("high"))
    )
    by_shard = with_shard.groupBy("shard").agg(
        F.map_from_entries(F.collect_list(F.struct("doc", "left"))).alias("now")
    )

    def update_remaining(entry: Column) -> Column:
        return entry.withField(
            "left", F.coalesce(F.try_element_at("now", entry["doc"]), entry["left"])
        )

    still_pending = F.filter(
        F.transform("own", update_remaining), lambda entry: entry["left"] > 0
    ).alias("own")
    return (
        pending.join(by_shard, "shard", "left")
        .select("shard", still_pending)
        .filter(F.size("own") > 0)
    )


def _read_seed_queries(index: DataFrame, seeds: list[Row]) -> DataFrame:
    """Read the query terms for a sorted block of seeds from their index shards."""
    docs_by_shard = defaultdict(list)
    for seed in seeds:
        docs_by_shard[seed.shard].append(seed.doc)

    def read_terms(rows: Iterator[Record]) -> Iterator[tuple]:
        for row in rows:
            if seed_docs := docs_by_shard.get(row["shard"]):
                terms = ShardIndex.from_bytes(row["index"]).terms_of(
                    [doc - row["first"] for doc in seed_docs]
                )
                yield from zip(seed_docs, map(np.ndarray.tobytes, terms))

    shards = index.drop("holders").coalesce(
        index.sparkSession.sparkContext.defaultParallelism
    )
    return map_rows(shards, with_memory_release(read_terms), _QUERY_SCHEMA)


def _get_shard_candidates(pending: DataFrame, n_pending: int) -> DataFrame:
    """Return each shard's pending ``docs`` and remaining token counts (``values``), broadcast if small enough."""
    candidates = pending.select(
        "shard", F.col("own.doc").alias("docs"), F.col("own.left").alias("values")
    )
    return (
        F.broadcast(candidates)
        if n_pending * _BYTES_PER_CANDIDATE <= BROADCAST_BYTES
        else candidates
    )


def _pack_seed_block(
    neighbour_lists: Iterator[Record],
    seeds: list[Row],
    window: int,
    windows: int,
    lists_are_whole: bool,
) -> Iterator[tuple]:
    """Yield the piece placements for a block of seeds. ``windows`` is the number of windows already filled."""
    rows = sorted(neighbour_lists, key=lambda row: row["query"])
    seed_docs, seed_shards, _, seed_remaining = np.array(seeds).T
    docs, first_indices = np.unique(
        np.append(integers(rows, "docs"), seed_docs), return_index=True
    )
    remaining = np.append(integers(rows, "values"), seed_remaining)[first_indices]
    hits = docs.searchsorted(integers(rows, "hits")).reshape(len(seeds), -1)
    shard_by_seed = dict(zip(seed_docs.tolist(), seed_shards.tolist()))
    shard = None
    pieces = fill_windows(
        docs.searchsorted(seed_docs),
        hits,
        remaining,
        window,
        lists_are_whole=lists_are_whole,
    )
    for doc_index, available, length, offset in pieces:
        doc = int(docs[doc_index])
        if offset == 0:
            shard = shard_by_seed.get(doc, shard)
            windows = windows + 1
        yield doc, available, length, shard << 32 | windows - 1, offset, doc in shard_by_seed
