"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from weathermart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    count_pairs,
)
from weathermart.llm.factorisation import FactorisationMachine, SparseRows
from weathermart.llm.tasks import make_arrow_udf, iter_text_chunks
from weathermart.llm.words import TokenizedTexts, hash_buckets, hash_words

MIN_SCORE = 0.3
MAX_EXAMPLES = 10_000
WORD_BITS = 14

_METADATA_SLOTS = 256
_NUM_STATISTICS = 25
_METADATA_OFFSET = (1 << WORD_BITS) + 1 + _NUM_STATISTICS
_WORD_SCALE = 0.5
_EXAMPLE_TYPE = pa.struct(
    [
        ("slots", pa.list_(pa.int16())),
        ("values", pa.list_(pa.float32())),
        ("statistics", pa.list_(pa.float32())),
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size model holding a fitted factorisation machine, scaling parameters and metadata column names."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train on ``labels.quality`` (0 or 1, keyed by ``doc_id``) using up to ``max_examples`` hash-sampled documents.

    Other labels and null ids are ignored, and conflicting labels resolve to 1. Executors extract bounded-size features
    from the full texts, and only those are collected to the driver. With no training examples, all scores are 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(
        "doc_id", "text", _metadata_slots(docs, metadata).alias("metadata")
    )
    example_schema = "slots array<short>, values array<float>, statistics array<float>"
    with_features = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "example",
        make_arrow_udf(docs.sparkSession, _build_examples, example_schema)("text"),
    )
    deduplicated = with_features.groupBy("doc_id", "label").agg(
        F.min(F.struct("example.*", "metadata")).alias("example")
    )
    examples = (
        deduplicated.select("doc_id", "label", "example.*").toArrow().sort_by("doc_id")
    )

    n_features = _METADATA_OFFSET + len(metadata) * _METADATA_SLOTS
    if not len(examples):
        untrained = FactorisationMachine(
            np.zeros(n_features), np.zeros((n_features, 1))
        )
        return QualityModel(
            untrained,
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
            tuple(metadata),
        )
    slots, values, statistics, metadata_slots = (
        examples[name].combine_chunks()
        for name in ("slots", "values", "statistics", "metadata")
    )
    words = SparseRows(
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
        slots.value_lengths().to_numpy(),
    )
    statistics = _to_matrix(statistics)
    mean = statistics.mean(axis=0)
    std = statistics.std(axis=0) + 0.01
    features = _assemble_features(
        words, (statistics - mean) / std, _to_matrix(metadata_slots)
    )
    classifier = FactorisationMachine.fit(
        features, examples["label"].to_numpy(), n_features
    )
    return QualityModel(classifier, mean, std, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 computed over each full text, without a shuffle. Null text is scored as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        fitted = broadcast_model.value
        metadata_slots = _to_matrix(metadata)
        scores = np.empty(len(texts))
        for rows, chunk in iter_text_chunks(texts):
            words, statistics = extract_features(chunk)
            features = _assemble_features(
                words,
                (statistics - fitted.centre) / fitted.spread,
                metadata_slots[rows],
            )
            scores[rows] = fitted.machine.probabilities(features)
        return pa.array(scores)

    score = make_arrow_udf(docs.sparkSession, score_batch, "double")(
        "text", _metadata_slots(docs, model.metadata)
    )
    return docs.withColumn("score", score)


def extract_features(texts: list[bytes]) -> tuple[SparseRows, np.ndarray]:
    """Return each text's hashed word features, weighted by square-root term frequency, and structural statistics."""
    words = hash_words(texts)
    text_indices, slots, counts = count_pairs(
        parent_indices(words.per_text), words.slots(WORD_BITS)
    )
    values = _WORD_SCALE * np.sqrt(
        counts / words.per_text[text_indices], dtype=np.float32
    )
    sizes = np.array([len(text) for text in texts])
    n_lines = np.array([text.count(b"\n") + 1 for text in texts])
    ratios = np.column_stack(
        [*_byte_ratios(texts, sizes, n_lines), *_word_ratios(words)]
    )
    log_lengths = np.log1p(
        np.column_stack(
            [words.per_text, sizes / np.maximum(words.per_text, 1), sizes / n_lines]
        )
    )
    statistics = np.column_stack([ratios, np.sqrt(ratios), log_lengths]).astype(
        np.float32
    )
    return (
        SparseRows(slots, values, np.bincount(text_indices, minlength=len(texts))),
        statistics,
    )


def _byte_ratios(
    texts: list[bytes], sizes: np.ndarray, n_lines: np.ndarray
) -> list[np.ndarray]:
    """Compute the uppercase, digit and symbol ratios, the maximum per-line symbol ratio and the duplicate line ratio."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    line_ends = np.flatnonzero(data == 0x0A)
    first_lines = lengths_to_offsets(n_lines)[:-1]

    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(line_ends), prepend=0)

    is_upper = in_range("A", "Z")
    is_digit = in_range("0", "9")
    n_symbols = count_per_line(
        in_range("!", "~")
        & ~(is_upper | is_digit | in_range("a", "z") | in_range(",", "."))
    )
    ratios = [
        np.add.reduceat(counts, first_lines) / (sizes + 1)
        for counts in (count_per_line(is_upper), count_per_line(is_digit), n_symbols)
    ]
    max_symbol_ratio = np.maximum.reduceat(
        n_symbols / (np.diff(line_ends, prepend=-1) + 50), first_lines
    )
    distinct_lines = np.array([len(set(text.split(b"\n"))) for text in texts])
    return [*ratios, max_symbol_ratio, 1 - distinct_lines / n_lines]


def _word_ratios(words: TokenizedTexts) -> list[np.ndarray]:
    """Compute the ratios of words by length, consecutively repeated words, distinct words and distinct bigrams."""
    text_indices = parent_indices(words.per_text)
    n_texts = len(words.per_text)
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    word = words.hashes[bigram_ends]
    previous_word = words.hashes[bigram_ends - 1]
    indices_by_feature = [
        text_indices[words.lengths == 1],
        text_indices[words.lengths <= 3],
        text_indices[words.lengths > 20],
        text_indices[bigram_ends[word == previous_word]],
        count_pairs(text_indices, words.slots(32))[0],
        count_pairs(
            text_indices[bigram_ends],
            hash_buckets(word + np.uint64(3) * previous_word, 32),
        )[0],
    ]
    return [
        np.bincount(indices, minlength=n_texts) / np.maximum(words.per_text, 1)
        for indices in indices_by_feature
    ]


def _assemble_features(
    words: SparseRows, statistics: np.ndarray, metadata: np.ndarray
) -> SparseRows:
    """Build one sparse row per text from its word features, a bias term, scaled statistics and one-hot metadata."""
    n_rows, n_columns = metadata.shape
    dense_slots = np.tile(np.arange(1 << WORD_BITS, _METADATA_OFFSET), (n_rows, 1))
    non_word_slots = np.column_stack(
        [
            dense_slots,
            _METADATA_OFFSET + np.arange(n_columns) * _METADATA_SLOTS + metadata,
        ]
    )
    lengths = words.lengths + non_word_slots.shape[1]
    is_word = np.zeros(lengths.sum(), bool)
    is_word[concat_ranges(lengths_to_offsets(lengths)[:-1], words.lengths)] = True
    features = np.empty(len(is_word), np.int32)
    values = np.empty(len(is_word), np.float32)
    features[is_word], features[~is_word] = words.features, non_word_slots.ravel()
    values[is_word] = words.values
    values[~is_word] = np.column_stack(
        [np.ones(n_rows), statistics.clip(-6, 6) / 2, np.ones(metadata.shape)]
    ).ravel()
    return SparseRows(features, values, lengths)


def _metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column to a feature slot. Numbers are binned on a log scale, and null is its own category."""
    values = (
        (
            F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if isinstance(docs.schema[name].dataType, NumericType)
            else F.col(name)
        )
        for name in columns
    )
    return F.array(
        *(F.pmod(F.hash(value), F.lit(_METADATA_SLOTS)) for value in values)
    ).cast("array<int>")


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    flat = list_array.flatten().to_numpy()
    return flat.reshape(len(list_array), len(flat) // max(len(list_array), 1))


def _build_examples(texts: pa.Array) -> pa.Array:
    examples = []
    for _, chunk in iter_text_chunks(texts):
        words, statistics = extract_features(chunk)
        offsets = lengths_to_offsets(words.lengths)[1:-1]
        examples += zip(
            np.split(words.features.astype(np.int16), offsets),
            np.split(words.values, offsets),
            statistics,
        )
    return pa.array(examples, _EXAMPLE_TYPE)
