"""Exact substring deduplication using a distributed, sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Each window selects an *anchor* (a minimizer) from its
leading positions based only on content, so identical windows select the same anchor. Consecutive windows that share
an anchor form a *segment*, and the bytes from the anchor onward that all of them must contain are its *core*. Only
suffixes that start at an anchor (about 1%) are sorted, and no duplicate window is missed:

1. Count core hashes and drop segments whose core is unique.
2. Split hot cores, which have too many distinct segments for one task, into longer cores.
3. Sort each task's suffixes into runs, range-partition them on shared splitters and shuffle them front-coded.
4. Merge each range's runs in one task with a loser tree. Suffixes with the same core are then adjacent, and their
   common prefixes, extended to the left of the anchor, are the duplicates. This step compares bytes, not hashes.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.arrays import find_runs
from weathermart.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_with_key,
    join_result_column,
)
from weathermart.llm.skew import join_salted
from weathermart.llm.suffix_runs import (
    Entry,
    common_prefix,
    front_code,
    merge_runs,
    read_run,
    sort_run,
)
from weathermart.llm.tasks import (
    Record,
    chunk_by_size,
    make_arrow_udf,
    map_groups,
    map_rows,
    get_num_partitions,
    stage,
)
from weathermart.sources.scratch import drop_materialized

MIN_BYTES = 400
HOT_KEY_THRESHOLD = 20_000

_WINDOW_BATCH_SIZE = 1 << 16
_RUN_BYTES = 32 << 20
_ROW_OVERHEAD = 500
_RANGE_BYTES = 8 << 20
_MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 8
_NARROWING_FACTOR = 16
_TAG = 4

# ``end`` extends past the segment's own bytes when periodic text repeats the segment consecutively.
_POSITION_FIELDS = [
    *DOC_KEY_FIELDS,
    ("start", pa.int32()),
    ("anchor", pa.int32()),
    ("end", pa.int32()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("size", pa.int32()),
        ("core", pa.int64()),
        ("content", pa.int32()),
    ]
)
_EXCERPT_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("crowded", pa.bool_()), ("bytes", pa.binary())]
)
_RUN_SCHEMA = pa.schema(
    [("part", pa.int32()), ("run", pa.binary()), ("settled", pa.binary())]
)
_SPAN_SCHEMA = pa.schema([*DOC_KEY_FIELDS, ("start", pa.int32()), ("end", pa.int32())])
# A suffix's payload is the reversed text before its anchor, followed by its segment packed as a _SPAN_SCHEMA row.
_SPAN_STRUCT = struct.Struct("<qiii")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, whether in other rows (including duplicate rows) or in the same text, and they may
    overlap. Null texts and texts shorter than ``min_bytes`` are unchanged. Every row is returned with these columns:

    - ``removed_spans``: the merged removed spans, as byte offsets ``start`` and ``end`` (exclusive);
    - ``kept_bytes``: the remaining bytes, which may include partial UTF-8 characters;
    - ``kept_text``: the remaining text without partial characters; null if the input text is null.

    ``crowd`` is the maximum number of distinct segments a task compares per core. It does not affect the result.
    """
    spans = find_repeated_spans(docs, min_bytes, crowd)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("removed_spans")
    )
    return_type = "spans array<struct<start: int, end: int>>, bytes binary, text string"
    removal_result = make_arrow_udf(docs.sparkSession, _remove_spans, return_type)(
        "text", "removed_spans"
    )
    result_df = join_result_column(docs, spans_by_doc, "removed_spans").withColumn(
        "removed_spans", removal_result
    )
    return result_df.withColumns(
        {
            "removed_spans": F.col("removed_spans.spans"),
            "kept_bytes": F.coalesce(
                "removed_spans.bytes", F.col("text").cast("binary"), F.lit(b"")
            ),
            "kept_text": F.coalesce(
                "removed_spans.text",
                F.col("removed_spans.bytes").cast("string"),
                "text",
            ),
        }
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return possibly overlapping byte ranges, by document key, that cover exactly the repeated windows."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_with_key(docs, F.col("text").cast("binary").alias("bytes")).filter(
        F.length("bytes") >= min_bytes
    )
    choices = _num_anchor_candidates(min_bytes)
    segments = stage(
        map_rows(
            texts,
            partial(_find_segments, window=min_bytes, choices=choices),
            _SEGMENT_SCHEMA,
        )
    )
    candidates = _filter_shared_cores(segments, crowd).groupBy(*DOC_KEY)
    candidates = candidates.agg(
        F.collect_set(F.struct("start", "anchor", "end", "size", "crowded")).alias(
            "stretches"
        )
    )
    levels = {
        choices: stage(
            map_rows(
                texts.join(candidates, DOC_KEY), _extract_excerpts, _EXCERPT_SCHEMA
            )
        )
    }
    drop_materialized(segments)

    while (
        choices > 1
        and not (hot_excerpts := levels[choices].filter("crowded")).isEmpty()
    ):
        choices = max(1, choices // _NARROWING_FACTOR)
        subsegments = _filter_shared_cores(
            _split_segments(hot_excerpts, min_bytes, choices), crowd
        )
        levels[choices] = stage(subsegments.select(*_EXCERPT_SCHEMA.names))

    excerpts = reduce(
        DataFrame.unionByName,
        (
            level.filter(~F.col("crowded") | F.lit(choices == 1)).withColumn(
                "core_size", F.lit(min_bytes - choices + 1)
            )
            for choices, level in levels.items()
        ),
    )
    sorted_runs = map_rows(
        excerpts,
        partial(_sort_into_runs, splitters=_sample_range_bounds(excerpts)),
        _RUN_SCHEMA,
    )
    spans = stage(
        map_groups(
            sorted_runs,
            ["part"],
            [],
            partial(_merge_range, window=min_bytes),
            _SPAN_SCHEMA,
        )
    )
    drop_materialized(*levels.values())
    return spans


def _num_anchor_candidates(window: int) -> int:
    """Return the number of anchor candidates: a power of two leaving at least a third of the window as the core."""
    return 1 << (2 * window // 3).bit_length() - 1 if window >= 24 else 1


def _find_anchors(
    text: bytes, window: int, choices: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, anchor, end)`` per segment, anchored at the 8-byte sequence with the minimum hash."""
    for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, len(text) - window + 1 - offset) + choices - 1
        shingles = np.ndarray(
            count,
            "<u8",
            text[offset : offset + count + 7].ljust(count + 7),
            strides=(1,),
        )
        minimizers = shingles * np.uint64(0x9E3779B97F4A7C15)
        minimizers &= np.uint64(0xFFFFFFFF00000000)
        minimizers |= np.arange(offset, offset + count, dtype=np.uint64)
        for level in range(choices.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        starts, run_lengths = find_runs(minimizers)
        for start, anchor, num_windows in zip(
            starts.tolist(), minimizers[starts].tolist(), run_lengths.tolist()
        ):
            yield offset + start, anchor & 0xFFFFFFFF, offset + start + num_windows + window - 1


def _find_segments(
    rows: Iterator[Record], window: int, choices: int
) -> Iterator[tuple]:
    for row in rows:
        text = row["bytes"]
        for content, group in groupby(
            _find_anchors(text, window, choices), lambda seg: text[seg[0] : seg[2]]
        ):
            start, anchor, end = next(group)
            end = max((duplicate[2] for duplicate in group), default=end)
            core_hash = (
                xxhash.xxh3_64_intdigest(text[anchor : anchor + window - choices + 1])
                >> 1
            )
            content_hash = xxhash.xxh3_64_intdigest(content) >> 33
            yield row["doc"], row["variant"], start, anchor, end, len(
                content
            ), core_hash, content_hash


def _filter_shared_cores(segments: DataFrame, crowd: int) -> DataFrame:
    """Keep segments whose core is repeated, flagging cores shared by more than ``crowd`` distinct segments."""
    occurrences = F.when(F.col("end") - F.col("start") > F.col("size"), 2).otherwise(1)
    counts = segments.groupBy("core", "content").agg(
        F.sum(occurrences).alias("occurrences")
    )
    cores = counts.groupBy("core").agg(
        F.sum("occurrences").alias("total"), (F.count("*") > crowd).alias("crowded")
    )
    return join_salted(
        segments, stage(cores.filter(F.col("total") > 1)), ["core"], "total"
    )


def _extract_excerpts(rows: Iterator[Record]) -> Iterator[tuple]:
    for row in rows:
        for start, anchor, end, size, is_hot in sorted(
            tuple(segment.values()) for segment in row["stretches"]
        ):
            yield row["doc"], row["variant"], start, anchor, end, is_hot, row["bytes"][
                start : start + size
            ]


def _split_segments(excerpts: DataFrame, window: int, choices: int) -> DataFrame:
    """Split segments into chunks of at most ``choices`` windows, anchor-aligned so duplicates split identically."""
    start = F.col("start")
    anchor = F.col("anchor")
    size = F.length("bytes")
    last_window = start + size - window
    steps = F.sequence(
        F.floor((anchor - last_window) / choices), F.floor((anchor - start) / choices)
    )
    new_anchor = (anchor - F.col("step") * choices).cast("int")
    new_start = F.greatest(start, new_anchor - choices + 1)
    new_end = F.least(last_window, new_anchor) + window
    content = F.substring("bytes", new_start - start + 1, new_end - new_start)
    return excerpts.withColumn("step", F.explode(steps)).select(
        *DOC_KEY,
        new_start.alias("start"),
        new_anchor.alias("anchor"),
        (new_end + (F.col("end") - start - size)).alias("end"),
        (new_end - new_start).alias("size"),
        F.xxhash64(
            F.substring("bytes", new_anchor - start + 1, F.lit(window - choices + 1))
        ).alias("core"),
        F.hash(content).alias("content"),
        content.alias("bytes"),
    )


def _sample_range_bounds(excerpts: DataFrame) -> Broadcast[list[bytes]]:
    """Sample cores and broadcast a capped number of evenly spaced range bounds. They only affect load balancing."""
    num_rows, total_bytes = excerpts.agg(F.count("*"), F.sum(F.length("bytes"))).first()
    num_ranges = min(
        get_num_partitions(excerpts, total_bytes or 0, _RANGE_BYTES), _MAX_RANGES
    )
    core = F.substring(
        "bytes", F.col("anchor") - F.col("start") + 1, F.col("core_size")
    )
    sample = (
        excerpts.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_rows, 1)), seed=0
        )
        .select(core)
        .collect()
    )
    sort_keys = sorted(
        _sort_key(bytes(sampled_core), len(sampled_core)) for (sampled_core,) in sample
    )
    return excerpts.sparkSession.sparkContext.broadcast(
        sort_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    )


def _sort_key(suffix: bytes, core_size: int) -> bytes:
    """Prepend the core size to a suffix so that segments from different split levels sort separately."""
    return core_size.to_bytes(_TAG) + suffix


def _sort_into_runs(
    rows: Iterator[Record], splitters: Broadcast[list[bytes]]
) -> Iterator[tuple]:
    bounds = splitters.value
    for chunk in chunk_by_size(
        rows, lambda row: len(row["bytes"]) + _ROW_OVERHEAD, _RUN_BYTES
    ):
        by_range, duplicate_spans = defaultdict(list), []
        for row in chunk:
            offset = row["anchor"] - row["start"]
            suffix = _sort_key(row["bytes"][offset:], row["core_size"])
            payload = row["bytes"][:offset][::-1] + _SPAN_STRUCT.pack(
                row["doc"], row["variant"], row["start"], row["end"]
            )
            by_range[bisect_right(bounds, suffix[: _TAG + row["core_size"]])].append(
                (suffix, payload)
            )
            if row["end"] - row["start"] > len(row["bytes"]):
                duplicate_spans.append(payload[-_SPAN_STRUCT.size :])
        runs = {
            part: front_code(_deduplicate_run(sort_run(pairs), duplicate_spans))
            for part, pairs in by_range.items()
        }
        # Confirmed duplicate spans pass through the merge unchanged, so distribute them evenly across runs.
        for index, (part, run) in enumerate(runs.items()):
            yield part, run, b"".join(duplicate_spans[index :: len(runs)])


def _deduplicate_run(
    run: Iterable[Entry], duplicate_spans: list[bytes]
) -> Iterator[Entry]:
    """Yield one entry per distinct segment, appending the full spans of all duplicates to ``duplicate_spans``."""
    seen = {}
    for lcp, suffix, payload in run:
        if lcp < len(suffix):
            seen = {}
        left_context = payload[: -_SPAN_STRUCT.size]
        span = payload[-_SPAN_STRUCT.size :]
        if left_context in seen:
            duplicate_spans.append(span + seen[left_context])
            seen[left_context] = b""
        else:
            seen[left_context] = span
            yield lcp, suffix, payload


def _merge_range(rows: Iterator[Record], window: int) -> Iterator[tuple]:
    runs = []
    for row in rows:
        runs.append(read_run(row["run"]))
        yield from _SPAN_STRUCT.iter_unpack(row["settled"])
    core_entries, duplicate_spans = [], []
    for entry in _deduplicate_run(merge_runs(runs), duplicate_spans):
        if entry[0] < _TAG + int.from_bytes(entry[1][:_TAG]):
            yield from _repeats_around_core(core_entries, window)
            core_entries = []
        core_entries.append(entry)
    yield from _repeats_around_core(core_entries, window)
    yield from _SPAN_STRUCT.iter_unpack(b"".join(duplicate_spans))


def _repeats_around_core(entries: list[Entry], window: int) -> Iterator[tuple]:
    """Yield the span around each suffix's anchor that is covered by matches of at least ``window`` bytes.

    Suffix intervals are merged small-to-large in descending order of longest common prefix (LCP), and kept sorted
    by the text before the anchor. A suffix's longest match to the left is then always one of its neighbours.
    """
    if len(entries) < 2:
        return
    max_left = [0] * len(entries)
    max_right = [0] * len(entries)
    open_intervals: list[tuple[int, list[tuple[bytes, int]]]] = []
    for index, (_, _, payload) in enumerate(entries):
        members = [(payload[: -_SPAN_STRUCT.size], index)]
        next_lcp = entries[index + 1][0] - _TAG if index + 1 < len(entries) else 0
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            right_len, other_members = open_intervals.pop()
            other_members, members = sorted((other_members, members), key=len)
            for member in other_members:
                insert_pos = bisect_left(members, member)
                for neighbour in members[max(insert_pos - 1, 0) : insert_pos + 1]:
                    left_len = common_prefix(member[0], neighbour[0])
                    if left_len + right_len >= window:
                        for _, match_index in (member, neighbour):
                            max_left[match_index] = max(max_left[match_index], left_len)
                            max_right[match_index] = max(
                                max_right[match_index], right_len
                            )
                members.insert(insert_pos, member)
        open_intervals.append((next_lcp, members))
    for (_, _, payload), left_len, right_len in zip(entries, max_left, max_right):
        if right_len:
            doc, variant, start, _ = _SPAN_STRUCT.unpack(payload[-_SPAN_STRUCT.size :])
            anchor = start + len(payload) - _SPAN_STRUCT.size
            yield doc, variant, anchor - left_len, anchor + right_len


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each text's spans. ``bytes`` and ``text`` are null when the caller can derive them."""
    results = []
    for text, doc_spans in zip(texts, spans):
        merged, kept_bytes, kept_text = [], None, None
        for start, end in sorted(
            (span["start"], span["end"]) for span in doc_spans.as_py() or []
        ):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        if merged:
            data, bounds = text.as_buffer().to_pybytes(), [
                0,
                *(bound for span in merged for bound in span),
                None,
            ]
            chunks = [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            kept_bytes = b"".join(chunks)
            decoded = "".join(chunk.decode(errors="ignore") for chunk in chunks)
            kept_text = decoded if decoded.encode() != kept_bytes else None
        results.append((merged, kept_bytes, kept_text))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(
        results,
        pa.struct(
            [("spans", pa.list_(span)), ("bytes", pa.binary()), ("text", pa.string())]
        ),
    )
