"""Read and write CSV exports of the app store's catalogue.

An export is a single file, or a directory of files that share the same header and are ordered by file name.
Fields may contain line breaks, and a multiline field may span the blocks that Spark splits a large file into.
"""

from __future__ import annotations

import csv
import logging

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from weathermart.functions.text import split_csv_fields, has_unclosed_quote, unquote
from weathermart.operators.joins import broadcast_if_small
from weathermart.schemas import EXPORT_HEADERS
from weathermart.sources import files
from weathermart.sources.sizing import limit_task_size

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's catalogue columns as raw strings, matching them by header name.

    Sorting by ``record_id`` restores file order. Invalid UTF-8 bytes are replaced, missing columns and fields are
    null, and a missing or empty export yields no rows. Fields are parsed with the same rules as archived records.
    """
    header = _read_header(spark, path)
    null_string = F.lit(None).cast("string")
    if not header:
        log.warning("No catalogue export at %s", path)
        return spark.range(0).select(
            [null_string.alias(name) for name in ("record_id", *EXPORT_HEADERS)]
        )

    fields = {
        heading.strip(): unquote(F.get("fields", index))
        for index, heading in enumerate(header)
    }
    records = _assemble_multiline_records(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    return records.select(
        "record_id", split_csv_fields(F.col("csv_text")).alias("fields")
    ).select(
        "record_id",
        *(
            fields.get(heading, null_string).alias(name)
            for name, heading in EXPORT_HEADERS.items()
        ),
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record. A quote that is never closed ends with its line.

    Each file block is parsed for both possible start states, outside and inside quotes. The actual state is then
    resolved from one summary row per block. A record is identified by its file and the line that precedes it.
    """
    text = F.make_valid_utf8("value")
    line = F.col("line")
    block_window = Window.partitionBy("file", "block").orderBy("position")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        text.alias("text"),
        has_unclosed_quote(text).alias("opens"),
        has_unclosed_quote(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    block_lines = (
        _propagate_quote_state(flagged_lines, block_window)
        .withColumn(
            "line", F.struct("block", F.row_number().over(block_window).alias("number"))
        )
        .withColumns(
            {
                "end_outside": F.when(~F.col("opens"), line),
                "end_inside": F.when(~F.col("stays_open"), line),
            }
        )
        .withColumns(
            {
                f"last_{end}": F.max(end).over(preceding)
                for end in ("end_outside", "end_inside")
            }
        )
        .withColumn("previous", F.lag(line).over(block_window))
    )
    last_end = F.when(F.col("starts_inside"), F.col("last_end_inside")).otherwise(
        F.col("last_end_outside")
    )
    previous_record_end = F.when(
        line <= F.col("final_end"), F.coalesce(last_end, "end_before")
    )
    return (
        block_lines.join(
            _compute_block_start_states(block_lines).repartition("file", "block"),
            ["file", "block"],
        )
        .withColumn(
            "follows",
            previous_record_end.otherwise(F.coalesce("previous", "line_before")),
        )
        .filter(F.col("follows").isNotNull())
        .groupBy("file", "follows")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct(line, "text")))["text"], "\n"
            ).alias("csv_text")
        )
        .select(F.struct("file", "follows").alias("record_id"), "csv_text")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, preceding line and record end, and its file's last record end."""
    window = Window.partitionBy("file").orderBy("block")
    preceding, whole_file = (
        window.rowsBetween(Window.unboundedPreceding, upper)
        for upper in (-1, Window.unboundedFollowing)
    )
    block_summaries = lines.groupBy("file", "block").agg(
        *(F.max_by(name, "line").alias(name) for name in ("opens", "stays_open")),
        *(F.max(name).alias(name) for name in ("line", "end_outside", "end_inside")),
    )
    record_end = F.when(F.col("starts_inside"), F.col("end_inside")).otherwise(
        F.col("end_outside")
    )
    return (
        _propagate_quote_state(block_summaries, window)
        .withColumn("starts_inside", F.lag("opens", 1, False).over(window))
        .select(
            "file",
            "block",
            "starts_inside",
            F.lag("line").over(window).alias("line_before"),
            F.max(record_end).over(preceding).alias("end_before"),
            F.max(record_end).over(whole_file).alias("final_end"),
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-row ``opens`` and ``stays_open`` flags into cumulative quote states over ``window``.

    Each row either resets the state (it ends in the same state however it starts), preserves it or toggles it.
    The cumulative state is therefore determined by the last reset and the parity of the toggles since then.
    """
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    opens, stays_open, odd_flips = map(F.col, ("opens", "stays_open", "odd_flips"))
    initial_states = {"opens": F.lit(False), "stays_open": F.lit(True)}
    return (
        df.withColumn(
            "odd_flips", F.count_if(opens & ~stays_open).over(running) % 2 == 1
        )
        .withColumn(
            "reset",
            F.last(
                F.when(opens == stays_open, opens != odd_flips), ignorenulls=True
            ).over(running),
        )
        .withColumns(
            {
                name: F.coalesce("reset", state) != odd_flips
                for name, state in initial_states.items()
            }
        )
        .drop("odd_flips", "reset")
    )


def write_exports(
    exports: DataFrame, records: DataFrame, output_dir: str, parts: int | None = None
) -> list[str]:
    """Write archived headers and records as CSV exports and return their paths, oldest first.

    Records are range-partitioned into ``parts`` evenly sized partitions; by default Spark picks the count from the
    data volume. Each export gets one file per partition that it spans.
    """
    partition_args = [parts] if parts else []
    file_window = Window.partitionBy("export_id", "part").orderBy("record_id")
    header_line = F.when(F.row_number().over(file_window) == 1, F.col("header"))
    lines = (
        records.repartitionByRange(*partition_args, "export_id", "record_id")
        .withColumn("part", F.format_string("%09d", F.spark_partition_id()))
        .join(broadcast_if_small(exports), "export_id")
        .withColumn("text", F.concat_ws("\n", header_line, "csv_text"))
        .sortWithinPartitions("export_id", "part", "record_id")
        .select("export_id", "part", "text")
    )
    with limit_task_size(records.sparkSession):
        lines.write.partitionBy("export_id", "part").text(output_dir)
    # Safe to collect: one small row per export, comparable to a directory listing.
    sorted_exports = sorted(exports.select("exported_at", "export_id").collect())
    return [f"{output_dir}/export_id={export.export_id}" for export in sorted_exports]


def _read_header(spark: SparkSession, path: str) -> list[str]:
    line = (
        spark.read.text(path, recursiveFileLookup=True).first()
        if files.exists(spark, path)
        else None
    )
    if line is None:
        return []
    return next(csv.reader([line.value.removeprefix(_BYTE_ORDER_MARK)]))
