"""Versioned Parquet tables with atomic writes: append, insert if absent, seed, upsert and replace.

Plain Parquet has no ``MERGE``, and an interrupted ``append`` or ``overwrite`` leaves partial output. Each write
therefore goes to a hidden staging directory, which is committed by renaming it to the table's next version::

    raw_weather/v0000000007/_contents.json
    raw_weather/v0000000007/new/day=2024-03-01/part-....parquet

The latest version's manifest, ``_contents.json``, lists the table's data directories. Committed files are never
modified or deleted, so readers see a consistent snapshot. Only one writer can commit a given version.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from weathermart.functions.clock import timestamp_literal
from weathermart.schemas import LAYER_TABLES, TableSpec
from weathermart.sources import files
from weathermart.sources.sizing import never_broadcast, limit_task_size

log = logging.getLogger(__name__)
Result = TypeVar("Result")
Bookmarks = Mapping[str, int]
Dates = Container[date]
SortOrder = Sequence[Column | str]

_MANIFEST_FILE = "_contents.json"
_LAST_REWRITE = "last_rewrite"


class WriteConflict(Exception):
    """Raised when another job has modified the table since it was opened. Nothing is committed."""


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def of(
        cls, df: DataFrame, start_col: str, end_col: str | None = None
    ) -> DateRange | None:
        """Return the range spanned by one or two date or timestamp columns, or None if there are no rows."""
        first, last = df.agg(
            F.min(start_col).cast("date"), F.max(end_col or start_col).cast("date")
        ).first()
        return cls(first, last) if first else None

    def __contains__(self, day: object) -> bool:
        return self.first <= day <= self.last

    def widened(self, days: int) -> DateRange:
        """Return the range extended by ``days`` at both ends."""
        return DateRange(self.first - timedelta(days), self.last + timedelta(days))


class IncrementalBatch(NamedTuple):
    """Unprocessed rows, their partition dates, and the bookmarks to commit after processing them.

    After an upsert or replace, the batch may include already processed rows, and ``only_additions`` is false.
    """

    rows: DataFrame
    dates: frozenset[date] | None = None
    bookmarks: Bookmarks | None = None
    only_additions: bool = True

    @property
    def span(self) -> DateRange:
        """The range from the earliest to the latest date in the batch."""
        return DateRange(min(self.dates), max(self.dates))


class _ManifestEntry(NamedTuple):
    """A data directory added by one version, with its ISO date if the table is date-partitioned."""

    version: int
    name: str
    day: str | None = None


def collect_distinct_dates(df: DataFrame, date_col: str = "date") -> frozenset[date]:
    """Return a column's distinct non-null dates. Dates have low cardinality, so they are safe to collect."""
    return frozenset(
        day for (day,) in df.select(date_col).dropna().distinct().collect()
    )


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    A write raises ``WriteConflict`` if another writer has committed since, because its rows were computed from a
    stale snapshot. Writes return the number of input rows written. A write can commit ``bookmarks``, such as the
    last input version processed, atomically with its data.

    ``insert_missing`` and ``upsert`` enforce the table key by dropping rows with a null key column and deduplicating
    by key. Other writes do not validate rows, except that a date-partitioned table drops rows with a null date.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.version = 0
        self.bookmarks: dict[str, int] = {}
        self._folders: list[_ManifestEntry] = []
        if versions := files.list_names(spark, path, "v"):
            manifest = self._contents(versions[-1])
            self.version = manifest["version"]
            self.bookmarks = manifest["bookmarks"]
            self._folders = [_ManifestEntry(*entry) for entry in manifest["folders"]]

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self._folders

    def read(self, dates: Dates | None = None, after: int = 0) -> DataFrame:
        """Read the table, optionally limited to ``dates`` and to rows written or rewritten after version ``after``."""
        return self._scan(self._select(dates, after))

    def dates(self, after: int = 0) -> frozenset[date]:
        """Return a date-partitioned table's dates, optionally only those written to after version ``after``."""
        return frozenset(
            date.fromisoformat(entry.day) for entry in self._select(after=after)
        )

    def news_for(self, consumer: Table) -> IncrementalBatch | None:
        """Return the rows written to this date-partitioned table since ``consumer``'s bookmark, or None."""
        processed_version = consumer.bookmarks.get(self.spec.name, 0)
        if not (dates := self.dates(after=processed_version)):
            return None
        append_only = self.bookmarks.get(_LAST_REWRITE, 0) <= processed_version
        return IncrementalBatch(
            self.read(after=processed_version),
            dates,
            {self.spec.name: self.version},
            append_only,
        )

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories that no retained version references. They can be deleted once older readers finish."""
        version_paths = [
            {
                self._folder_path(_ManifestEntry(*entry))
                for entry in self._contents(name)["folders"]
            }
            for name in files.list_names(self.spark, self.path, "v")
        ]
        unreferenced_paths = set().union(*version_paths) - set().union(
            *version_paths[-max(keep_versions, 1) :]
        )
        return sorted(
            path for path in unreferenced_paths if files.exists(self.spark, path)
        )

    def append(self, df: DataFrame, bookmarks: Bookmarks | None = None) -> int:
        """Append rows. If there are none, nothing is committed, including the bookmarks."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            row_count, added = self._write(df, staging_dir, "new")
            if row_count:
                self._publish(staging_dir, added, bookmarks=bookmarks)
        return row_count

    def seed(self, df: DataFrame) -> int:
        """Append rows only if the table is empty."""
        return self.append(self.by_date(df)) if self.is_empty else 0

    def insert_missing(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        bookmarks: Bookmarks | None = None,
        *,
        order: SortOrder = (),
    ) -> int:
        """Insert rows whose key is not in the table, keeping the first row per key by ``order``.

        Pass the ``dates`` covered by ``df`` to check only those partitions for existing keys.
        """
        df = self._one_per_key(df, order)
        if self._select(dates):
            df = self._without_keys(df, self.read(dates))
        return self.append(self.by_date(df), bookmarks)

    def upsert(
        self,
        df: DataFrame,
        bookmarks: Bookmarks | None = None,
        *,
        order: SortOrder = (),
    ) -> int:
        """Insert or replace rows by key, keeping the first input row per key by ``order``.

        Only the date partitions present in ``df`` are rewritten.
        """
        with files.staging_folder(self.spark, self.path) as staging_dir:
            row_count, added = self._write(
                self.by_date(self._one_per_key(df, order)), staging_dir, "new"
            )
            affected_days = {entry.day for entry in added}
            removed = [entry for entry in self._folders if entry.day in affected_days]
            if removed:
                updates_df = self.spark.read.schema(self.spec.schema).parquet(
                    f"{staging_dir}/new"
                )
                added += self._write(
                    self._without_keys(self._scan(removed), updates_df),
                    staging_dir,
                    "kept",
                )[1]
            if row_count:
                self._publish(staging_dir, added, removed, bookmarks)
        return row_count

    def replace(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        bookmarks: Bookmarks | None = None,
    ) -> int:
        """Overwrite the whole table, or only the partitions in ``dates``, with ``df``."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            row_count, added = self._write(df, staging_dir, "new")
            self._publish(staging_dir, added, self._select(dates), bookmarks)
        return row_count

    def by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by date to avoid small files and split skewed dates. A no-op for unpartitioned tables."""
        return (
            self._with_day(df).hint("rebalance", "day") if self.spec.date_column else df
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", F.col(self.spec.date_column).cast("date")).dropna(
            subset=["day"]
        )

    def _contents(self, version_name: str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/{version_name}/{_MANIFEST_FILE}")
        )

    def _select(
        self, dates: Dates | None = None, after: int = 0
    ) -> list[_ManifestEntry]:
        newer_entries = (entry for entry in self._folders if entry.version > after)
        return [
            entry
            for entry in newer_entries
            if dates is None or date.fromisoformat(entry.day) in dates
        ]

    def _scan(self, entries: Sequence[_ManifestEntry]) -> DataFrame:
        if not entries:
            null_cols = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.sql(f"SELECT {null_cols} LIMIT 0")
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(self._folder_path, entries)
        )

    def _one_per_key(self, df: DataFrame, order: SortOrder) -> DataFrame:
        """Drop null keys and deduplicate, keeping the first row per key by ``order`` and breaking ties by row hash.

        Spark reduces each task's input to one row per key before the shuffle, so hot keys are safe.
        """
        key_window = Window.partitionBy(*self.spec.key).orderBy(
            *order, F.xxhash64(*df.columns)
        )
        ranked_df = df.dropna(subset=list(self.spec.key)).withColumn(
            "copy_no", F.row_number().over(key_window)
        )
        return ranked_df.filter(F.col("copy_no") == 1).drop("copy_no")

    def _without_keys(self, df: DataFrame, exclude_df: DataFrame) -> DataFrame:
        return df.join(
            never_broadcast(exclude_df.select(*self.spec.key)),
            list(self.spec.key),
            "left_anti",
        )

    def _write(
        self, df: DataFrame, staging_dir: str, subdir: str
    ) -> tuple[int, list[_ManifestEntry]]:
        """Write rows to the staging directory and return the observed row count and the new manifest entries."""
        metrics = Observation()
        path = f"{staging_dir}/{subdir}"
        version = self.version + 1
        if self.spec.stamp and self.spec.stamp not in df.columns:
            df = df.withColumn(self.spec.stamp, timestamp_literal())
        df = df.selectExpr(
            *(
                f"CAST({column} AS {dtype})"
                for column, dtype in self.spec.columns.items()
            )
        )
        count_expr = F.expr("count(*) AS rows")
        if not self.spec.date_column:
            with limit_task_size(df.sparkSession):
                df.observe(metrics, count_expr).write.parquet(path)
            return metrics.get["rows"], (
                [_ManifestEntry(version, subdir)] if metrics.get["rows"] else []
            )

        with limit_task_size(df.sparkSession):
            self._with_day(df).observe(metrics, count_expr).write.partitionBy(
                "day"
            ).parquet(path)
        days = (
            partition.removeprefix("day=")
            for partition in files.list_names(self.spark, path, "day=")
        )
        return metrics.get["rows"], [
            _ManifestEntry(version, f"{subdir}/day={day}", day) for day in days
        ]

    def _publish(
        self,
        staging_dir: str,
        added: list[_ManifestEntry],
        removed: Sequence[_ManifestEntry] = (),
        bookmarks: Bookmarks | None = None,
    ) -> None:
        version = self.version + 1
        removed_set = set(removed)
        entries = [entry for entry in self._folders if entry not in removed_set] + added
        bookmarks = {**self.bookmarks, **(bookmarks or {})}
        if removed:
            bookmarks[_LAST_REWRITE] = version
        manifest = {"version": version, "folders": entries, "bookmarks": bookmarks}
        files.write_text(
            self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        if not files.publish_folder(
            self.spark, staging_dir, self._version_path(version)
        ):
            raise WriteConflict(f"{self.path} already has a version {version}")
        self.version, self._folders, self.bookmarks = version, entries, bookmarks

    def _folder_path(self, entry: _ManifestEntry) -> str:
        return f"{self._version_path(entry.version)}/{entry.name}"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per table. A table that has never been written reads as empty."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version.

        Jobs must open their target table before their source tables, so that they cannot overwrite a result
        computed from newer input.
        """
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def create_tables(self) -> None:
        """Create any missing directories for the seven layer tables."""
        for spec in LAYER_TABLES:
            files.make_folder(self.spark, f"{self.root}/{spec.name}")

    def register_views(self) -> None:
        """Register the current snapshot of each layer table as a temporary view with the same name."""
        for spec in LAYER_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)


def retry_on_conflict(job: Callable[[], Result], max_attempts: int = 20) -> Result:
    """Run a job, retrying on ``WriteConflict``. The job must reopen its tables on each attempt."""
    for _ in range(max_attempts - 1):
        try:
            return job()
        except WriteConflict as conflict:
            log.info("Starting over: %s", conflict)
    return job()
