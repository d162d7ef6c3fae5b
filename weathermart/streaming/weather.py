"""Streaming jobs over hourly weather rows.

Each job first appends a compact summary of the micro-batch to a state table. It then incrementally recomputes,
from that table, only the results that unprocessed rows could have changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from weathermart.functions.clock import hours_interval
from weathermart.operators import days, precipitation
from weathermart.schemas import DAY_KEY, WEATHER_HISTORY, STAGED_WEATHER, TableSpec
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import cached
from weathermart.sources.sizing import never_broadcast
from weathermart.sources.tables import DateRange, Table, Warehouse
from weathermart.streaming.batches import append_idempotent, for_each_batch

LATE_HOURS = WEATHER_HISTORY.variant("late_hours")
DAY_TOTALS = TableSpec("day_totals", days.TOTAL_COLUMNS, date_column="date")
RAIN_BLOCKS = TableSpec(
    "rain_blocks", precipitation.BLOCK_COLUMNS, date_column="starts_at"
)
WET_HOURS = TableSpec(
    "wet_hours", precipitation.WET_HOUR_COLUMNS, date_column="starts_at"
)
RAIN_EPISODES = TableSpec(
    "rain_episodes",
    {
        "city": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "wet_hours": "bigint",
        "total_mm": "double",
        "peak_mm": "double",
    },
    key=("city", "started_at"),
    date_column="ended_at",
)
RAINY_WINDOWS = TableSpec(
    "rainy_windows",
    {
        "city": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "hours_seen": "bigint",
        "total_mm": "double",
    },
    key=("city", "window_start"),
    date_column="window_start",
)


def build_daily_weather_writer(
    hourly_weather: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a stream writer that upserts staged daily weather. Rows arriving past the lookback go to ``late_hours``."""
    is_late = (
        F.datediff(F.col("ingested_at").cast("date"), "date") > settings.lookback_days
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        staged = warehouse.table(STAGED_WEATHER)
        totals = warehouse.table(DAY_TOTALS)
        append_idempotent(warehouse.table(LATE_HOURS), batch.filter(is_late), batch_id)
        append_idempotent(
            totals, days.aggregate_by_weather_code(batch.filter(~is_late)), batch_id
        )
        if changes := totals.news_for(staged):
            affected = totals.read(changes.dates).join(
                never_broadcast(changes.rows), list(DAY_KEY), "left_semi"
            )
            staged.upsert(
                days.days_from_totals(days.merge_totals(affected), settings),
                changes.bookmarks,
            )

    return for_each_batch(hourly_weather, warehouse, "days", process_batch)


def build_rainy_windows_writer(
    hourly_weather: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a stream writer that upserts rainy 24-hour windows. Totals only increase, so no deletes are needed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        windows = warehouse.table(RAINY_WINDOWS)
        blocks = warehouse.table(RAIN_BLOCKS)
        append_idempotent(
            blocks, precipitation.build_rain_blocks(batch, settings), batch_id
        )
        if changes := blocks.news_for(windows):
            # These ranges cover every window with a new block. Windows extending past them are partial and are dropped.
            time_ranges = _get_city_time_ranges(
                changes.rows, margin_hours=precipitation.WINDOW_HOURS
            )
            blocks_in_range = _filter_by_time_ranges(
                blocks.read(changes.span.widened(1)),
                time_ranges,
                "starts_at",
                "starts_at",
            )
            rainy_windows = precipitation.find_rainy_windows(blocks_in_range, settings)
            windows.upsert(
                _filter_by_time_ranges(
                    rainy_windows, time_ranges, "window_start", "window_end"
                ),
                changes.bookmarks,
            )

    return for_each_batch(hourly_weather, warehouse, "rainy_windows", process_batch)


def build_rain_episodes_writer(
    hourly_weather: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Build a stream writer that maintains precipitation episodes. Late data can extend an episode or merge two."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        episodes = warehouse.table(RAIN_EPISODES)
        wet_hours = warehouse.table(WET_HOURS)
        append_idempotent(
            wet_hours, precipitation.get_wet_hours(batch, settings), batch_id
        )
        _recompute_episodes(wet_hours, episodes)

    return for_each_batch(hourly_weather, warehouse, "rain_episodes", process_batch)


def _recompute_episodes(wet_hours: Table, episodes: Table) -> None:
    """Recompute each city's episodes over the time range covering its new wet hours and the episodes they affect."""
    if not (changes := wet_hours.news_for(episodes)):
        return
    # Episodes are dated by ended_at. Any that ended earlier than the day before the first new hour are unaffected.
    candidate_dates = DateRange(changes.span.widened(1).first, date.max)
    existing = episodes.read(candidate_dates).withColumn(
        "last_hour", F.col("ended_at") - hours_interval(1)
    )
    gap = hours_interval(precipitation.EPISODE_GAP_HOURS)
    affected = existing.join(_get_city_time_ranges(changes.rows), "city").filter(
        (F.col("started_at") - gap <= F.col("last"))
        & (F.col("last_hour") + gap >= F.col("first"))
    )
    boundaries = affected.select(
        "city", F.explode(F.array("started_at", "last_hour")).alias("starts_at")
    )
    with cached(
        _get_city_time_ranges(
            boundaries.unionByName(changes.rows.select("city", "starts_at"))
        )
    ) as time_ranges:
        hours_in_range = _filter_by_time_ranges(
            wet_hours.read(DateRange.of(time_ranges, "first", "last")),
            time_ranges,
            "starts_at",
            "starts_at",
        )
        unaffected = _filter_by_time_ranges(
            existing, time_ranges, "started_at", "last_hour", "left_anti"
        ).drop("last_hour")
        episodes.replace(
            precipitation.sessionize_wet_hours(hours_in_range).unionByName(unaffected),
            candidate_dates,
            changes.bookmarks,
        )


def _get_city_time_ranges(df: DataFrame, margin_hours: int = 0) -> DataFrame:
    """Return each city's min and max ``starts_at`` as ``first`` and ``last``, padded by ``margin_hours``."""
    margin = hours_interval(margin_hours)
    first = F.min("starts_at") - margin
    last = F.max("starts_at") + margin
    return df.groupBy("city").agg(first.alias("first"), last.alias("last"))


def _filter_by_time_ranges(
    df: DataFrame,
    time_ranges: DataFrame,
    start_col: str,
    end_col: str,
    how: str = "left_semi",
) -> DataFrame:
    """Return rows whose interval is contained in their city's time range, or all other rows with ``left_anti``."""
    join_condition = [
        F.col("city") == F.col("span_city"),
        F.col(start_col) >= F.col("first"),
        F.col(end_col) <= F.col("last"),
    ]
    return df.join(
        time_ranges.withColumnRenamed("city", "span_city"), join_condition, how
    )
