"""Coverage, deduplication and gap filling for the stored hourly table.

Many sites can share a city name, so the table may be heavily skewed towards one city, or even one city-hour.
These operators first aggregate to one row per day or hour, which bounds a city's row count by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.clock import HOURS_PER_DAY, hour_bit, value_on_adjacent_date
from weathermart.functions.decimals import rounded_mean, to_total, weighted_total
from weathermart.operators.joins import broadcast_if_small
from weathermart.schemas import DAY_KEY, HOUR_KEY, MEASURES
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.sizing import never_broadcast

# Number of 64-bit words in the city-day bitmap. Small enough to broadcast even when fully populated.
_BITMAP_WORDS = 1 << 19


def plausible_temperature(settings: Settings = DEFAULTS) -> Column:
    """Return ``temperature_c``, or null if it is outside the configured valid range."""
    return F.when(
        F.col("temperature_c").between(*settings.temperature_range_c),
        F.col("temperature_c"),
    )


def compute_hour_coverage(hours: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return each city-day's count of ``rows`` and a ``present`` bitmask with bit ``h`` set if hour ``h`` exists."""
    return hours.groupBy(*DAY_KEY, *extra_group_cols).agg(
        F.count("*").alias("rows"), F.bit_or(hour_bit(F.col("hour"))).alias("present")
    )


def deduplicate_hours(hours: DataFrame) -> DataFrame:
    """Return the first stored row per hour, with its number of ``copies`` and whether they are ``conflicting``.

    Only days with more rows than distinct hours can contain duplicates. These days are hashed into a bounded-size
    bitmap, and days whose bit is not set bypass the shuffle.
    """
    key_hash = F.when(
        F.col("city").isNotNull() & F.col("date").isNotNull(), F.xxhash64(*DAY_KEY)
    )
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    days_with_duplicates = compute_hour_coverage(hours).filter(
        F.col("rows") > F.bit_count("present")
    )
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("marks")
    bitmap = broadcast_if_small(
        days_with_duplicates.groupBy(word_index.alias("word")).agg(bitmask)
    )
    hours_with_mask = hours.withColumn("word", word_index).join(bitmap, "word", "left")
    is_candidate = F.bit_get("marks", bit_index).eqNullSafe(1)
    candidates, unique_hours = (
        hours_with_mask.filter(condition).select(hours.columns)
        for condition in (is_candidate, ~is_candidate)
    )
    return _merge_duplicates(candidates).unionByName(
        unique_hours.withColumns({"copies": F.lit(1), "conflicting": F.lit(False)})
    )


def find_hour_changes(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the fetched rows to upsert into ``stored``. Both inputs must have one row per hour.

    ``action`` is ``insert`` for a new hour, and ``update`` when a later fetch has different measures.
    """
    existing = stored.select(
        *HOUR_KEY,
        F.col("ingested_at").alias("known_since"),
        F.struct(*MEASURES).alias("known"),
    )
    is_correction = (F.col("fetched_at") > F.col("known_since")) & ~F.struct(
        *MEASURES
    ).eqNullSafe(F.col("known"))
    action = F.when(F.col("known_since").isNull(), "insert").when(
        is_correction, "update"
    )
    return (
        fetched.join(never_broadcast(existing), list(HOUR_KEY), "left")
        .select(*fetched.columns, action.alias("action"))
        .filter(F.col("action").isNotNull())
        .withColumnRenamed("fetched_at", "ingested_at")
    )


def interpolate_missing_hours(
    hours: DataFrame, max_gap_hours: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Linearly interpolate temperatures across gaps of up to ``max_gap_hours``, which must be less than a day.

    The first stored row per hour is used, and null or out-of-range temperatures count as missing. Each day's readings
    are packed into an array and concatenated with the next day's, to avoid shuffling or sorting individual hours.
    """
    hourly_readings = F.array(
        [
            F.expr(f"min_by(reading, if(hour = {hour}, id, NULL))")
            for hour in range(HOURS_PER_DAY)
        ]
    )
    two_day_readings, start, span, step = map(
        F.col, ("two_days", "start", "span", "step")
    )
    gap_starts = F.filter(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: two_day_readings[hour].isNotNull()
        & F.get(two_day_readings, hour + 1).isNull(),
    )
    next_reading_offset = F.array_position(
        F.transform(
            F.slice(two_day_readings, start + 2, max_gap_hours + 1), F.isnotnull
        ),
        True,
    )
    weighted_sum = weighted_total(("before", "span - step"), ("after", "step"))
    return (
        hours.withColumn("reading", plausible_temperature(settings))
        .groupBy(*DAY_KEY)
        .agg(hourly_readings.alias("readings"))
        .select(
            *DAY_KEY,
            F.concat(
                "readings", F.coalesce(value_on_adjacent_date("readings", 1), F.array())
            ).alias("two_days"),
        )
        .withColumn("start", F.explode(gap_starts))
        .withColumn("span", next_reading_offset.cast("int"))
        .withColumns(
            {
                "before": to_total("two_days[start]"),
                "after": to_total("two_days[start + span]"),
            }
        )
        .withColumn("step", F.explode(F.when(span > 0, F.sequence(F.lit(1), span - 1))))
        .withColumn("on_the_line", weighted_sum)
        .select(
            "city",
            F.date_add("date", (start + step >= HOURS_PER_DAY).cast("int")).alias(
                "date"
            ),
            ((start + step) % HOURS_PER_DAY).alias("hour"),
            rounded_mean("on_the_line", "span", 4).alias("temperature_c"),
            (span - 1).alias("gap_hours"),
        )
    )


def find_stuck_readings(hours: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find each city's runs of consecutive dates with a constant temperature.

    The range check does not catch these readings. A date must have readings for at least ``min_hours`` hours to count.
    """
    temperature = F.col("temperature_c")
    constant_days = (
        hours.filter(temperature.isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.min(temperature).alias("stuck_at_c"),
            F.max(temperature).alias("highest"),
            F.bit_count(F.bit_or(hour_bit(F.col("hour")))).alias("hours"),
        )
        .filter(
            (F.col("stuck_at_c") == F.col("highest")) & (F.col("hours") >= min_hours)
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the run.
    run_id = F.date_sub(
        "date",
        F.row_number().over(Window.partitionBy("city", "stuck_at_c").orderBy("date")),
    )
    return (
        constant_days.withColumn("run", run_id)
        .groupBy("city", "stuck_at_c", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("hours").alias("hours"),
        )
        .select("city", "start_date", "end_date", "stuck_at_c", "hours")
    )


def _merge_duplicates(hours: DataFrame) -> DataFrame:
    # Measures are finite, so infinity is a null sentinel that differs from every real value.
    null_safe_measures = [F.coalesce(name, F.lit(float("inf"))) for name in MEASURES]
    value_cols = [name for name in hours.columns if name not in (*HOUR_KEY, "id")]
    return hours.groupBy(*HOUR_KEY).agg(
        F.min("id").alias("id"),
        *(F.min_by(name, "id").alias(name) for name in value_cols),
        F.count("*").alias("copies"),
        F.greatest(
            *(F.min(value) != F.max(value) for value in null_safe_measures)
        ).alias("conflicting"),
    )
