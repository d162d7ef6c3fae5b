"""Spatial outlier detection and clustering of weather across nearby cities.

Cities can be heavily skewed towards one small area, so neither job materializes a row per pair of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions import geo
from weathermart.functions.clock import value_on_adjacent_date
from weathermart.functions.reach import count_within_radius, select_within_radius
from weathermart.operators.components import connected_components
from weathermart.operators.joins import broadcast_if_small, skew_join
from weathermart.operators.ordering import running_total
from weathermart.operators.picking import first_per_key
from weathermart.schemas import DAY_KEY
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.scratch import materialize
from weathermart.sources.shipping import distribute_library

# Per-row size limits: cities per lane (a bucket of one cell's cities) and readings per slab (a chunk of nearby readings).
LANE_SIZE = 2048
SLAB_SIZE = 32_768

_LANE_KEY = ["cell", "date", "lane"]
_MEDIAN_POSITIONS = ("lower", "centre", "upper")


def compare_with_neighbours(
    temperatures: DataFrame,
    locations: DataFrame,
    tolerance_c: float = 8.0,
    min_neighbours: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each city-day's ``temp_c`` with the exact median of its neighbours and flag outliers.

    A grid cell's cities are bucketed by position (``lane``), and nearby readings are chunked by temperature (``slab``).
    Each bucket-chunk pair is one row, in which distances are checked only near the boundary of a city's search radius.
    If there are several chunks, a first pass counts neighbours per chunk to locate the one holding each city's median.
    """
    chord = geo.chord_km(settings.neighbour_radius_km)
    cities = _assign_grid_cells(locations, chord)
    readings = materialize(temperatures.join(cities, "city"))
    city_buckets = readings.groupBy(F.col("home").alias("cell"), "date", "lane").agg(
        F.sort_array(F.collect_list(F.struct("city", "temp_c", "point"))).alias(
            "cities"
        )
    )
    bucket_chunks = city_buckets.join(
        _build_temperature_chunks(readings, cities), _LANE_KEY
    )

    distribute_library(locations.sparkSession)
    count_udf = F.arrow_udf(
        lambda buckets, chunks: _count_neighbours(buckets, chunks, chord),
        "array<bigint>",
    )
    counts_by_chunk = F.flatten(
        F.sort_array(F.collect_list(F.struct("slab", "counts")))["counts"]
    ).alias("counts")
    counts = (
        bucket_chunks.where("is_divided")
        .withColumn("counts", count_udf("cities", "readings"))
        .groupBy(*_LANE_KEY)
        .agg(counts_by_chunk)
    )
    schema = f"city string, date date, temp_c double, neighbours bigint, {' double, '.join(_MEDIAN_POSITIONS)} double"
    median_candidates = bucket_chunks.join(counts, _LANE_KEY, "left").mapInArrow(
        partial(_select_median_candidates, chord=chord), schema
    )

    # A city is within its own radius. Excluding it shifts every equal or warmer reading down one position.
    city_temp, (lower, centre, upper) = F.col("temp_c"), map(F.max, _MEDIAN_POSITIONS)
    median_low = F.when(lower < city_temp, lower).otherwise(centre)
    median_high = F.when(centre < city_temp, centre).otherwise(upper)
    return (
        median_candidates.where(F.col("neighbours") >= max(min_neighbours, 1))
        .groupBy(*DAY_KEY, "temp_c", "neighbours")
        .agg(
            F.when(F.col("neighbours") % 2 == 1, median_low)
            .otherwise((median_low + median_high) / 2)
            .alias("neighbour_temp_c")
        )
        .withColumn(
            "suspect",
            F.round(F.abs(city_temp - F.col("neighbour_temp_c")), 6) > tolerance_c,
        )
    )


def find_weather_systems(
    days: DataFrame, locations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group rainy city-days into weather systems: connected components over consecutive dates and nearby cities.

    Each spell (a city's consecutive rainy dates) is first collapsed into one node, so only spatial edges need iterating.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    rainy_days = materialize(
        days.where(F.col("is_rainy") == 1)
        .select(
            *DAY_KEY, value_on_adjacent_date("date", -1).isNull().alias("opens_spell")
        )
        .withColumn(
            "spell", F.when(F.col("opens_spell"), F.monotonically_increasing_id())
        )
        .select(
            *DAY_KEY, F.last("spell", ignorenulls=True).over(city_window).alias("spell")
        )
    )
    edges = _build_spell_edges(
        rainy_days, locations, geo.chord_km(settings.neighbour_radius_km)
    )
    components = connected_components(edges).withColumnRenamed("node", "spell")
    members = rainy_days.join(components, "spell", "left").select(
        *DAY_KEY, F.coalesce("root", "spell").alias("system")
    )
    first_member = F.min(F.struct("date", "city"))
    systems = members.groupBy("system").agg(
        first_member["date"].alias("system_date"),
        first_member["city"].alias("system_city"),
        F.count("*").alias("system_city_days"),
        F.count_distinct("city").alias("system_cities"),
        F.max("date").alias("system_end"),
    )
    return skew_join(members, systems, ["system"]).drop("system")


def _assign_grid_cells(locations: DataFrame, cell_km: float) -> DataFrame:
    """Return each ``city`` with its first site's ``point``, its grid cell (``home``) and its bucket there (``lane``)."""
    point = geo.to_cartesian(F.col("lat"), F.col("lon"))
    city_cells = first_per_key(locations, ["name"], ["location_id"]).select(
        F.col("name").alias("city"),
        point.alias("point"),
        geo.grid_cell(point, cell_km).alias("home"),
        geo.grid_cell(point, cell_km / 16).alias("spot"),
        F.lit(1).alias("one"),
    )
    bucket = F.floor(F.col("weight_before") / LANE_SIZE).alias("lane")
    return materialize(
        running_total(city_cells, ["home"], ["spot", "city"], "one").select(
            "city", "point", "home", bucket
        )
    )


def _find_adjacent_cells(cities: DataFrame, max_offset: int) -> DataFrame:
    """Pair each non-empty ``home`` cell with every non-empty ``cell`` within ``max_offset`` on all axes, including itself."""
    occupied_cells = cities.select("home").distinct()
    cell_pairs = occupied_cells.select(
        "home", F.explode(geo.neighbour_offsets(max_offset)).alias("step")
    )
    cell_pairs = cell_pairs.select(
        "home", geo.offset_cell(F.col("home"), F.col("step")).alias("cell")
    )
    return broadcast_if_small(
        cell_pairs.join(occupied_cells.toDF("cell"), "cell", "left_semi")
    )


def _build_temperature_chunks(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """For each city bucket and date, return the readings in and around its cell as numbered chunks, coldest first."""
    nearby_readings = readings.join(_find_adjacent_cells(cities, 1), "home").select(
        "cell", *DAY_KEY, "temp_c", "point"
    )
    buckets = cities.select(F.col("home").alias("cell"), "lane").distinct()
    return (
        running_total(
            nearby_readings.withColumn("one", F.lit(1)),
            ["cell", "date"],
            ["temp_c", "city"],
            "one",
        )
        .groupBy(
            "cell", "date", F.floor(F.col("weight_before") / SLAB_SIZE).alias("slab")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("temp_c", "point"))).alias("readings"),
            (F.max("group_weight") > SLAB_SIZE).alias("is_divided"),
        )
        .join(buckets, "cell")
    )


def _to_point_array(records: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [axis.to_numpy() for axis in records.field("point").flatten()]
    )


def _count_neighbours(
    buckets: pa.ListArray, chunks: pa.ListArray, chord: float
) -> pa.ListArray:
    counts = [
        count_within_radius(
            _to_point_array(bucket.values), _to_point_array(chunk.values), chord
        )
        for bucket, chunk in zip(buckets, chunks)
    ]
    return pa.array(counts, pa.list_(pa.int64()))


def _select_median_candidates(
    batches: Iterator[pa.RecordBatch], chord: float
) -> Iterator[pa.RecordBatch]:
    """For each city and chunk, yield the three middle readings within the city's radius, null if not in that chunk."""
    for batch in filter(len, batches):
        cities = batch["cities"].flatten()
        readings = batch["readings"].flatten()
        bucket_sizes, chunk_sizes = (
            batch[name].value_lengths().to_numpy() for name in ("cities", "readings")
        )
        buckets = np.split(_to_point_array(cities), bucket_sizes.cumsum()[:-1])
        chunks = np.split(
            np.column_stack([_to_point_array(readings), readings.field("temp_c")]),
            chunk_sizes.cumsum()[:-1],
        )
        neighbour_counts, candidates = [], []
        for bucket, chunk, chunk_index, precomputed_counts in zip(
            buckets, chunks, batch["slab"].tolist(), batch["counts"]
        ):
            points = chunk[:, :-1]
            temperatures = np.append(chunk[:, -1], np.nan)
            counts = (
                precomputed_counts.values.to_numpy()
                if precomputed_counts.is_valid
                else count_within_radius(bucket, points, chord)
            )
            counts = counts.reshape(-1, len(bucket))
            neighbour_counts.append(counts.sum(axis=0) - 1)
            start_ranks = (neighbour_counts[-1] - 1) // 2 - counts[:chunk_index].sum(
                axis=0
            )
            candidates.append(
                temperatures[
                    select_within_radius(
                        bucket,
                        points,
                        chord,
                        start_ranks[:, None] + np.arange(len(_MEDIAN_POSITIONS)),
                    )
                ]
            )
        yield pa.record_batch(
            {
                "city": cities.field("city"),
                "date": batch["date"].take(np.arange(len(batch)).repeat(bucket_sizes)),
                "temp_c": cities.field("temp_c"),
                "neighbours": np.concatenate(neighbour_counts),
                **{
                    name: pa.array(values, from_pandas=True)
                    for name, values in zip(
                        _MEDIAN_POSITIONS, np.concatenate(candidates).T
                    )
                },
            }
        )


def _build_spell_edges(
    rainy_days: DataFrame, locations: DataFrame, chord: float
) -> DataFrame:
    """Build a sparse edge list between spells with the same connectivity as linking all nearby city-days.

    Cells are small enough that all cities in one are neighbours. Those that are rainy on a date form a clique, which
    one spell can represent. A city-day needs only one edge per adjacent clique, and the semi-join short-circuits
    on the first member within the radius. The city bucket is part of the join key, so buckets run in parallel.
    """
    cities = _assign_grid_cells(locations, chord / math.sqrt(3))
    rainy_days = rainy_days.join(cities, "city")
    point = F.col("point")
    cliques = rainy_days.groupBy(F.col("home").alias("cell"), "date").agg(
        F.min("spell").alias("patch_spell"), geo.bounding_box(point).alias("box")
    )
    # Adjacency is symmetric, so each pair of cells only needs checking in one direction.
    cell_pairs = _find_adjacent_cells(cities, 2).where(F.col("home") <= F.col("cell"))
    probe_buckets = broadcast_if_small(
        cities.select("home", "lane")
        .join(cell_pairs, "home")
        .select("cell", "lane")
        .distinct()
    )
    candidates = (
        rainy_days.join(cell_pairs, "home")
        .join(cliques.join(probe_buckets, "cell"), _LANE_KEY)
        .where(geo.is_within(point, geo.nearest_in_box(point, F.col("box")), chord))
    )
    members = (
        rainy_days.select(F.col("home").alias("cell"), "date", point)
        .distinct()
        .join(probe_buckets, "cell")
    )
    members = members.select(
        *(F.col(name).alias(f"member_{name}") for name in members.columns)
    )
    join_conditions = [F.col(name) == F.col(f"member_{name}") for name in _LANE_KEY]
    join_conditions.append(geo.is_within(point, F.col("member_point"), chord))
    return candidates.join(members, join_conditions, "left_semi").select(
        "spell", "patch_spell"
    )
