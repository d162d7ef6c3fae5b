"""Tests for the spatial operators, checked against a brute-force comparison of all city pairs."""

import math
import random
import statistics

import pytest

from tests.rows import day, make_df_from_tuples, values
from weathermart.operators import spatial
from weathermart.operators.spatial import compare_with_neighbours, find_weather_systems
from weathermart.schemas import LOCATIONS


def distance_km(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def positions():
    """Return coordinates for a dense cluster, co-located cities, and sparse groups at the antimeridian and a pole."""
    rng = random.Random(6)
    points = [(40 + rng.random() / 3, 8 + rng.random() / 3) for _ in range(600)] + [
        (40.6, 8.2)
    ] * 30
    points += [
        (rng.uniform(-1.5, 1.5), (rng.uniform(358.5, 361.5) % 360) - 180)
        for _ in range(120)
    ]
    points += [(rng.uniform(-90, -89), rng.uniform(-180, 180)) for _ in range(30)]
    return {f"City {index:03d}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def neighbours(positions):
    return {
        city: [
            other
            for other, other_point in positions.items()
            if other != city and distance_km(point, other_point) <= 50
        ]
        for city, point in positions.items()
    }


@pytest.fixture
def locations(spark, positions):
    return make_df_from_tuples(
        spark,
        [(n, city, *point) for n, (city, point) in enumerate(positions.items())],
        **LOCATIONS.columns,
    )


@pytest.fixture(autouse=True)
def small_lanes_and_slabs(monkeypatch):
    """Reduce partition sizes so the dense cluster is split across tasks but the sparse groups are not."""
    monkeypatch.setattr(spatial, "LANE_SIZE", 100)
    monkeypatch.setattr(spatial, "SLAB_SIZE", 120)


def test_neighbour_median_excludes_the_city_itself(spark, locations, neighbours):
    rng = random.Random(7)
    city_days = [
        (city, day(n)) for city in neighbours for n in range(2) if rng.random() < 0.8
    ]
    temps = {key: rng.randint(0, 400) / 16 for key in city_days}
    expected = []
    for (city, date), city_temp in sorted(temps.items()):
        neighbour_temps = [
            temps[neighbour, date]
            for neighbour in neighbours[city]
            if (neighbour, date) in temps
        ]
        if len(neighbour_temps) >= 2:
            median = statistics.median(neighbour_temps)
            expected.append(
                (
                    city,
                    date,
                    city_temp,
                    len(neighbour_temps),
                    median,
                    abs(city_temp - median) > 8,
                )
            )

    temperatures_df = make_df_from_tuples(
        spark,
        [(*key, temps[key]) for key in city_days],
        city="string",
        date="date",
        temp_c="double",
    )
    assert values(compare_with_neighbours(temperatures_df, locations)) == expected


def test_weather_systems_are_connected_components_of_rainy_days(
    spark, locations, neighbours
):
    rng = random.Random(8)
    rainy_days = {
        (n, city)
        for city in [*neighbours, "Unplaced"]
        for n in range(5)
        if rng.random() < 0.25
    }
    expected, unvisited = [], set(rainy_days)
    while unvisited:
        component = [unvisited.pop()]
        for n, city in component:
            adjacent = unvisited & {
                (n - 1, city),
                (n + 1, city),
                *((n, neighbour) for neighbour in neighbours.get(city, [])),
            }
            unvisited -= adjacent
            component += adjacent
        (first_day, first_city), (last_day, _) = min(component), max(component)
        summary = (
            day(first_day),
            first_city,
            len(component),
            len({city for _, city in component}),
            day(last_day),
        )
        expected += [(city, day(n), *summary) for n, city in component]

    rainy_days_df = make_df_from_tuples(
        spark,
        [(city, day(n), 1) for n, city in rainy_days],
        city="string",
        date="date",
        is_rainy="int",
    )
    assert values(find_weather_systems(rainy_days_df, locations)) == sorted(expected)
