"""Generate a complete set of small input tables dominated by edge cases.

All data is synthetic, including the malformed JSON and CSV.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import Row, make_arrow_table, body, hourly_timestamps, day
from weathermart import schemas

NAN, INF = math.nan, math.inf

# Two clusters, one spanning the antimeridian and one around the North Pole, with duplicate names and coordinates.
SITES = [
    ("Hot", 10.0, 179.95),
    ("Hot", -40.0, 3.0),
    ("hot", 10.0, -179.9),
    ('Åby, "Old"/New', 10.2, 179.9),
    ("Twin", 10.2, 179.9),
    ("Rim", 10.6, 179.9),
    ("北", 89.9, 0.0),
    ("Pole", 89.9, 180.0),
    ("Floe", 89.8, 90.0),
    ("No history", 0.0, 0.0),
]
CITIES = sorted({name for name, _, _ in SITES} - {"No history"} | {"Unconfigured"})
CATEGORIES = ["GAME", "SOCIAL", "WEATHER", "game", "", "ÉDU"]
STAGES = [
    "ingest_weather",
    "ingest_apps",
    "transform_weather",
    "transform_apps",
    "load",
]


def write(output_dir: Path, seed: int = 0) -> None:
    """Write each input table to Parquet with its rows in random order."""
    rng = random.Random(seed)
    tables = [
        (
            schemas.LOCATIONS,
            (
                dict(zip(schemas.LOCATIONS.columns, (n, *site)))
                for n, site in enumerate(SITES)
            ),
        ),
        (schemas.PAYLOADS, _generate_payloads(rng)),
        (schemas.EXPORTS, _generate_exports()),
        (schemas.EXPORT_RECORDS, _generate_export_records(rng)),
        (
            schemas.WEATHER_HISTORY,
            [*_generate_hourly_readings(rng), *_generate_stuck_readings()],
        ),
        (schemas.APP_HISTORY, _generate_listings(rng)),
        (schemas.FACT_HISTORY, _generate_facts(rng)),
        (schemas.RUN_HISTORY, _generate_audit_rows(rng)),
    ]
    for spec, rows in tables:
        table = make_arrow_table(spec, rows)
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            output_dir / f"{spec.name}.parquet",
        )


def _timestamp_at(day_offset: int, hours: float = 0) -> datetime:
    return datetime.combine(day(day_offset), time()) + timedelta(hours=hours)


def _generate_payloads(rng: random.Random) -> Iterator[Row]:
    valid_times = hourly_timestamps(9)
    malformed = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        "{}",
        "{} {}",
        body(valid_times)[:-1],
        body(valid_times) + "x",
        f"[{body(valid_times)}]",
        '{"hourly": 5}',
        '{"hourly": {"time": "soon"}}',
        body([]),
        body([valid_times[0], None]),
        body(["2024-02-30T00:00"]),
        body(["2024-03-10T24:00"]),
        body(["2024-03-10 05:00"]),
        body(["2024-03-10T05:00\n"]),
        body(["2024-03-10T02:30:15"], cloudcover=...),
        body(valid_times, cloudcover=...),
        body(valid_times, precipitation=[1]),
        body(valid_times, precipitation={"a": [1, 2]}),
        body(valid_times * 2, windspeed_10m=[1, 2, 3, 4, 5]),
    ]
    for payload_id in range(len(malformed) + 40):
        site_id = rng.choice([0, 0, 1, *range(len(SITES))])
        fetch_day = rng.choice([9, 10, 12])
        times = hourly_timestamps(fetch_day - 2, 3, rng.randint(2, 9))
        elements = [
            0,
            0.25,
            3.7,
            -1.5,
            61,
            99,
            None,
            " 2.5",
            "n/a",
            "",
            True,
            [1],
            1e12,
        ][: rng.choice([7, 13])]
        temperatures = rng.choices(elements, k=len(times))
        codes = rng.choices(elements, k=len(times))
        noisy_body = body(times, temperature_2m=temperatures, weathercode=codes)
        row = {
            "payload_id": payload_id - 3,
            "location_id": site_id if payload_id % 20 else 99,
            **dict(zip(("city", "latitude", "longitude"), SITES[site_id])),
            "fetched_at": _timestamp_at(fetch_day, rng.choice([1, 2.5, 4.000001])),
            "http_status": (
                200
                if payload_id < len(malformed)
                else rng.choice([200] * 9 + [None, 399, 400])
            ),
            "body": (
                malformed[payload_id] if payload_id < len(malformed) else noisy_body
            ),
        }
        yield from [row] * rng.choice([1, 1, 3])


def _generate_exports() -> Iterator[Row]:
    full_header = (
        "App,Category,Rating,Reviews,Installs,Type,Price,Content Rating,Genres"
    )
    yield {"export_id": 9, "exported_at": _timestamp_at(-9), "header": "Title,Category"}
    yield {"export_id": 5, "exported_at": _timestamp_at(2, 23), "header": full_header}
    yield {
        "export_id": 1,
        "exported_at": _timestamp_at(6),
        "header": 'Category,"App",Notes,Installs,Price,Rating,Type',
    }
    yield {"export_id": 2, "exported_at": _timestamp_at(6), "header": full_header}
    yield {"export_id": 3, "exported_at": _timestamp_at(8), "header": full_header}
    yield {"export_id": 4, "exported_at": _timestamp_at(9), "header": full_header}


def _generate_export_records(rng: random.Random) -> Iterator[Row]:
    column_values = {
        "App": [
            *(f"App {i}" for i in range(12)),
            " App 1\N{NO-BREAK SPACE}",
            "app 1",
            "",
            "#1",
            '"Say ""hi"", friend"',
            '"Two\nlines"',
            '7" tablet',
            "back\\",
        ],
        "Category": [*CATEGORIES, " social\t"],
        "Rating": ["4.5"] * 9 + ["1", "5.0", ".9", "19", "NaN", "4d", ""],
        "Reviews": ["12", "2.5M", "-7", "0", "", "9" * 20],
        "Installs": ['"10,000+"'] * 9 + ["500+", "1+2", "0", "Free", ""],
        "Type": ["Free"] * 9 + ["Paid", "free", ""],
        "Price": ["0"] * 9 + ["$4.99", "$ 2", '"$1,099.00"', "Infinity", "-1", ""],
    }
    headers = {
        row["export_id"]: row["header"].replace('"', "").split(",")
        for row in _generate_exports()
    } | {77: ["App"]}
    for record_id in range(220):
        export_id = rng.choice([1, 2, 4, 5] * 4 + [9, 77])
        fields = [
            rng.choice(column_values.get(column, ["Everyone", '"a;b"', ""]))
            for column in headers[export_id]
        ]
        fields = rng.choice([fields] * 12 + [[], fields[:3], fields[1:], fields * 2])
        yield {
            "record_id": record_id * 1000 - 5000,
            "export_id": export_id,
            "csv_text": ",".join(fields),
        }


def _generate_hourly_readings(rng: random.Random) -> Iterator[Row]:
    for city in CITIES:
        for offset in rng.sample(range(-8, 11), 16):
            codes = rng.choices([0, 2, 2, 45, 61, 61, 61, 73, 95, 4, -1, None], k=2)
            precip_values = rng.choice(
                [
                    [0],
                    [None],
                    [0, 0, 0, 0.1, 0.2],
                    [0.005, 0.7, -0.1, NAN],
                    [0] * 9 + [501],
                ]
            )
            hours = rng.sample(range(24), rng.choice([1, 2, 8, 20, 24, 24]))
            for hour in hours * (4 if city == "Hot" else 1) + rng.choice(
                [[], [], [None, None], [24, -1]]
            ):
                yield {
                    "city": city,
                    "latitude": 0.0,
                    "longitude": 0.0,
                    "date": day(offset),
                    "hour": hour,
                    "temperature_c": rng.choice(
                        [rng.randint(-900, 900) / 200] * 30 + [None, NAN, INF, -999, 60]
                    ),
                    "precipitation_mm": rng.choice(precip_values),
                    "windspeed_kmh": rng.choice([2.675, 2.665, None]),
                    "cloudcover_pct": rng.choice([0, 12.5, 100]),
                    "weathercode": rng.choice(codes),
                    "ingested_at": _timestamp_at(
                        offset + rng.choice([0] * 30 + [-1, 1, 7, 8]),
                        rng.choice([2.5, 23.9]),
                    ),
                }


def _generate_stuck_readings() -> Iterator[Row]:
    site = {
        "city": "Stuck",
        "latitude": 0.0,
        "longitude": 0.0,
        "ingested_at": _timestamp_at(0),
    }
    for offset, n_hours, temperature in [
        (0, 24, 5.0),
        (1, 12, 5.0),
        (2, 24, 6.0),
        (3, 11, 6.0),
        (4, 24, 6.0),
    ]:
        yield from (
            {**site, "date": day(offset), "hour": hour, "temperature_c": temperature}
            for hour in range(n_hours)
        )


def _generate_listings(rng: random.Random) -> Iterator[Row]:
    names = [
        None,
        "",
        " ",
        "APP 1",
        " app\t1 ",
        "App\N{IDEOGRAPHIC SPACE}1",
        "Écho",
        "écho",
        *["App 0"] * 20,
    ]
    for _ in range(200):
        yield {
            "app": rng.choice([*names, *(f"App {i}" for i in range(70))]),
            "category": rng.choice([*CATEGORIES, None, " Game ", "GAME\t", "édu"]),
            "rating": rng.choice([4.1, 4.2, 4.125, 1, 5, 0.9, 23, None, NAN]),
            "reviews": rng.choice([5, 70, 0, -1, None]),
            "installs": rng.choice([1, 10, 500, 500, 5000, 2**40, 0, -1, None]),
            "type": rng.choice(["Free", "free", "Free ", "Paid", "Paid", None]),
            "price": rng.choice([0, 1.99, None, NAN]),
            "content_rating": rng.choice(["Everyone", "", None]),
            "genres": rng.choice(
                ["Puzzle", "Puzzle; Maps ;Puzzle", "puzzle", ";", "", None]
            ),
            "ingested_at": _timestamp_at(rng.randint(-3, 0)),
        }


def _generate_facts(rng: random.Random) -> Iterator[Row]:
    new_year_offset = -60
    for city in CITIES[:5]:
        for offset in [*range(new_year_offset - 4, new_year_offset + 4), -8, 0, 30]:
            weather = {
                "weather_label": rng.choice(
                    ["Sunny", "Rainy", "Rainy", "Cloudy", "Partly Cloudy", "Stormy", ""]
                ),
                "avg_temp_c": rng.choice([-3.5, 0.0, 4.25, 11.0, 18.5, None]),
                "total_precip_mm": rng.choice([0.0, 0.0, 1.5, 12.0, NAN]),
            }
            is_clean = offset < new_year_offset
            for category in rng.sample(CATEGORIES, 5) + (
                [] if is_clean else [None, "GAME", rng.choice("XYZ")]
            ):
                indexes = (
                    [rng.randint(1, 400) / 200] * 9
                    + [0, None, NAN]
                    + ([] if is_clean else [-0.5, -INF])
                )
                yield {
                    "city": city,
                    "date": day(offset),
                    "category": category,
                    **weather,
                    **({"weather_label": None} if rng.random() < 0.03 else {}),
                    "category_avg_rating": (
                        None
                        if category == ""
                        else rng.choice([4.125, 4.135, 4.0, None])
                    ),
                    "install_index": (
                        1.1 if category == "WEATHER" else rng.choice(indexes)
                    ),
                    "created_at": _timestamp_at(offset, rng.choice([0, 7])),
                }


def _generate_audit_rows(rng: random.Random) -> Iterator[Row]:
    for run in range(70):
        start = _timestamp_at(8, rng.randint(0, 90) / 2)
        for stage_index, stage in enumerate(STAGES[: rng.choice([1, 3, 5, 5])]):
            completed_at = start + timedelta(minutes=30 * (stage_index // 2))
            duration = timedelta(
                microseconds=rng.choice([0, 1, 1_500_000, 7_200_000_000, -5])
            )
            row = {
                "run_id": f"{run % 60:08x}",
                "stage": stage,
                "status": rng.choice(
                    ["success"] * 4 + ["failed", "failed", "skipped", "SUCCESS"]
                ),
                "rows_processed": rng.choice([0, 120, None]),
                "message": rng.choice(["", "two\nlines", None]),
                "started_at": rng.choice([completed_at - duration] * 9 + [None]),
                "completed_at": completed_at,
            }
            yield from [row] * rng.choice([1, 1, 1, 2])
