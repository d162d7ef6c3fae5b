"""Tests for ingesting JSON payloads into the hourly table, using synthetic valid and malformed responses."""

import json
import random
from datetime import timedelta

from tests.rows import (
    DAY,
    MORNING,
    body,
    hourly_timestamps,
    day,
    hours,
    make_payloads_df,
    make_df_from_tuples,
    values,
)
from weathermart.operators.coverage import plan_backfill_windows, compute_feed_freshness
from weathermart.operators.hours import deduplicate_hours, interpolate_missing_hours
from weathermart.operators.payloads import parse_payloads, explode_payload_hours
from weathermart.plans.stages import ingest_payloads
from weathermart.schemas import LOCATIONS, RAW_WEATHER, REJECTED_PAYLOADS

TWO_HOURS = hourly_timestamps(0)
NEXT_MORNING = MORNING + timedelta(1)


def test_rejects_entire_payload_with_first_matching_reason(spark):
    cases = [
        ({"body": body(TWO_HOURS), "http_status": None}, "no_response", 0),
        ({"body": "<html>", "http_status": 400}, "http_error", 0),
        ({"body": None}, "bad_json", 0),
        ({"body": "{'hourly': {}}"}, "bad_json", 0),
        ({"body": '{"hourly": {"precipitation": [1, oops]}}'}, "bad_json", 0),
        ({"body": "{}, {}"}, "bad_json", 0),
        ({"body": "{}]}"}, "bad_json", 0),
        ({"body": body(TWO_HOURS) + '],"x":[1'}, "bad_json", 0),
        ({"body": body(TWO_HOURS) + '],"complete":true} junk'}, "bad_json", 0),
        *(
            ({"body": text}, "bad_json", 0)
            for text in ("", "null", "5", "[{}]", '"{}"')
        ),
        *(
            ({"body": f'{{"x": {literal}}}'}, "bad_json", 0)
            for literal in ("+INF", "-INF", "+Infinity", "nan", "-NaN")
        ),
        ({"body": '{"x": [NaN, Infinity, -Infinity, "\\" +INF"]}'}, None, 0),
        ({"body": body(["2024-03-01"], precipitation=[])}, "bad_time", 0),
        ({"body": body([1709251200])}, "bad_time", 0),
        ({"body": body(["2024-03-01T00:00Z"])}, "bad_time", 0),
        ({"body": body(["2024-03-01T00:00:60"])}, "bad_time", 0),
        ({"body": body(["2024-3-01T00:00 "])}, "bad_time", 0),
        ({"body": body(["2024-03-01T0:0:0"])}, "bad_time", 0),
        ({"body": body(["2023-02-29T00:00"])}, "bad_time", 0),
        ({"body": body(TWO_HOURS, weathercode=...)}, "short_array", 0),
        ({"body": body(TWO_HOURS[:1], weathercode=[])}, "short_array", 0),
        ({"body": body(TWO_HOURS[:1], weathercode="none")}, None, 1),
        (
            {"body": body(TWO_HOURS * 2, cloudcover=[0] * 9).replace(", ", ",\n")},
            None,
            4,
        ),
        ({"body": "{}"}, None, 0),
    ]
    parsed_df = parse_payloads(make_payloads_df(spark, [row for row, _, _ in cases]))
    numbered_cases = list(enumerate(cases, 1))

    assert values(parsed_df, "payload_id", "reason") == [
        (payload_id, reason) for payload_id, (_, reason, _) in numbered_cases
    ]
    assert values(explode_payload_hours(parsed_df), "payload_id") == [
        payload_id for payload_id, case in numbered_cases for _ in range(case[2])
    ]


def test_bad_json_detection_matches_python_parser_on_fuzzed_bodies(spark):
    rng = random.Random(9)
    valid_body = body(TWO_HOURS, precipitation=[None, "1"], cloudcover={"a": [True]})
    bodies = []
    for text in rng.choices([valid_body, body(TWO_HOURS)], k=3000):
        start = rng.randrange(len(text) + 1)
        random_chars = "".join(rng.choices('{}[]",:\\ \n0-.ex', k=rng.randint(0, 2)))
        bodies.append(text[:start] + random_chars + text[start + rng.randint(0, 2) :])

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    reasons = values(
        parse_payloads(make_payloads_df(spark, [{"body": text} for text in bodies])),
        "payload_id",
        "reason",
    )
    assert [
        text
        for text, (_, reason) in zip(bodies, reasons)
        if is_json_object(text) == (reason == "bad_json")
    ] == []


def test_only_unparseable_elements_become_null(spark):
    elements = [1, "2.5", -3.7, None, "x", True, {"a": 1}, "NaN", "4d", 3e9]
    response_body = body(
        hourly_timestamps(0, 1, len(elements)),
        temperature_2m=elements,
        weathercode=elements,
    )
    rows = (
        explode_payload_hours(
            parse_payloads(make_payloads_df(spark, [{"body": response_body}]))
        )
        .orderBy("pos")
        .collect()
    )

    assert [row.temperature_c for row in rows] == [1, 2.5, -3.7, *[None] * 6, 3e9]
    assert [row.weathercode for row in rows] == [1, 2, -3, *[None] * 7]
    assert [(row.date, row.hour) for row in rows] == [(DAY, hour) for hour in range(10)]


def test_ingestion_keeps_first_record_per_hour_and_is_idempotent(spark, warehouse):
    raw_table = warehouse.table(RAW_WEATHER)
    rejected_table = warehouse.table(REJECTED_PAYLOADS)
    payloads_df = make_payloads_df(
        spark,
        [
            {"body": body(hourly_timestamps(0, 1, 3), 3.0), "fetched_at": NEXT_MORNING},
            {"body": body(TWO_HOURS[:1] * 2, 1.0)},
            {"body": body(TWO_HOURS, 2.0), "location_id": 2},
            {"body": "cut off {"},
        ],
    )

    assert (
        ingest_payloads(payloads_df.union(payloads_df), raw_table, rejected_table) == 4
    )
    assert ingest_payloads(payloads_df, raw_table, rejected_table) == 0
    assert values(raw_table.read(), "hour", "temperature_c") == [
        (0, 1.0),
        (0, 1.0),
        (1, 2.0),
        (2, 3.0),
    ]
    assert values(rejected_table.read(), "body", "reason") == [
        ("cut off {", "bad_json")
    ]


def test_duplicate_conflicts_use_null_safe_comparison_of_measures(spark):
    rows = [
        {"hour": None},
        {"hour": None, "latitude": 9.0},
        {"hour": 1},
        {"hour": 1, "weathercode": 0},
    ]
    assert values(
        deduplicate_hours(hours(spark, rows)), "id", "copies", "conflicting"
    ) == [(1, 2, False), (3, 2, True)]


def test_interpolates_short_gaps_across_midnight_and_skips_long_gaps(spark):
    readings = [(0, 22, 0.0), (0, 23, -999.0), (0, 23, 5.0), (1, 1, 1.0), (1, 8, 9.0)]
    rows = [
        {"date": day(offset), "hour": hour, "temperature_c": value}
        for offset, hour, value in readings
    ]
    assert values(interpolate_missing_hours(hours(spark, rows))) == [
        ("Aston", DAY, 23, 0.3333, 2),
        ("Aston", day(1), 0, 0.6667, 2),
    ]


def test_splits_gaps_into_backfill_windows_of_at_most_eight_days(spark):
    locations_df = make_df_from_tuples(
        spark, [(5, "Aston", 0.0, 0.0), (4, "Aston", 0.0, 0.0)], **LOCATIONS.columns
    )
    rows = [{"date": day(1), "hour": hour} for hour in range(24)]
    rows += [{"date": day(0)}, {"city": "Gone", "date": day(11)}]
    assert values(plan_backfill_windows(locations_df, hours(spark, rows))) == [
        ("Aston", day(0), day(0), 4, 23),
        ("Aston", day(2), day(9), 4, 192),
        ("Aston", day(10), day(11), 4, 48),
    ]


def test_feed_is_stale_when_lag_exceeds_lookback_window(spark):
    locations_df = make_df_from_tuples(
        spark,
        [(n, name, 0.0, 0.0) for n, name in enumerate("ABCD")],
        **LOCATIONS.columns,
    )
    rows = [
        {"city": city, "date": day(-lag_days)}
        for city, lag_days in {"A": 0, "B": 7, "C": 8, "E": 0}.items()
    ]
    assert values(
        compute_feed_freshness(locations_df, hours(spark, rows)),
        "city",
        "days_behind",
        "feed_state",
    ) == [
        ("A", 0, "current"),
        ("B", 7, "behind"),
        ("C", 8, "stale"),
        ("D", None, "never_loaded"),
        ("E", 0, "unconfigured"),
    ]
