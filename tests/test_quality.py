"""Tests for the data quality checks and the jobs that enforce them."""

from datetime import timedelta

import pytest

from tests.rows import MORNING, day, make_facts_df, hours, values
from weathermart.plans.screening import (
    validate_and_route_loads,
    quarantine_implausible_days,
    repair_facts,
)
from weathermart.plans.stages import publish_mart
from weathermart.schemas import CHECK_LOG, FACT_HISTORY, WEATHER_HISTORY, MART

VALID_ROWS = [{}]


def test_failed_validation_logs_all_checks_and_leaves_mart_unchanged(spark, warehouse):
    mart_table = warehouse.table(MART)
    check_log_table = warehouse.table(CHECK_LOG)
    assert publish_mart(
        make_facts_df(spark, VALID_ROWS * 5), mart_table, check_log_table
    )
    published_rows = values(mart_table.read())

    assert not publish_mart(
        make_facts_df(spark, [{"install_index": -1.0}] * 4), mart_table, check_log_table
    )
    assert values(warehouse.read(MART)) == published_rows
    assert values(check_log_table.read(), "passed") == [False] * 2 + [True] * 8


def test_routes_all_facts_in_a_load_to_same_table(spark, warehouse):
    invalid_load = [
        {"created_at": MORNING + timedelta(1), "install_index": index}
        for index in (1, 1, 1, 1, -1)
    ]
    accepted_table = warehouse.table(FACT_HISTORY)
    quarantine_table = warehouse.table(FACT_HISTORY.variant("quarantine"))
    for _ in range(2):
        validation_df = validate_and_route_loads(
            make_facts_df(spark, VALID_ROWS * 5 + invalid_load),
            accepted_table,
            quarantine_table,
        )

    assert values(validation_df, "load_date", "accepted") == [
        (day(0), True),
        (day(1), False),
    ]
    assert values(accepted_table.read(), "id") == [1, 2, 3, 4, 5]
    assert values(quarantine_table.read(), "id") == [6, 7, 8, 9, 10]


def test_quarantines_all_hours_of_implausible_day(spark, warehouse):
    rows = [
        {"date": day(0), "temperature_c": 60.0, "precipitation_mm": 500.0},
        {"date": day(1), "temperature_c": -60.1},
        {"date": day(1), "temperature_c": 5.0},
        *[{"date": day(2), "precipitation_mm": 250.1}] * 2,
    ]
    quarantine_table = warehouse.table(WEATHER_HISTORY)
    invalid_days_df = quarantine_implausible_days(hours(spark, rows), quarantine_table)

    assert values(invalid_days_df, "date", "cold_rows", "too_wet") == [
        (day(1), 1, False),
        (day(2), 0, True),
    ]
    assert values(quarantine_table.read(), "id") == [2, 3, 4, 5]
