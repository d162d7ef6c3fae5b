"""End-to-end tests for the refresh pipeline and its CLI, using synthetic payloads and exports."""

import json
from pathlib import Path

import pytest
from tests.rows import (
    body,
    hourly_timestamps,
    day,
    make_facts_df,
    make_payloads_df,
    make_df_from_tuples,
    values,
)
from weathermart.cli import main
from weathermart.operators.mart import compute_insights
from weathermart.plans import stages
from weathermart.plans.refresh import daily_run, refresh, refresh_from_landing
from weathermart.queries.sql import statement
from weathermart.schemas import (
    AUDIT_LOG,
    FACTS,
    INSIGHT_COLUMNS,
    LOCATIONS,
    MART,
    RAW_WEATHER,
    STAGED_WEATHER,
)
from weathermart.sources.landing import land_payloads
from weathermart.sources.tables import Table


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "apps.csv"
    path.write_text(
        "App,Category,Rating,Installs\nA,game,4.0,100+\nB,GAME,4.5,500+\nC,SOCIAL,,100+\nD,SOCIAL,,100+\n"
    )
    return str(path)


@pytest.fixture
def five_days(spark):
    """Return a payload DataFrame covering three rainy days and two sunny days."""
    return make_payloads_df(
        spark, [{"body": body(hourly_timestamps(0, 5), weathercode=[61] * 6 + [0] * 4)}]
    )


def audit_trail(warehouse):
    rows = warehouse.read(AUDIT_LOG).orderBy("completed_at").collect()
    assert all(
        len(row.run_id) == 8 and row.started_at <= row.completed_at for row in rows
    )
    return [(row.stage, row.status, row.rows_processed, row.message) for row in rows]


def inject_stage_failure(patch, function_name):
    def fail(*_args):
        raise OSError(f"{function_name} broke")

    patch.setattr(stages, function_name, fail)


def test_only_catalogue_failure_is_non_fatal_and_rerun_updates_audit_log(
    warehouse, five_days, export, monkeypatch
):
    with monkeypatch.context() as patch:
        inject_stage_failure(patch, "seed_catalogue")
        inject_stage_failure(patch, "stage_days")
        result = refresh(warehouse, five_days, [export], run_id="20240301")
    assert (result.succeeded, str(result.error)) == (False, "stage_days broke")
    assert audit_trail(warehouse) == [
        ("ingest_weather", "success", 10, ""),
        ("ingest_apps", "failed", 0, "seed_catalogue broke"),
        ("transform_weather", "failed", 0, "stage_days broke"),
    ]

    assert refresh(warehouse, five_days, [export], run_id="20240301").succeeded
    assert audit_trail(warehouse) == [
        ("ingest_weather", "success", 10, ""),
        ("ingest_apps", "success", 4, ""),
        ("transform_weather", "success", 5, ""),
        ("transform_apps", "success", 4, ""),
        ("load", "success", 0, ""),
    ]
    assert values(warehouse.read(MART), "insight_label") == [
        "Rainy days → +50.0% GAME",
        "Rainy days → -50.0% SOCIAL",
    ]


def test_stopped_run_resumes_from_stored_tables_without_new_input(
    spark, warehouse, five_days, export
):
    assert not refresh(
        warehouse, five_days, [export], stop_after="transform_weather"
    ).succeeded
    assert warehouse.table(FACTS).is_empty

    assert refresh(warehouse, make_payloads_df(spark, []), []).succeeded
    assert [row_count for _, _, row_count, _ in audit_trail(warehouse)] == [10, 4] + [
        0,
        0,
        0,
        4,
        0,
    ]
    assert warehouse.read(FACTS).count() == 10


def test_concurrent_write_conflict_retries_stage_without_duplicates(
    warehouse, five_days, export, monkeypatch
):
    def append_after_concurrent_run(table, *args):
        monkeypatch.undo()
        assert refresh(warehouse, five_days, [export]).succeeded
        return table.append(*args)

    monkeypatch.setattr(Table, "append", append_after_concurrent_run)
    assert refresh(warehouse, five_days, [export]).succeeded
    assert [
        warehouse.read(spec).count()
        for spec in (RAW_WEATHER, STAGED_WEATHER, FACTS, AUDIT_LOG)
    ] == [10, 5, 10, 10]


def test_incremental_run_skips_processed_batches_and_unchanged_partitions(
    spark, warehouse, five_days, export, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    first_batch_dir = Path(land_payloads(five_days, landing_dir))
    assert refresh_from_landing(warehouse, landing_dir, [export]).succeeded

    # Temporarily corrupt the files the run must skip, so that reading them fails the test.
    skipped_paths = [
        *first_batch_dir.glob("*.json"),
        *Path(warehouse.root).glob(f"*/*/*/day={day(2)}/*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in skipped_paths}
    for path, content in original_contents.items():
        path.write_bytes(content[::-1])
    land_payloads(
        make_payloads_df(
            spark,
            [
                {
                    "payload_id": 2,
                    "body": body(hourly_timestamps(0) + hourly_timestamps(5)),
                }
            ],
        ),
        landing_dir,
    )
    assert refresh_from_landing(warehouse, landing_dir, [export]).succeeded
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert len(skipped_paths) >= 4
    assert values(warehouse.read(MART), "record_count") == [4, 4]
    assert values(warehouse.read(MART), *INSIGHT_COLUMNS) == values(
        compute_insights(warehouse.read(FACTS))
    )


def test_fetch_error_is_logged_as_ingest_stage_failure(spark, warehouse, tmp_path):
    def fail_fetch(_requests):
        raise OSError("no service")

    locations_df = make_df_from_tuples(
        spark, [(1, "Aston", 1.0, 2.0)], **LOCATIONS.columns
    )
    assert not daily_run(
        warehouse, locations_df, fail_fetch, str(tmp_path / "landing"), []
    ).succeeded
    assert audit_trail(warehouse) == [("ingest_weather", "failed", 0, "no service")]


def test_cli_runs_pipeline_and_maintenance_commands(
    spark, warehouse, five_days, export, tmp_path, capsys
):
    landing_dir, archive_dir, output_dir = (
        str(tmp_path / name) for name in ("landing", "archive", "output")
    )
    (strict_settings := tmp_path / "strict.json").write_text(
        json.dumps({"min_fact_rows": 11, "rating_range": [0, 10]})
    )
    (newer_export := tmp_path / "newer.csv").write_text(
        "App,Category,Installs\nA,TOOLS,5+\n"
    )

    def assert_cli_result(args, expected_output="", exit_code=0):
        assert main([*args, "--warehouse", warehouse.root]) == exit_code
        assert expected_output in capsys.readouterr().out

    land_payloads(five_days, landing_dir)
    assert_cli_result(
        ["refresh", "--landing", landing_dir, "--export", export], "+50.0%"
    )
    land_payloads(
        make_payloads_df(
            spark, [{"payload_id": 2, "body": body(hourly_timestamps(4, 1, 3))}]
        ),
        landing_dir,
    )
    assert_cli_result(
        ["refresh", "--landing", landing_dir, "--settings", str(strict_settings)],
        exit_code=1,
    )
    assert_cli_result(
        ["check", "--settings", str(strict_settings)],
        "FAILED Minimum row count: 10 rows (min: 11)",
        exit_code=1,
    )
    assert_cli_result(
        ["restate", "--since", "2024-03-03"], "Restated 1 days and 2 facts"
    )
    assert_cli_result(
        ["merge-export", "--export", str(newer_export), "--backfill"],
        "Merged 1 apps\nAdded 5 facts",
    )
    assert_cli_result(
        ["fetch-gaps", "--landing", landing_dir, "--endpoint", "nowhere://weather"],
        "|no_response|    5|",
    )
    assert_cli_result(["compact"])
    assert_cli_result(
        ["expired", "--keep", "1"], "raw_weather/v0000000001/new/day=2024-03-01"
    )
    assert_cli_result(
        ["daily", "--landing", landing_dir, "--endpoint", "nowhere://weather"], "TOOLS"
    )
    assert_cli_result(["report", "weather_distribution"], "Aston")
    assert_cli_result(
        ["sql", "SELECT concat('facts: ', count(*)) FROM fct_weather_app_daily"],
        "facts: 15",
    )
    assert_cli_result(["archive", "--data", archive_dir])

    assert (
        main(["query", "run_outcomes", "--data", archive_dir, "--output", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "outcome") == [
        "failed",
        "success",
        "success",
    ]
