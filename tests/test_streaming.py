"""Tests that streaming output is independent of micro-batch boundaries and idempotent under redelivery."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.rows import (
    MORNING,
    body,
    hourly_timestamps,
    day,
    make_df,
    hours,
    make_payloads_df,
    values,
)
from weathermart.schemas import (
    AUDIT_LOG,
    FACTS,
    MART,
    RAW_WEATHER,
    RUN_HISTORY,
    STAGED_WEATHER,
)
from weathermart.sources.landing import land_payloads, stream_payloads
from weathermart.sources.tables import Table
from weathermart.streaming.facts import build_mart_writer
from weathermart.streaming.payloads import build_warehouse_writer
from weathermart.streaming.replay import replay
from weathermart.streaming.runs import (
    OPEN_STAGES,
    STALLED_RUNS,
    build_stalled_runs_writer,
)
from weathermart.streaming.weather import (
    LATE_HOURS,
    RAIN_EPISODES,
    RAINY_WINDOWS,
    build_daily_weather_writer,
    build_rain_episodes_writer,
    build_rainy_windows_writer,
)


@pytest.fixture(autouse=True)
def every_batch_comes_twice(monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_redelivery(writer, process_batch):
        def process_twice(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            process_batch(batch_df, batch_id)

        return original_foreach_batch(writer, process_twice)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_redelivery)


def test_stream_recovers_from_failure_between_writes_without_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "hours")
    first_batch_df = hours(
        spark, [{"precipitation_mm": 1.5}, {"date": day(-7)}, {"date": day(-8)}]
    )
    first_batch_df.write.parquet(source_dir)
    writer = build_daily_weather_writer(
        spark.readStream.schema(first_batch_df.schema).parquet(source_dir), warehouse
    )

    def fail_upsert(*_args):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(Table, "upsert", fail_upsert)
        writer.start().awaitTermination()
    hours(spark, [{"precipitation_mm": 0.75}]).write.mode("append").parquet(source_dir)
    writer.start().awaitTermination()

    assert values(
        warehouse.read(STAGED_WEATHER),
        "date",
        "total_precip_mm",
        "weather_label",
        "hourly_rows",
    ) == [
        (day(-7), None, "Unknown", 1),
        (day(0), 2.25, "Rainy", 2),
    ]
    assert values(warehouse.read(LATE_HOURS), "date") == [day(-8)]


def test_late_arriving_hour_merges_two_long_rain_episodes(spark, warehouse):
    rainy_rows = [
        {"date": day(hour // 24), "hour": hour % 24}
        for hour in (240, *range(0, 240, 3), *range(243, 480, 3), 481)
    ]
    hourly_df = hours(spark, rainy_rows, precipitation_mm=0.1)
    replay(
        hourly_df,
        (F.col("id") == 1).cast("int"),
        lambda stream: build_rain_episodes_writer(stream, warehouse),
    )

    assert values(warehouse.read(RAIN_EPISODES)) == [
        ("Aston", datetime(2024, 3, 1), datetime(2024, 3, 20, 22), 160, 16.0, 0.1),
        ("Aston", datetime(2024, 3, 21, 1), datetime(2024, 3, 21, 2), 1, 0.1, 0.1),
    ]


def test_duplicate_hour_counts_once_with_max_precipitation(spark, warehouse):
    readings = [(0, 23, 1.0), (1, 17, 1.0), (0, 23, 1.1)]
    hourly_df = hours(
        spark,
        [
            {"date": day(offset), "hour": hour, "precipitation_mm": mm}
            for offset, hour, mm in readings
        ],
    )
    replay(
        hourly_df,
        (F.col("id") == 3).cast("int"),
        lambda stream: build_rainy_windows_writer(stream, warehouse),
    )

    assert values(warehouse.read(RAINY_WINDOWS)) == [
        ("Aston", datetime(2024, 3, 1, 18), datetime(2024, 3, 2, 18), 2, 2.1)
    ]


def test_late_end_event_clears_stalled_run_and_late_start_event_does_not_reopen_run(
    spark, warehouse
):
    events = [
        ("silent", "ingest_weather", 0),
        ("cleared", "ingest_weather", 0),
        ("patient", "ingest_weather", 4),
        ("done", "load", 5),
        ("old", "load", 1),
        ("cleared", "load", 1),
        ("old", "ingest_weather", 0),
    ]
    rows = [
        {"run_id": run_id, "stage": stage, "completed_at": MORNING.replace(hour=hour)}
        for run_id, stage, hour in events
    ]
    audit_log_df = make_df(spark, RUN_HISTORY, rows, status="success")
    replay(
        audit_log_df,
        (F.col("id") > 5).cast("int"),
        lambda stream: build_stalled_runs_writer(stream, warehouse),
    )

    assert values(warehouse.read(STALLED_RUNS), "run_id") == ["silent"]
    assert values(warehouse.read(OPEN_STAGES), "run_id") == ["patient", "silent"]


def test_redelivered_batch_leaves_one_audit_row_per_stage(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    export_path = tmp_path / "apps.csv"
    export_path.write_text("App,Category,Installs\nA,GAME,100+\n")
    land_payloads(
        make_payloads_df(spark, [{"body": body(hourly_timestamps(0, 2))}]), landing_dir
    )
    build_warehouse_writer(
        stream_payloads(spark, landing_dir), warehouse, [str(export_path)]
    ).start().awaitTermination()

    assert values(warehouse.read(AUDIT_LOG), "stage", "status", "rows_processed") == [
        ("ingest_apps", "success", 1),
        ("ingest_weather", "success", 4),
        ("load", "failed", 0),
        ("transform_apps", "success", 1),
        ("transform_weather", "success", 2),
    ]
    assert [warehouse.read(spec).count() for spec in (RAW_WEATHER, FACTS, MART)] == [
        4,
        2,
        0,
    ]
