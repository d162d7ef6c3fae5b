"""Tests for Parquet table writes and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.rows import day, make_df_from_tuples, values
from weathermart.schemas import LAYER_TABLES, TableSpec
from weathermart.sources import files
from weathermart.sources.scratch import drop_materialized, materialize, scratch_path
from weathermart.sources.tables import (
    DateRange,
    Table,
    WriteConflict,
    retry_on_conflict,
)

READINGS = TableSpec(
    "readings",
    {"city": "string", "date": "date", "value": "double"},
    ("city", "date"),
    "date",
)


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df_from_tuples(
        spark,
        [(city, day(offset), value) for city, offset, value in rows],
        **READINGS.columns,
    )


def test_new_tables_are_empty_with_expected_schema(spark, warehouse):
    warehouse.create_tables()
    warehouse.register_views()
    for spec in LAYER_TABLES:
        assert Path(warehouse.root, spec.name).is_dir()
        assert spark.table(spec.name).dtypes == list(spec.columns.items())
        assert spark.table(spec.name).isEmpty()


def test_seed_writes_only_to_empty_table(warehouse, readings):
    assert warehouse.table(READINGS).seed(readings()) == 0
    assert warehouse.table(READINGS).seed(readings(("A", 0, 1))) == 1
    assert warehouse.table(READINGS).seed(readings(("B", 0, 2))) == 0
    assert values(warehouse.read(READINGS), "city") == ["A"]


def test_insert_missing_preserves_existing_rows(warehouse, readings):
    table = warehouse.table(READINGS)
    table.append(readings(("A", 0, 1), (None, 0, 1)))
    assert table.insert_missing(readings(("A", 0, 2), (None, 0, 2), ("A", 1, 2))) == 1
    assert values(table.read(), "city", "value") == [(None, 1), ("A", 1), ("A", 2)]


@pytest.mark.parametrize("write", [Table.insert_missing, Table.upsert])
def test_keyed_writes_drop_null_and_duplicate_keys(spark, warehouse, write):
    rows = [
        ("A", day(0), 1),
        ("A", day(0), 3),
        ("A", day(0), 3),
        ("", day(0), 2),
        (None, day(0), 4),
        ("A", None, 5),
    ]
    table = warehouse.table(READINGS)
    assert (
        write(
            table,
            make_df_from_tuples(spark, rows, **READINGS.columns),
            order=[F.desc("value")],
        )
        == 2
    )
    assert values(table.read(), "city", "value") == [("", 2), ("A", 3)]


def test_upsert_rewrites_only_affected_partitions(warehouse, readings):
    table = warehouse.table(READINGS)
    table.append(readings(("A", 0, 1), ("B", 0, 1), ("A", 2, 1)))
    unaffected_files = table.read({day(2)}).inputFiles()

    assert table.upsert(readings(("A", 0, None), ("C", 1, 2))) == 2
    assert values(warehouse.read(READINGS)) == [
        ("A", day(0), None),
        ("A", day(2), 1),
        ("B", day(0), 1),
        ("C", day(1), 2),
    ]
    assert table.read({day(2)}).inputFiles() == unaffected_files
    assert table.expired_folders(keep_versions=2) == []
    assert table.expired_folders(keep_versions=1) == [
        f"{table.path}/v0000000001/new/day={day(0)}"
    ]


def test_replace_preserves_dates_outside_range(warehouse, readings):
    table = warehouse.table(READINGS)
    table.append(readings(("A", 0, 1), ("A", 1, 1), ("A", 9, 1)))
    table.replace(readings(("B", 1, 2)), DateRange(day(1), day(20)))
    assert values(table.read()) == [("A", day(0), 1), ("B", day(1), 2)]
    table.replace(readings())
    assert warehouse.table(READINGS).is_empty


def test_failed_upsert_leaves_table_unchanged(warehouse, readings):
    table = warehouse.table(READINGS)
    table.append(readings(("A", 0, 1), ("B", 0, 1)))
    failing_expr = F.when(F.col("city") == "B", F.raise_error("disk full")).otherwise(
        2.0
    )

    with pytest.raises(Exception, match="disk full"):
        table.upsert(table.read().withColumn("value", failing_expr))
    assert values(warehouse.read(READINGS), "value") == [1, 1]


def test_read_snapshot_is_isolated_from_later_writes(warehouse, readings):
    warehouse.table(READINGS).append(readings(("A", 0, 1)))
    snapshot_df = warehouse.read(READINGS)
    warehouse.table(READINGS).replace(readings(("A", 0, 2)))
    assert values(snapshot_df, "value") == [1]


def test_stale_write_raises_conflict_and_can_be_retried(warehouse, readings):
    stale_table = warehouse.table(READINGS)
    warehouse.table(READINGS).append(readings(("A", 0, 1)))
    incoming_df = readings(("A", 0, 2), ("B", 0, 2))

    with pytest.raises(WriteConflict):
        stale_table.insert_missing(incoming_df)
    attempts = iter([stale_table, warehouse.table(READINGS)])
    assert retry_on_conflict(lambda: next(attempts).insert_missing(incoming_df)) == 1
    assert values(warehouse.read(READINGS), "city", "value") == [("A", 1), ("B", 2)]


def test_exactly_one_concurrent_publish_succeeds_per_target(spark, tmp_path):
    def publish(writer_id: int, target: Path) -> bool:
        with files.staging_folder(spark, str(tmp_path)) as staging_dir:
            Path(staging_dir, "writer").write_text(str(writer_id))
            return files.publish_folder(spark, staging_dir, str(target))

    with ThreadPoolExecutor(8) as pool:
        for target in (tmp_path / f"v{version}" for version in range(10)):
            succeeded = list(pool.map(publish, range(8), [target] * 8))
            assert sum(succeeded) == 1
            assert [path.read_text() for path in target.iterdir()] == [
                str(succeeded.index(True))
            ]


def test_bookmarks_track_incremental_changes(warehouse, readings):
    source = warehouse.table(READINGS)
    target = warehouse.table(READINGS.variant("copy"))
    source.append(readings(("A", 0, 1)))
    first_changes = source.news_for(target)
    target.append(first_changes.rows, first_changes.bookmarks)
    assert source.news_for(target) is None

    source.append(readings(("B", 2, 1), ("B", 11, 1)))
    second_changes = source.news_for(warehouse.table(target.spec))
    assert values(second_changes.rows, "city") == ["B", "B"]
    assert (second_changes.dates, second_changes.only_additions) == (
        {day(2), day(11)},
        True,
    )


def test_date_range_read_prunes_partitions(warehouse, readings):
    table = warehouse.table(READINGS)
    table.append(readings(("A", 0, 1), ("A", 1, 1), ("A", 31, 1)))
    single_day_df = table.read(DateRange(day(1), day(1)))

    assert values(single_day_df, "date") == [day(1)]
    assert all("day=2024-03-02" in path for path in single_day_df.inputFiles())


def test_drop_materialized_deletes_files(spark):
    materialized_df = materialize(spark.range(3, numPartitions=1))
    (path,) = materialized_df.inputFiles()
    drop_materialized(materialized_df)
    assert not files.exists(spark, path)


def test_remove_temporary_rejects_unmanaged_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this application"):
        files.remove_temporary(spark, str(tmp_path))
    assert tmp_path.exists()


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    assert scratch_path(make_fake_session("yarn", checkpoint_conf), "x").startswith(
        "hdfs:///checkpoints/weathermart-x-"
    )
    assert scratch_path(make_fake_session("local[2]", {}), "x").startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session("yarn", {}), "x")
