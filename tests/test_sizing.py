"""Tests that driver and per-task memory usage stay bounded as tables grow."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from weathermart import queries
from weathermart.models.fitting import predict_logistic
from weathermart.operators.facts import find_days_without_facts
from weathermart.operators.hours import deduplicate_hours
from weathermart.plans.stages import CityDays, ingest_payloads
from weathermart.schemas import (
    EXPORT_RECORDS,
    EXPORTS,
    FACTS,
    MEASURES,
    PAYLOADS,
    RAW_WEATHER,
    REJECTED_PAYLOADS,
)
from weathermart.sources.dataset import load
from weathermart.sources.exports import write_exports
from weathermart.sources.service import recorded_service
from weathermart.sources.sizing import TASK_BYTES, limit_task_size
from weathermart.streaming.replay import replay

DAY = date(2024, 3, 1)
SPLIT = "spark.sql.files.maxPartitionBytes"
SHUFFLED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch, plan_of):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def make_city_facts(spark, num_cities):
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in FACTS.columns.items()
    }
    key_columns = {
        "city": F.col("id").cast("string"),
        "date": F.lit(DAY),
        "category": F.lit("GAME"),
    }
    return (
        spark.range(num_cities)
        .withColumns(null_columns | key_columns)
        .select(*FACTS.columns)
    )


def test_keyed_writes_do_not_broadcast_keys(spark, warehouse, written):
    facts_table = warehouse.table(FACTS)
    facts_table.seed(make_city_facts(spark, 3))
    assert (
        facts_table.insert_missing(make_city_facts(spark, 5)),
        facts_table.upsert(make_city_facts(spark, 2)),
    ) == (2, 2)
    assert facts_table.read().count() == 5
    assert "BroadcastExchange" not in "".join(written)


def test_days_with_existing_facts_are_not_broadcast(spark, plan_of):
    pending_df = find_days_without_facts(
        make_city_facts(spark, 5), make_city_facts(spark, 3)
    )
    assert sorted(row.city for row in pending_df.collect()) == ["3", "4"]
    assert "BroadcastExchange" not in plan_of(pending_df)


def test_recorded_responses_are_not_broadcast(spark, odd_tables, plan_of):
    requests_df = spark.range(3).select(
        F.col("id").alias("location_id"), F.lit(DAY).alias("run_date")
    )
    assert "BroadcastExchange" not in plan_of(
        recorded_service(load(spark, odd_tables, PAYLOADS))(requests_df)
    )


def test_duplicate_free_days_skip_shuffle_when_duplicates_exceed_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("weathermart.operators.joins.BROADCAST_BYTES", 1000)
    monkeypatch.setattr("weathermart.operators.hours._BITMAP_WORDS", 16, raising=False)
    key_columns = {
        "city": (F.col("id") % 800).cast("string"),
        "date": F.lit(DAY),
        "hour": F.lit(0),
    }
    deduplicated_df = deduplicate_hours(
        spark.range(1000).withColumns(key_columns | dict.fromkeys(MEASURES, F.lit(1.0)))
    )
    assert {row.id: row.copies for row in deduplicated_df.collect()} == {
        row_id: 1 + (row_id < 200) for row_id in range(800)
    }
    assert "Union" in plan_of(deduplicated_df)


@pytest.fixture
def task_sizes(monkeypatch):
    """Capture the input split and shuffle partition size settings in effect for each Parquet write."""
    sizes = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        sizes.update(writer._spark.conf.get(conf_key) for conf_key in (SPLIT, SHUFFLED))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return sizes


def test_feature_preparation_limits_task_size(spark, task_sizes):
    predict_logistic(
        spark.range(3).withColumns({"label": F.lit(0), "is_training": F.lit(False)}),
        [F.col("id")],
    )
    assert task_sizes == {str(TASK_BYTES)}


def test_overlapping_task_size_limits_keep_smaller_values_and_restore_session_config(
    spark,
):
    session = spark.newSession()
    session.conf.set(SPLIT, "1MB")
    original_conf = session.conf.getAll
    first_ctx = limit_task_size(session)
    second_ctx = limit_task_size(session)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert (session.conf.get(SPLIT), session.conf.get(SHUFFLED)) == (
            str(1 << 20),
            str(TASK_BYTES),
        )
    assert session.conf.getAll == original_conf


def test_replay_batch_partitioning_limits_task_size(spark, task_sizes):
    replay(spark.range(0), F.col("id") % 3, lambda stream: stream.writeStream)
    assert task_sizes == {str(TASK_BYTES)}


def test_date_partitioned_writes_limit_task_size(spark, warehouse, task_sizes):
    assert warehouse.table(FACTS).replace(make_city_facts(spark, 3)) == 3
    assert task_sizes == {str(TASK_BYTES)}


def test_task_with_few_date_partitions_uses_concurrent_writers(
    spark, warehouse, tmp_path, monkeypatch
):
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    facts_table = warehouse.table(FACTS)
    for num_dates in (3, 9):
        df = make_city_facts(spark, 90).withColumn(
            "date", F.date_add("date", F.col("city").cast("int") % num_dates)
        )
        facts_table.replace(facts_table.by_date(df))
        assert sorted(facts_table.read().select("city", "date").collect()) == sorted(
            df.select("city", "date").collect()
        )
    assert min(writer_limits) > 3
    assert len(list(tmp_path.rglob("*.parquet"))) == 3 + 9


def ingest(payloads_df, warehouse):
    return ingest_payloads(
        payloads_df, warehouse.table(RAW_WEATHER), warehouse.table(REJECTED_PAYLOADS)
    )


def test_incremental_ingestion_does_not_broadcast_city_days(
    spark, odd_tables, warehouse, written
):
    payloads_df = load(spark, odd_tables, PAYLOADS)
    assert ingest(payloads_df, warehouse) > 0
    assert ingest(payloads_df, warehouse) == 0
    assert not re.search(r"BroadcastHashJoin \[city#", "".join(written))


def test_city_days_lookup_is_exact_despite_bitmap_false_positives(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("weathermart.operators.joins._SIEVE_WORDS", 2)
    facts_table = warehouse.table(FACTS)
    facts_table.seed(make_city_facts(spark, 500))
    city_days = CityDays(make_city_facts(spark, 50).select("city", "date"))
    assert 50 < city_days.rows_around(facts_table).count() < 300
    assert sorted(
        int(row.city) for row in city_days.rows_of(facts_table).collect()
    ) == list(range(50))


def test_ingestion_does_not_broadcast_payloads_or_their_selected_hours(
    spark, odd_tables, warehouse, written
):
    assert ingest(load(spark, odd_tables, PAYLOADS), warehouse) > 0
    assert not re.search(r"BroadcastHashJoin \[payload_id#", "".join(written))


def test_export_sorting_limits_task_size(spark, odd_tables, tmp_path, monkeypatch):
    sizes, original_write = [], DataFrameWriter.text

    def record_and_write(writer, path):
        sizes.append(spark.conf.get(SHUFFLED))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", record_and_write)
    write_exports(
        load(spark, odd_tables, EXPORTS),
        load(spark, odd_tables, EXPORT_RECORDS),
        str(tmp_path / "exports"),
    )
    assert sizes == [str(TASK_BYTES)]
