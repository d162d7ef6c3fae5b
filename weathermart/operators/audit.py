"""Run and stage metrics derived from the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.clock import hours_interval, seconds_between
from weathermart.operators.ordering import running_total, values_at_positions
from weathermart.operators.picking import last_per_key

SUCCESS, FAILED = "success", "failed"

# The final stage completes a run. Only the optional stage can fail without aborting the run.
FINAL_STAGE = "load"
OPTIONAL_STAGE = "ingest_apps"

_PERCENTILES = {"median_seconds": 50, "p95_seconds": 95}


def summarize_runs(audit_log: DataFrame) -> DataFrame:
    """Return one row per run with its outcome (success, failed or incomplete) and any fatal stage and message.

    If a run logged a stage more than once, the latest record is used.
    """
    stages = last_per_key(audit_log, ["run_id", "stage"], ["completed_at", "id"])
    fatal_sort_key = F.when(_is_fatal(), F.struct("completed_at", "id"))
    outcome = (
        F.when(F.col("fatal").isNotNull(), FAILED)
        .when(F.col("is_loaded"), SUCCESS)
        .otherwise("incomplete")
    )
    return (
        stages.groupBy("run_id")
        .agg(
            F.count("*").alias("stages"),
            F.zeroifnull(F.sum("rows_processed")).alias("total_rows"),
            F.min("started_at").alias("started_at"),
            F.max("completed_at").alias("completed_at"),
            F.min_by(F.struct("stage", "message"), fatal_sort_key).alias("fatal"),
            F.bool_or(
                (F.col("stage") == FINAL_STAGE) & (F.col("status") == SUCCESS)
            ).alias("is_loaded"),
        )
        .select(
            "run_id",
            outcome.alias("outcome"),
            "stages",
            "total_rows",
            "started_at",
            "completed_at",
            F.col("fatal.stage").alias("failed_stage"),
            "fatal.message",
        )
    )


def compute_stage_timings(audit_log: DataFrame) -> DataFrame:
    """Compute exact duration percentiles and throughput of successful executions per stage and day."""
    group_cols = ["stage", "run_date"]
    seconds = F.col("seconds")
    durations = (
        audit_log.filter(
            (F.col("status") == SUCCESS)
            & (F.col("started_at") <= F.col("completed_at"))
        )
        .drop("id")
        .distinct()
        .groupBy(
            "stage",
            F.col("completed_at").cast("date").alias("run_date"),
            seconds_between(F.col("started_at"), F.col("completed_at"))
            .cast("double")
            .alias("seconds"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.zeroifnull(F.sum(F.col("rows_processed").cast("double"))).alias("rows"),
        )
    )

    def interpolate_percentile(percent: int) -> Column:
        position = (F.col("group_weight") - 1) * percent / 100
        lower, upper = values_at_positions(
            seconds, "copies", [F.floor(position), F.ceil(position)]
        )
        return lower + (upper - lower) * F.max(position % 1)

    return (
        running_total(durations, group_cols, ["seconds"], "copies")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("executions"),
            *(
                interpolate_percentile(percent).alias(name)
                for name, percent in _PERCENTILES.items()
            ),
            F.max(seconds).alias("max_seconds"),
            F.try_divide(F.sum("rows"), F.sum(seconds * F.col("copies"))).alias(
                "rows_per_second"
            ),
        )
    )


def find_failure_streaks(audit_log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find consecutive failures of each stage across runs, with the recovery time if the stage later succeeded."""
    results = (
        audit_log.filter(F.col("status").isin(SUCCESS, FAILED))
        .groupBy("run_id", "stage", "status", "completed_at")
        .agg(F.min("id").alias("id"))
        .select(
            "stage",
            "completed_at",
            "id",
            (F.col("status") == SUCCESS).cast("int").alias("succeeded"),
        )
    )
    is_failure = F.col("succeeded") == 0
    completed_at = F.col("completed_at")
    first_failure = F.min(F.when(is_failure, F.struct(completed_at, "id")))
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    return (
        running_total(results, ["stage"], ["completed_at", "id"], "succeeded")
        .groupBy("stage", "weight_before")
        .agg(
            first_failure["id"].alias("first_id"),
            F.count_if(is_failure).alias("failures"),
            first_failure["completed_at"].alias("first_failed_at"),
            F.max(F.when(is_failure, completed_at)).alias("last_failed_at"),
            F.max(F.when(~is_failure, completed_at)).alias("recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            "first_id",
            "stage",
            "failures",
            "first_failed_at",
            "last_failed_at",
            "recovered_at",
        )
    )


def get_run_progress(audit_log: DataFrame) -> DataFrame:
    """Return each run's latest stage, last event time, stage count and ``has_ended`` flag."""
    return audit_log.groupBy("run_id").agg(
        F.max_by("stage", F.struct("completed_at", "id")).alias("last_stage"),
        F.max("completed_at").alias("last_seen_at"),
        F.size(F.collect_set("stage")).cast("bigint").alias("stages_seen"),
        F.bool_or(is_terminal_event()).alias("has_ended"),
    )


def find_stalled_runs(
    progress: DataFrame, now: Column, timeout_hours: int = 1
) -> DataFrame:
    """Return unfinished runs whose last event was more than ``timeout_hours`` before ``now``."""
    is_timed_out = F.col("last_seen_at") + hours_interval(timeout_hours) < now
    return progress.filter(~F.col("has_ended") & is_timed_out).drop("has_ended")


def is_terminal_event() -> Column:
    """Return whether an audit record ends its run, either as the final stage or as a fatal failure."""
    return (F.col("stage") == FINAL_STAGE) | _is_fatal()


def _is_fatal() -> Column:
    return (F.col("status") == FAILED) & (F.col("stage") != OPTIONAL_STAGE)
