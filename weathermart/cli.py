"""Fetch weather data, refresh the warehouse and run reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weathermart import queries
from weathermart.operators import quality, reports
from weathermart.plans import upkeep
from weathermart.plans.archive import archive_warehouse
from weathermart.plans.corrections import propagate_corrections
from weathermart.plans.fetch import fetch_missing_weather, fetch_recent_weather
from weathermart.plans.refresh import RunResult, daily_run, refresh_from_landing
from weathermart.plans.summary import FACT_SUMMARY
from weathermart.schemas import (
    AUDIT_LOG,
    FACTS,
    LAYER_TABLES,
    MART,
    RAW_WEATHER,
    STAGED_APPS,
    STAGED_WEATHER,
)
from weathermart.session import build_session
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.landing import read_payloads, stream_payloads
from weathermart.sources.service import PUBLIC_ENDPOINT, http_service
from weathermart.sources.sites import default_sites, read_sites
from weathermart.sources.tables import DateRange, Warehouse
from weathermart.streaming.payloads import build_warehouse_writer

Command = Callable[[SparkSession, argparse.Namespace], bool]

# Maps each report name to its function and source table.
REPORTS = {
    "largest_deviations": (reports.get_largest_deviations, MART),
    "rainy_winners": (reports.get_top_rainy_categories, MART),
    "sunny_winners": (reports.get_top_sunny_categories, MART),
    "insight_summary": (reports.summarize_insights, MART),
    "category_heatmap": (reports.build_category_heatmap, MART),
    "weather_distribution": (reports.weather_distribution, STAGED_WEATHER),
    "daily_run_trend": (reports.compute_daily_run_trend, AUDIT_LOG),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weathermart").setLevel(args.log_level)
    return (
        0 if args.run(SparkSession.getActiveSession() or build_session(), args) else 1
    )


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch recent weather for all sites into the landing folder."""
    sites_df = _load_sites(spark, args)
    service = http_service(args.endpoint)
    result = fetch_recent_weather(
        sites_df, service, args.landing, args.run_date, args.settings
    )
    result.outcomes.groupBy("outcome").count().show()
    return True


def _run_fetch_gaps(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch weather for the warehouse's incomplete dates into the landing folder."""
    hourly_df = Warehouse(spark, args.warehouse).read(RAW_WEATHER)
    service = http_service(args.endpoint)
    result = fetch_missing_weather(
        _load_sites(spark, args), hourly_df, service, args.landing, args.settings
    )
    result.outcomes.groupBy("outcome").count().show()
    return True


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fetch recent weather for all sites and refresh every layer through the mart in one audited run."""
    warehouse = Warehouse(spark, args.warehouse)
    sites_df = _load_sites(spark, args)
    sources = http_service(args.endpoint), args.landing, args.export
    return _finish_run(
        warehouse,
        daily_run(warehouse, sites_df, *sources, args.settings, run_date=args.run_date),
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load unprocessed landing batches and the catalogue, then refresh every layer through the mart."""
    warehouse = Warehouse(spark, args.warehouse)
    return _finish_run(
        warehouse,
        refresh_from_landing(warehouse, args.landing, args.export, args.settings),
    )


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update stored forecasts from a newer batch and propagate the changes to daily weather, facts and the mart."""
    payloads_df = read_payloads(spark, *args.delivery)
    result = propagate_corrections(
        Warehouse(spark, args.warehouse), payloads_df, args.settings
    )
    print(
        f"Restated {result.restated_facts.count()} facts and added {result.added_facts.count()}"
    )
    return result.succeeded


def _finish_run(warehouse: Warehouse, result: RunResult) -> bool:
    if result.succeeded:
        summary_df = reports.summarize_insights(warehouse.read(MART)).orderBy("rank_no")
        summary_df.select("weather_label", "category", "rating_text", "pct_text").show(
            truncate=False
        )
    return result.succeeded


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream the landing folder into the warehouse, either once or on a recurring trigger."""
    payloads_df = stream_payloads(spark, args.landing)
    writer = build_warehouse_writer(
        payloads_df, Warehouse(spark, args.warehouse), args.export, args.settings
    )
    (
        writer.trigger(processingTime=args.every) if args.every else writer
    ).start().awaitTermination()
    return True


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Recompute staged daily weather affected by late-arriving hourly data and update the corresponding facts."""
    warehouse = Warehouse(spark, args.warehouse)
    fact_table = warehouse.table(FACTS)
    daily_table = warehouse.table(STAGED_WEATHER)
    date_range = DateRange(args.since, date.max)
    changed_days_df = upkeep.restate_days(
        warehouse.table(RAW_WEATHER).read(date_range), daily_table, args.settings
    )
    changed_facts_df = upkeep.restate_facts(
        daily_table.read(date_range), fact_table, date_range
    )
    print(
        f"Restated {changed_days_df.count()} days and {changed_facts_df.count()} facts"
    )
    return True


def _run_merge_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge newer exports into the staged catalogue and optionally backfill facts for new categories."""
    warehouse = Warehouse(spark, args.warehouse)
    for path in args.export:
        print(
            f"Merged {upkeep.merge_export_file(path, warehouse.table(STAGED_APPS), args.settings)} apps"
        )
    if args.backfill:
        fact_table = warehouse.table(FACTS)
        print(
            f"Added {upkeep.backfill_categories(warehouse.read(STAGED_APPS), fact_table)} facts"
        )
    return True


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact the small files written by daily incremental loads."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in (RAW_WEATHER, STAGED_WEATHER, FACTS):
        upkeep.compact(warehouse.table(spec), DateRange(args.since, date.max))
    upkeep.compact(warehouse.table(AUDIT_LOG))
    return True


def _run_list_expired(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List data folders that the retained table versions no longer reference."""
    for spec in (*LAYER_TABLES, FACT_SUMMARY):
        for folder in (
            Warehouse(spark, args.warehouse).table(spec).expired_folders(args.keep)
        ):
            print(folder)
    return True


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the warehouse history as input tables for the built-in queries."""
    archive_warehouse(Warehouse(spark, args.warehouse), args.data)
    return True


def _run_check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the five data quality checks on the fact table."""
    results = quality.fact_checks(
        Warehouse(spark, args.warehouse).read(FACTS), args.settings
    ).collect()
    for result in results:
        print(
            "ok    " if result.passed else "FAILED",
            f"{result.check_name}: {result.detail}",
        )
    return all(result.passed for result in results)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a standard report against the warehouse."""
    report_fn, source_spec = REPORTS[args.report]
    report_df = report_fn(Warehouse(spark, args.warehouse).read(source_spec))
    return _write_delivery(
        report_df.orderBy(
            [name for name in ("city", "rank_no") if name in report_df.columns]
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a Spark SQL statement against the warehouse's seven layer tables."""
    Warehouse(spark, args.warehouse).register_views()
    return _write_delivery(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a built-in query against a folder of input tables."""
    return _write_delivery(queries.by_name()[args.query](spark, args.data), args)


def _load_sites(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_sites(spark, args.sites) if args.sites else default_sites(spark)


def _write_delivery(df: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--landing": {"required": True, "help": "folder of landed payloads"},
        "--delivery": {
            "action": "append",
            "required": True,
            "help": "folder of one delivery; can be repeated",
        },
        "--keep": {
            "type": int,
            "default": 2,
            "help": "how many versions of each table must stay readable",
        },
        "--data": {"required": True, "help": "folder of input tables"},
        "--export": {
            "action": "append",
            "default": [],
            "help": "catalogue CSV; repeat it, oldest first",
        },
        "--settings": {
            "type": Settings.from_file,
            "default": DEFAULTS,
            "help": "JSON file of changed settings",
        },
        "--sites": {"help": "CSV or Parquet with location_id, name, lat and lon"},
        "--endpoint": {
            "default": PUBLIC_ENDPOINT,
            "help": "URL of the weather service",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "help": "last date to fetch; today by default",
        },
        "--every": {
            "help": "keep running and look for deliveries this often, such as '10 minutes'"
        },
        "--since": {
            "type": date.fromisoformat,
            "default": date.min,
            "help": "leave earlier dates alone",
        },
        "--backfill": {
            "action": "store_true",
            "help": "also add the facts that stored days now lack",
        },
        "--output": {"help": "new folder to write the whole result to, as Parquet"},
        "--show": {
            "type": int,
            "default": 50,
            "help": "rows to print when there is no --output",
        },
        "report": {"choices": list(REPORTS)},
        "query": {
            "choices": sorted(queries.by_name()),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "statement": {},
    }
    fetch_args = ["--landing", "--sites", "--endpoint", "--run-date", "--settings"]
    commands: list[tuple[str, Command, list[str]]] = [
        ("daily", _run_daily, ["--warehouse", "--export", *fetch_args]),
        ("fetch", _run_fetch, fetch_args),
        (
            "fetch-gaps",
            _run_fetch_gaps,
            ["--warehouse", "--landing", "--sites", "--endpoint", "--settings"],
        ),
        (
            "refresh",
            _run_refresh,
            ["--warehouse", "--landing", "--export", "--settings"],
        ),
        (
            "stream",
            _run_stream,
            ["--warehouse", "--landing", "--export", "--every", "--settings"],
        ),
        ("correct", _run_correct, ["--warehouse", "--delivery", "--settings"]),
        ("restate", _run_restate, ["--warehouse", "--since", "--settings"]),
        (
            "merge-export",
            _run_merge_export,
            ["--warehouse", "--export", "--backfill", "--settings"],
        ),
        ("compact", _run_compact, ["--warehouse", "--since"]),
        ("expired", _run_list_expired, ["--warehouse", "--keep"]),
        ("archive", _run_archive, ["--warehouse", "--data"]),
        ("check", _run_check, ["--warehouse", "--settings"]),
        ("report", _run_report, ["report", "--warehouse", "--output", "--show"]),
        ("sql", _run_sql, ["statement", "--warehouse", "--output", "--show"]),
        ("query", _run_query, ["query", "--data", "--output", "--show"]),
    ]
    parser = argparse.ArgumentParser(prog="weathermart", description=__doc__)
    parser.add_argument("--log-level", default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, arg_names in commands:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
