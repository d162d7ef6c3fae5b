"""Data quality jobs that validate rows and quarantine the failures without modifying their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.facts import validate_facts
from weathermart.operators.joins import broadcast_if_small
from weathermart.operators.quality import implausible_days, load_verdicts
from weathermart.schemas import DAY_KEY
from weathermart.settings import DEFAULTS, Settings
from weathermart.sources.tables import Table


def quarantine_implausible_days(
    hours: DataFrame, quarantine_table: Table, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy all hours of the city-days that fail the range checks to quarantine, and return those days."""
    invalid_days = broadcast_if_small(implausible_days(hours, settings))
    quarantine_table.insert_missing(
        hours.join(invalid_days, list(DAY_KEY), "left_semi")
    )
    return invalid_days


def validate_and_route_loads(
    facts: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each daily load of facts, accept or quarantine it as a whole, and return the validation results."""
    loads = facts.withColumn("load_date", F.col("created_at").cast("date"))
    results = broadcast_if_small(load_verdicts(loads, settings))
    accepted_table.insert_missing(
        loads.join(results.filter(F.col("accepted")), "load_date", "left_semi")
    )
    quarantine_table.insert_missing(
        loads.join(results.filter(~F.col("accepted")), "load_date", "left_semi")
    )
    return results


def repair_facts(facts: DataFrame, valid_table: Table, quarantine_table: Table) -> None:
    """Overwrite ``valid_table`` with the first valid fact per key, and quarantine the rest with their ``verdict``."""
    validated_facts = validate_facts(facts)
    is_valid = F.col("verdict") == "kept"
    quarantine_table.insert_missing(validated_facts.filter(~is_valid))
    valid_table.replace(validated_facts.filter(is_valid))
