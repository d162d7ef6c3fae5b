"""Parse raw catalogue exports into typed listings and track listing changes across exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.decimals import finite_or_null
from weathermart.functions.text import (
    split_csv_fields,
    parse_decimal,
    parse_digits,
    strip,
    unquote,
)
from weathermart.operators.joins import broadcast_if_small
from weathermart.operators.picking import first_per_key, last_per_key
from weathermart.schemas import EXPORT_HEADERS
from weathermart.settings import DEFAULTS, Settings

_PLAIN_COUNT = r"\A[0-9,]*+\+?\z"
_PARSE_OUTCOMES = ("empty", "lost", "distorted", "clean")
_VERSIONED_COLUMNS = ("category", "rating", "installs", "type", "price")


def parse_csv_records(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Extract the catalogue columns from archived CSV records as strings, using each export's own header."""
    headers = F.col("titles")

    def find_column_index(header: str) -> Column:
        """Return the zero-based index of the last column with this header, or -1 if there is none."""
        reverse_position = F.array_position(F.reverse(headers), header)
        return (
            F.when(reverse_position > 0, F.array_size(headers) - reverse_position)
            .otherwise(-1)
            .cast("int")
        )

    layouts = exports.withColumn(
        "titles",
        F.transform(
            split_csv_fields(F.col("header")), lambda text: strip(unquote(text))
        ),
    )
    layouts = layouts.select(
        "export_id",
        *(
            find_column_index(header).alias(name)
            for name, header in EXPORT_HEADERS.items()
        ),
    )
    return (
        records.select(
            "record_id",
            "export_id",
            split_csv_fields(F.col("csv_text")).alias("fields"),
        )
        .join(broadcast_if_small(layouts), "export_id")
        .select(
            "record_id",
            "export_id",
            *(unquote(F.get("fields", name)).alias(name) for name in EXPORT_HEADERS),
        )
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Trim every field, replace nulls with empty strings and drop records without an app name."""
    stripped = {name: strip(F.coalesce(name, F.lit(""))) for name in EXPORT_HEADERS}
    # Drop rows with a generator to prevent predicate pushdown, which would split each record again in the filter.
    non_empty_app = F.explode(F.array_remove(F.array(stripped.pop("app")), ""))
    return records.withColumns(stripped).withColumn("app", non_empty_app)


def cast_listings(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert records with an app name to typed listings. Unparseable numbers become null, or 0.0 for the price."""
    numeric_cols = _parse_numeric_fields(settings)
    numeric_cols["price"] = F.coalesce(numeric_cols["price"], F.lit(0.0))
    return clean_records(records).withColumns(
        {"category": F.upper("category"), **numeric_cols}
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first record for each app within each export."""
    key_cols = ["export_id", "app"] if "export_id" in listings.columns else ["app"]
    return first_per_key(listings, key_cols, ["record_id"]).drop("record_id")


def get_latest_listings(listings: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each app's listing from the latest export in which its install count is not null.

    Upserting these once is equivalent to upserting the exports in order.
    """
    valid_listings = deduplicate_listings(listings).filter(
        F.col("installs").isNotNull()
    )
    timestamped = valid_listings.join(
        broadcast_if_small(exports.select("export_id", "exported_at")), "export_id"
    )
    return last_per_key(timestamped, ["app"], ["exported_at", "export_id"]).drop(
        "exported_at"
    )


def build_listing_history(listings: DataFrame, exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive exports in which an app is unchanged."""
    # Both windows are bounded: this one has one row per export, and the one below at most that many per app.
    export_window = Window.orderBy("exported_at", "export_id")
    timeline = exports.select(
        "export_id",
        F.row_number().over(export_window).alias("export_no"),
        "exported_at",
        F.lead("exported_at").over(export_window).alias("next_export_at"),
    )
    app_window = Window.partitionBy("app").orderBy("export_no")
    tracked_values = F.struct(*_VERSIONED_COLUMNS)
    is_consecutive = F.lag("export_no").over(app_window) == F.col("export_no") - 1
    is_same_version = is_consecutive & F.lag(tracked_values).over(
        app_window
    ).eqNullSafe(tracked_values)
    return (
        deduplicate_listings(
            listings.select("record_id", "export_id", "app", *_VERSIONED_COLUMNS)
        )
        .join(broadcast_if_small(timeline), "export_id")
        .withColumn("opens_version", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens_version").over(app_window).cast("int"))
        .groupBy("app", "version_no", *_VERSIONED_COLUMNS)
        .agg(
            F.min("exported_at").alias("valid_from"),
            F.max_by("next_export_at", "export_no").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def count_parse_outcomes(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the values with each parse outcome (empty, lost, distorted or clean) per export and numeric field."""
    outcome_cols = []
    for name, parsed_value in _parse_numeric_fields(settings).items():
        outcome = F.when(F.col(name) == "", "empty").when(parsed_value.isNull(), "lost")
        if name in ("reviews", "installs"):
            outcome = outcome.when(~F.col(name).rlike(_PLAIN_COUNT), "distorted")
        outcome_cols.append(outcome.otherwise("clean").alias(EXPORT_HEADERS[name]))
    counts = (
        F.count_if(F.col("fate") == outcome).alias(f"{outcome}_values")
        for outcome in _PARSE_OUTCOMES
    )
    return (
        clean_records(records)
        .select("export_id", *outcome_cols)
        .unpivot("export_id", None, "field_name", "fate")
        .groupBy("export_id", "field_name")
        .agg(*counts)
    )


def count_record_shapes(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Count the records per export that are blank or whose field count is below, equal to or above the header's.

    Parsing silently pads short records and truncates long ones, even though a missing field shifts all later values.
    """
    header_counts = exports.select(
        "export_id",
        F.array_size(split_csv_fields(F.col("header"))).alias("header_fields"),
    )
    text = F.col("csv_text")
    actual = F.col("fields")
    expected = F.col("header_fields")
    conditions = {
        "blank_records": actual == 0,
        "short_records": actual.between(1, expected - 1),
        "complete_records": actual == expected,
        "long_records": actual > expected,
    }
    field_count = (
        F.when(strip(text) == "", 0)
        .otherwise(F.array_size(split_csv_fields(text)))
        .alias("fields")
    )
    return (
        header_counts.join(
            records.groupBy("export_id", field_count).count(), "export_id", "left"
        )
        .groupBy("export_id", expected)
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _parse_numeric_fields(settings: Settings) -> dict[str, Column]:
    """Return an expression per numeric field that parses its trimmed text, yielding null for invalid values."""
    rating = parse_decimal(F.col("rating"))
    return {
        "rating": F.when(rating.between(*settings.rating_range), rating),
        "reviews": parse_digits(F.col("reviews")),
        "installs": parse_digits(F.col("installs")),
        "price": finite_or_null(parse_decimal(strip(F.replace("price", F.lit("$"))))),
    }
