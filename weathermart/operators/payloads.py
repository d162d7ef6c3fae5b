"""Build weather API requests and parse the JSON responses into hourly rows."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.decimals import finite_or_null
from weathermart.functions.text import parse_decimal
from weathermart.schemas import HOURLY_VARIABLES, MEASURES, PAYLOADS
from weathermart.settings import DEFAULTS, Settings

_MIN_HTTP_ERROR_STATUS = 400

# Matches a payload's comma-separated timestamps. A single match is much cheaper than one per timestamp.
_TIME_LIST = r"\A(?:(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?+(?:,|\z))*+\z"

# The JSON reader also accepts +INF, -INF and +Infinity as numbers. This matches a body with none outside strings.
_PLAIN_INFINITIES = r'(?s)\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+"|(?<!\+)Infinity)*+\z'

# A random field name, so that a response body cannot spoof the envelope it is wrapped in for parsing.
_SENTINEL = f"seal_{secrets.token_hex(16)}"


def build_lookback_windows(
    sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``start_date`` and ``end_date`` of the lookback window ending on each site's ``run_date``."""
    return sites.withColumns(
        {
            "start_date": F.date_sub("run_date", settings.lookback_days),
            "end_date": F.col("run_date"),
        }
    )


def build_weather_requests(
    windows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the URL ``query`` string and request timeout for each site's date window."""
    parameters = {
        "latitude": F.col("lat"),
        "longitude": F.col("lon"),
        "hourly": F.lit(",".join(HOURLY_VARIABLES)),
        "start_date": F.col("start_date"),
        "end_date": F.col("end_date"),
        "timezone": F.lit("UTC"),
        "temperature_unit": F.lit("celsius"),
        "windspeed_unit": F.lit("kmh"),
    }
    encoded_params = (
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in parameters.items()
    )
    return windows.withColumns(
        {
            "query": F.concat_ws("&", *encoded_params),
            "timeout_seconds": F.lit(float(settings.request_timeout_seconds)),
        }
    ).withColumnsRenamed({"name": "city", "lat": "latitude", "lon": "longitude"})


def transport_failure_reason(http_status: Column) -> Column:
    """Return the failure reason for a missing response or an HTTP error, or null if the request succeeded."""
    return F.when(http_status.isNull(), "no_response").when(
        http_status >= _MIN_HTTP_ERROR_STATUS, "http_error"
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by id, then parse and validate them.

    Adds the ``times`` array, one array per measure, and a rejection ``reason`` that is null for valid payloads.
    A response without timestamps is valid and yields no hours. The body is retained only for rejected payloads.
    """
    response = F.col("answer")
    hourly = response["hourly"]
    # A missing array defaults to a single null, which is long enough for a one-hour response.
    measures = {
        name: F.coalesce(hourly[variable], F.array(F.lit(None).cast("double")))
        for variable, name in HOURLY_VARIABLES.items()
    }
    # The cast validates calendar dates but accepts many formats, so the regex enforces the format.
    times = hourly["time"].try_cast("array<timestamp_ntz>")
    has_invalid_time = F.exists("times", F.isnull) | ~F.array_join(
        hourly["time"], ","
    ).rlike(_TIME_LIST)
    content_failure = (
        F.when(response.isNull(), "bad_json")
        .when(has_invalid_time, "bad_time")
        .when(
            F.least(*map(F.array_size, measures)) < F.array_size("times"), "short_array"
        )
    )
    return (
        _with_parsed_response(payloads.dropDuplicates(["payload_id"]))
        .withColumns({"times": times, **measures})
        .withColumn(
            "reason",
            F.coalesce(transport_failure_reason(F.col("http_status")), content_failure),
        )
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .select(*PAYLOADS.columns, "times", *measures, "reason")
    )


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the rejected payloads in their original form, each with its rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *PAYLOADS.columns, "reason"
    )


def explode_payload_hours(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid payloads into one typed row per timestamp. ``pos`` is the index in the payload's arrays."""
    entries = F.slice(F.arrays_zip("times", *MEASURES), 1, F.array_size("times"))
    metadata_cols = (
        "location_id",
        "city",
        "latitude",
        "longitude",
        "fetched_at",
        *extra_cols,
    )
    entry = F.col("entry")
    return parsed.select(
        "payload_id",
        *metadata_cols,
        F.posexplode(_when_valid(entries)).alias("pos", "entry"),
    ).select(
        "payload_id",
        "pos",
        *metadata_cols,
        *_date_and_hour(entry["times"]),
        *(
            finite_or_null(entry[name]).try_cast(dtype).alias(name)
            for name, dtype in MEASURES.items()
        ),
    )


def explode_payload_times(parsed: DataFrame) -> DataFrame:
    """Return the rows of ``explode_payload_hours`` with only the payload id, city, fetch time, date and hour."""
    metadata_cols = ("payload_id", "city", "fetched_at")
    times = parsed.select(
        *metadata_cols, F.explode(_when_valid(F.col("times"))).alias("time")
    )
    return times.select(*metadata_cols, *_date_and_hour(F.col("time")))


def get_payload_days(parsed: DataFrame) -> DataFrame:
    """Return the distinct city and date pairs covered by valid payloads."""
    dates = F.array_distinct(_when_valid(F.col("times")).cast("array<date>"))
    return parsed.select("city", F.explode(dates).alias("date")).distinct()


def _when_valid(value: Column) -> Column:
    return F.when(F.col("reason").isNull(), value)


def _date_and_hour(timestamp: Column) -> list[Column]:
    return [timestamp.cast("date").alias("date"), F.hour(timestamp).alias("hour")]


def _with_parsed_response(payloads: DataFrame) -> DataFrame:
    """Parse the body into the ``answer`` struct, which is null unless the body is exactly one JSON object.

    Nearly all bodies are parsed directly into doubles in one pass. One malformed element invalidates its whole array
    in that pass, so only bodies flagged as corrupt are reparsed as strings and converted element by element.
    """
    # ``from_json`` ignores content after the first value. Detect it by requiring a sentinel element to come next.
    body = F.col("body")
    has_no_inf_aliases = ~(body.contains("INF") | body.contains("+Inf")) | body.rlike(
        _PLAIN_INFINITIES
    )
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.when(has_no_inf_aliases, body),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )

    def parse(schema: str) -> Column:
        return F.from_json(
            wrapped_body,
            schema,
            {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
        )

    def build_schema(element_type: str) -> str:
        array_fields = ", ".join(
            f"{variable}: array<{element_type}>" for variable in HOURLY_VARIABLES
        )
        return f"{_SENTINEL} array<struct<hourly: struct<time: array<string>, {array_fields}>, {_SENTINEL}: boolean>>"

    def parse_measures(response: Column) -> Column:
        hourly = response["hourly"]
        arrays = (
            F.transform(hourly[variable], parse_decimal).alias(variable)
            for variable in HOURLY_VARIABLES
        )
        return F.struct(
            F.struct(hourly["time"].alias("time"), *arrays).alias("hourly"),
            response[_SENTINEL].alias(_SENTINEL),
        )

    def has_valid_sentinel(elements: Column) -> Column:
        return F.array_position(elements[_SENTINEL], True) == 2

    # Spark recovers from syntax errors in the fields it converts, so check syntax with a schema that skips them all.
    is_well_formed = has_valid_sentinel(
        parse(f"{_SENTINEL} array<struct<{_SENTINEL}: boolean>>")[_SENTINEL]
    )
    reparsed = F.when(
        is_well_formed,
        F.transform(parse(build_schema("string"))[_SENTINEL], parse_measures),
    )
    parsed_elements = F.when(F.col("damage").isNotNull(), reparsed).otherwise(
        F.col(_SENTINEL)
    )

    # Generators make each parse a separate plan step. Plain columns would be re-evaluated in every filter.
    first_pass = parse(f"{build_schema('double')}, damage string")
    return (
        payloads.select("*", F.inline(F.array(first_pass)))
        .select(*payloads.columns, F.explode(F.array(parsed_elements)).alias("found"))
        .withColumn(
            "answer", F.when(has_valid_sentinel(F.col("found")), F.get("found", 0))
        )
        .drop("found")
    )
