"""Weather classification labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.functions.decimals import as_double, exceeds

# Inclusive ranges of WMO weather interpretation codes: (min code, max code, label).
CODE_RANGES = (
    (0, 0, "Sunny"),
    (1, 3, "Partly Cloudy"),
    (45, 49, "Foggy"),
    (51, 67, "Rainy"),
    (71, 77, "Snowy"),
    (80, 82, "Rainy"),
    (85, 86, "Snowy"),
    (95, 99, "Stormy"),
)
CODE_LABELS = tuple(dict.fromkeys(label for _, _, label in CODE_RANGES))


def code_label(code_col: str) -> Column:
    """Map the WMO code in ``code_col`` to its label, or null if the code is missing or unmapped."""
    cases = " ".join(
        f"WHEN {code_col} BETWEEN {min_code} AND {max_code} THEN '{label}'"
        for min_code, max_code, label in CODE_RANGES
    )
    return F.expr(f"CASE {cases} END")


def day_label(
    code_col: str, precipitation_total: str, rain_threshold_mm: float
) -> Column:
    """Classify a day by its WMO code, using precipitation if the code is missing, unmapped or "Partly Cloudy".

    Without precipitation data, fall back to the code's label and then to "Unknown".
    """
    by_code = code_label(code_col)
    precipitation_mm = as_double(precipitation_total)
    by_precipitation = (
        F.when(exceeds(precipitation_total, rain_threshold_mm), "Rainy")
        .when(precipitation_mm == 0, "Sunny")
        .when(precipitation_mm.isNotNull(), "Cloudy")
    )
    return F.coalesce(
        F.when(by_code != "Partly Cloudy", by_code),
        by_precipitation,
        by_code,
        F.lit("Unknown"),
    )


def is_rainy(label: Column) -> Column:
    """Return 1 for "Rainy" or "Stormy" and 0 for other labels."""
    return label.isin("Rainy", "Stormy").cast("int")


def is_sunny(label: Column) -> Column:
    """Return 1 for "Sunny" and 0 for other labels."""
    return (label == "Sunny").cast("int")
