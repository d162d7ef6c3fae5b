"""Configurable thresholds and limits that affect job results."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Business rules shared by all jobs. Ranges are inclusive ``(min, max)`` tuples."""

    # Fetching: a request covers the run date and this many preceding days.
    lookback_days: int = 7
    request_timeout_seconds: float = 15.0

    # Valid value ranges.
    temperature_range_c: tuple[float, float] = (-60.0, 60.0)
    max_precipitation_mm: float = 500.0
    rating_range: tuple[float, float] = (1.0, 5.0)

    # A day with an inconclusive weather code is labelled rainy if its precipitation exceeds this threshold.
    rain_threshold_mm: float = 2.0

    # Quality gate thresholds for publishing the mart.
    min_fact_rows: int = 5
    max_null_pct: float = 10.0

    # Mart: the minimum group size to publish, and the range of ratios to the baseline that is labelled "baseline".
    min_group_rows: int = 3
    baseline_band: tuple[float, float] = (0.9, 1.1)

    # Cities within this distance are expected to have similar weather.
    neighbour_radius_km: float = 50.0

    # App categories included in the tracked-category mart.
    tracked_categories: tuple[str, ...] = (
        "GAME",
        "VIDEO_PLAYERS",
        "HEALTH_AND_FITNESS",
        "SPORTS",
        "PRODUCTIVITY",
        "SOCIAL",
        "WEATHER",
        "TRAVEL_AND_LOCAL",
    )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a local JSON file, using the defaults for omitted fields."""
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULTS = Settings()
