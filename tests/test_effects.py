"""Test fact table statistics, including the cases where they are undefined."""

import pytest

from tests.rows import make_facts_df, values
from weathermart.operators.effects import (
    compute_index_correlations,
    compute_weather_lift,
    compute_weather_sensitivity,
)


def make_observations(category, *observations):
    return [
        {
            "category": category,
            "avg_temp_c": temp,
            "total_precip_mm": precip,
            "install_index": index,
        }
        for temp, precip, index in observations
    ]


def test_regression_recovers_coefficients_and_degenerate_fits_are_null(spark):
    rows = (
        make_observations("plane", (0, 0, 1.0), (10, 0, 1.2), (0, 4, 0.6), (5, 2, 0.9))
        + make_observations(
            "on one line",
            (0.1, 0.3, 1.0),
            (0.2, 0.6, 3.0),
            (0.7, 2.1, 2.0),
            (1.3, 3.9, 2.0),
        )
        + make_observations(
            "constant rain", (1, 0.1, 1.0), (2, 0.1, 3.0), (3, 0.1, 2.0)
        )
        + make_observations("two facts", (1, 2, 1.0), (2, 1, 3.0))
    )
    fits = {
        row[0]: row[2:]
        for row in values(compute_weather_sensitivity(make_facts_df(spark, rows)))
    }
    assert fits.pop("plane") == pytest.approx((1.0, 0.02, -0.1, 0.0), abs=1e-7)
    assert list(fits.values()) == [(None,) * 4] * 3


def test_correlations_are_null_with_fewer_than_three_pairs_or_zero_variance(spark):
    rows = make_observations("curve", (1, None, 1.0), (2, None, 2.0), (3, None, 9.0))
    rows += make_observations("flat", (1, 1, 0.1), (2, 2, 0.1), (3, 3, 0.1))
    assert values(compute_index_correlations(make_facts_df(spark, rows))) == [
        ("curve", "avg_temp_c", 3, pytest.approx(0.9176629), pytest.approx(1.0)),
        ("curve", "total_precip_mm", 0, None, None),
        ("flat", "avg_temp_c", 3, None, None),
        ("flat", "total_precip_mm", 3, None, None),
    ]


def test_constant_index_has_no_lift(spark):
    rows = [
        {"weather_label": label, "install_index": 0.1}
        for label in ["Rainy"] * 3 + ["Sunny"] * 7
    ]
    rows += [{"category": "Unused", "install_index": 0.0}] * 3
    assert values(
        compute_weather_lift(make_facts_df(spark, rows)), "pct_of_baseline"
    ) == [None, pytest.approx(100), pytest.approx(100)]
