"""Tests that the models outperform naive baselines on held-out data and have no target leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_result, run_sql
from tests.rows import MORNING, day, hours, make_listings_df, values
from weathermart.models import catalogue, weather
from weathermart.models.naive_bayes import predict_labels
from weathermart.queries import analysis
from weathermart.queries.sql import statement
from weathermart.schemas import APP_HISTORY, WEATHER_HISTORY
from weathermart.sources.dataset import load


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors.to_numpy())))


@pytest.mark.parametrize(
    ("query", "answer", "rows"),
    [
        (analysis.forecast_next_day_temperature, "forecast_c", "_days_to_forecast"),
        (analysis.impute_weather_labels, "predicted_label", "_hours_to_label"),
        (analysis.cluster_city_climates, "climate", "_city_traits"),
        (
            analysis.estimate_missing_installs,
            "estimated_installs",
            "_listings_to_estimate",
        ),
        (
            analysis.predict_missing_categories,
            "predicted_category",
            "_listings_to_place",
        ),
    ],
)
def test_model_scores_exactly_the_expected_rows(spark, odd_tables, query, answer, rows):
    assert_same_result(
        query(spark, odd_tables).drop(answer), run_sql(statement(rows), odd_tables)
    )


def test_rain_probabilities_outperform_base_rate(spark, medium_tables):
    sql = statement("_rain_examples")
    examples_pdf = run_sql(sql, medium_tables).to_pandas()
    result_pdf = analysis.predict_next_day_rain(spark, medium_tables).toPandas()

    assert (
        len(result_pdf.merge(examples_pdf[examples_pdf.is_test]))
        == len(result_pdf)
        == examples_pdf.is_test.sum()
    )
    assert result_pdf.rain_chance.between(0, 1).all()
    base_rate = examples_pdf.is_rainy[~examples_pdf.is_test].mean()
    assert (
        rmse(result_pdf.rain_chance - result_pdf.is_rainy) ** 2
        <= 0.9 * rmse(base_rate - result_pdf.is_rainy) ** 2
    )


def test_temperature_forecasts_outperform_persistence_baseline(spark, medium_tables):
    result_pdf = analysis.forecast_next_day_temperature(spark, medium_tables).toPandas()
    assert result_pdf.date.nunique() == 14
    assert rmse(result_pdf.forecast_c - result_pdf.actual_c) < rmse(
        result_pdf.previous_c - result_pdf.actual_c
    )


def test_imputed_labels_halve_majority_class_baseline_errors(spark, medium_tables):
    result_pdf = analysis.impute_weather_labels(spark, medium_tables).toPandas()
    test_pdf = result_pdf.dropna(subset="known_label")

    assert result_pdf.id.is_unique
    assert result_pdf.predicted_label.notna().all()
    error_count = (test_pdf.predicted_label != test_pdf.known_label).sum()
    assert (
        error_count
        <= 0.5 * (test_pdf.known_label != test_pdf.known_label.mode()[0]).sum()
    )


def test_climate_clusters_are_compact_and_assign_cities_to_nearest_centroid(
    spark, medium_tables
):
    result_pdf = analysis.cluster_city_climates(spark, medium_tables).toPandas()
    features = result_pdf.drop(columns=["city", "climate"]).to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(result_pdf.climate)) == [0, 1, 2, 3, 4]

    centroids = np.array(
        [scaled[result_pdf.climate == climate].mean(axis=0) for climate in range(5)]
    )
    nearest_cluster = np.square(scaled[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_cluster == result_pdf.climate) >= 0.95
    assert (
        np.square(scaled - centroids[result_pdf.climate]).sum()
        <= 0.55 * np.square(scaled).sum()
    )


def test_install_estimates_outperform_mean_baseline(spark, medium_tables):
    result_pdf = analysis.estimate_missing_installs(spark, medium_tables).toPandas()
    test_pdf = np.log10(result_pdf[["known_installs", "estimated_installs"]].dropna())

    assert result_pdf.estimated_installs.between(1, 1e19).all()
    assert rmse(
        test_pdf.estimated_installs - test_pdf.known_installs
    ) <= 0.6 * test_pdf.known_installs.std(ddof=0)


def test_rare_term_determines_prediction_in_300_000_term_vocabulary(spark):
    common_terms_df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS label",
        "transform(sequence(1, 1000), n -> concat(id div 2, ':', n)) AS terms",
    )
    train_df = common_terms_df.union(
        spark.sql("VALUES ('A', array('other')), ('B', array('rare'))")
    )
    test_df = spark.sql(
        "VALUES (1, array('0:1', 'rare')), (2, array('0:1', 'unseen'))"
    ).toDF("id", "terms")
    assert values(predict_labels(train_df, test_df)) == [(1, "B"), (2, "A")]


def test_category_predictions_meet_accuracy_threshold(spark, medium_tables):
    result_pdf = analysis.predict_missing_categories(spark, medium_tables).toPandas()
    test_pdf = result_pdf.dropna(subset="known_category")

    assert result_pdf.predicted_category.notna().all()
    assert np.mean(test_pdf.predicted_category == test_pdf.known_category) >= 0.7


@pytest.mark.parametrize(
    ("model", "spec", "answer", "changes"),
    [
        (
            weather.predict_rain,
            WEATHER_HISTORY,
            "rain_chance",
            {"weathercode": 95, "precipitation_mm": 9.0},
        ),
        (
            weather.forecast_temperature,
            WEATHER_HISTORY,
            "forecast_c",
            {"temperature_c": 55.0},
        ),
        (
            weather.impute_labels,
            WEATHER_HISTORY,
            "predicted_label",
            {"weathercode": 45},
        ),
        (
            catalogue.estimated_installs,
            APP_HISTORY,
            "estimated_installs",
            {"installs": 7},
        ),
        (
            catalogue.predict_categories,
            APP_HISTORY,
            "predicted_category",
            {"category": "NEW"},
        ),
    ],
    ids=["rain", "temperature", "labels", "installs", "categories"],
)
def test_latest_targets_do_not_leak_into_predictions(
    spark, odd_tables, model, spec, answer, changes
):
    history_df = load(spark, odd_tables, spec)
    is_latest = (
        F.col("date") == day(10)
        if spec is WEATHER_HISTORY
        else F.col("ingested_at").cast("date") == day(0)
    )
    modified_df = history_df.withColumns(
        {
            name: F.when(is_latest, value).otherwise(F.col(name))
            for name, value in changes.items()
        }
    )

    def collect_predictions(df):
        result_df = model(df)
        key_columns = ["id"] if "id" in result_df.columns else ["city", "date"]
        return {row[:-1]: row[-1] for row in values(result_df, *key_columns, answer)}

    before = collect_predictions(history_df)
    after = collect_predictions(modified_df)
    assert before
    assert None not in before.values()
    assert {key: after[key] for key in before} == pytest.approx(before)


def test_models_handle_minimal_or_empty_training_data(spark):
    readings = {
        "temperature_c": 3.0,
        "precipitation_mm": 0.0,
        "windspeed_kmh": 1.0,
        "cloudcover_pct": 1.0,
    }
    two_days_df = hours(spark, [{"date": day(0)}, {"date": day(1)}], **readings)
    two_cities_df = hours(
        spark, [{}, {"city": "Brix", "temperature_c": 9.0}], **readings
    )
    single_load_df = make_listings_df(spark, [{"app": "A"}])

    assert values(weather.predict_rain(two_days_df), "rain_chance") == [0.5]
    assert values(weather.forecast_temperature(two_days_df), "forecast_c") == [3.0]
    assert values(weather.impute_labels(two_days_df), "predicted_label") == [
        "Sunny",
        "Sunny",
    ]
    assert values(weather.cluster_climates(two_days_df), "climate") == [0]
    assert values(weather.cluster_climates(two_cities_df), "climate") == [0, 1]
    assert values(
        catalogue.estimated_installs(single_load_df), "estimated_installs"
    ) == [1.0]
    assert values(
        catalogue.predict_categories(single_load_df), "predicted_category"
    ) == [None]


def test_models_handle_zero_variance_training_data(spark):
    constant_weather_df = hours(
        spark,
        [{"date": day(n)} for n in (0, 1, 30, 31)],
        temperature_c=3.0,
        weathercode=61,
    )
    unlabelled_row = {"app": "B", "installs": None, "category": None}
    apps_df = make_listings_df(
        spark, [{"app": "!", "ingested_at": MORNING - timedelta(1)}, unlabelled_row]
    )

    assert values(weather.predict_rain(constant_weather_df), "rain_chance") == [
        pytest.approx(1, abs=0.01)
    ]
    assert values(weather.forecast_temperature(constant_weather_df), "forecast_c") == [
        3.0
    ]
    assert values(weather.impute_labels(constant_weather_df), "predicted_label") == [
        "Rainy",
        "Rainy",
    ]
    assert values(catalogue.estimated_installs(apps_df), "estimated_installs") == [
        pytest.approx(100)
    ]
    assert values(catalogue.predict_categories(apps_df), "predicted_category") == [
        "GAME"
    ]
