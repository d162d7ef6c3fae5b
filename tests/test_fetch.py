"""Test weather fetching with stubbed responses. No test accesses the network."""

import io
import urllib.error
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.rows import MORNING, day, make_payloads_df, make_df_from_tuples, values
from weathermart.plans.fetch import fetch_recent_weather
from weathermart.queries.ingestion import ENDPOINT_SETTING, fetch_live_weather
from weathermart.schemas import LOCATIONS
from weathermart.sources.landing import land_payloads, read_payloads
from weathermart.sources.service import http_service
from weathermart.sources.sites import default_sites, read_sites


def test_fetch_requests_eight_days_per_site_and_skips_failed_sites(spark, tmp_path):
    def fake_urlopen(url, timeout):
        if "latitude=2.0" in url:
            raise TimeoutError
        if "latitude=3.0" in url:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, None)
        if "latitude=4.0" in url:
            raise ValueError("no proxy")
        response = io.BytesIO(f"{timeout} {url}".encode())
        response.status = 200
        return response

    sites = [
        (1, "A", 0.0001, -74.006),
        *((site_id, "B", float(site_id), 0.0) for site_id in (2, 3, 4)),
    ]
    service = http_service("test://weather", open_url=fake_urlopen)
    result = fetch_recent_weather(
        make_df_from_tuples(spark, sites, **LOCATIONS.columns),
        service,
        str(tmp_path),
        day(7),
    )

    assert values(result.outcomes, "location_id", "outcome", "error") == [
        (1, "landed", None),
        (2, "no_response", "TimeoutError()"),
        (3, "http_error", "HTTP Error 429: slow down"),
        (4, "no_response", "ValueError('no proxy')"),
    ]
    (payload,) = read_payloads(spark, result.delivery).collect()
    timeout, url = payload.body.split()
    assert (payload.location_id, payload.city, payload.longitude, timeout) == (
        1,
        "A",
        -74.006,
        "15.0",
    )
    assert payload.fetched_at is not None
    query_params = {
        name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
    }
    assert (
        float(query_params.pop("latitude")),
        float(query_params.pop("longitude")),
    ) == (0.0001, -74.006)
    assert query_params == {
        "hourly": "temperature_2m,precipitation,weathercode,windspeed_10m,cloudcover",
        "start_date": "2024-03-01",
        "end_date": "2024-03-08",
        "timezone": "UTC",
        "temperature_unit": "celsius",
        "windspeed_unit": "kmh",
    }


@pytest.fixture
def unreachable_service(spark):
    spark.conf.set(ENDPOINT_SETTING, "nowhere://weather")
    yield
    spark.conf.unset(ENDPOINT_SETTING)


@pytest.mark.usefixtures("unreachable_service")
def test_unreachable_service_is_reported_for_every_site(spark, odd_tables):
    assert (
        values(fetch_live_weather(spark, odd_tables), "outcome") == ["no_response"] * 10
    )


def test_payloads_round_trip_through_landing_directory(spark, tmp_path):
    bodies = [None, "", 'two\nlines\r\n "quoted" \\ \0 雲 🌧']
    payloads_df = make_payloads_df(
        spark,
        [{"body": body} for body in bodies],
        fetched_at=MORNING.replace(microsecond=1),
    )
    land_payloads(payloads_df, str(tmp_path))
    assert values(read_payloads(spark, str(tmp_path))) == values(payloads_df)


def test_sites_load_from_file_or_default_list(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        'location_id,name,lat,lon\n7,"Aston, Upper",1.5,-2\n'
    )
    assert values(read_sites(spark, str(tmp_path / "sites.csv"))) == [
        (7, "Aston, Upper", 1.5, -2.0)
    ]
    assert values(default_sites(spark), "location_id") == [1, 2, 3, 4, 5]
