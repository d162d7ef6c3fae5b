"""Load the sites to fetch weather for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weathermart.schemas import LOCATIONS

# Cities tracked when no sites file is provided, as (name, latitude, longitude).
DEFAULT_SITES = (
    ("New York", 40.7128, -74.0060),
    ("Los Angeles", 34.0522, -118.2437),
    ("Chicago", 41.8781, -87.6298),
    ("Houston", 29.7604, -95.3698),
    ("Philadelphia", 39.9526, -75.1652),
)


def default_sites(spark: SparkSession) -> DataFrame:
    """Return the default cities as a locations DataFrame."""
    return spark.createDataFrame(
        [(site_id, *site) for site_id, site in enumerate(DEFAULT_SITES, 1)],
        LOCATIONS.schema,
    )


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Read locations from Parquet, or from a CSV file with the header ``location_id,name,lat,lon``."""
    reader = spark.read.schema(LOCATIONS.schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)
