"""A Spark data warehouse that combines hourly weather data with an app-store catalogue."""

__version__ = "0.1.0"
