"""Spark MLlib models for weather forecasting and missing value imputation."""
