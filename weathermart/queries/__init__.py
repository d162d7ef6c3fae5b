"""Predefined queries over a directory of input tables.

Every public function in this package's modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write use a new warehouse in scratch space and return the written rows; the input directory is never modified.
``sql/`` contains equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weathermart.queries import (
    analysis,
    catalogue,
    facts,
    ingestion,
    quality,
    reports,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]
