"""Read input tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.functions.decimals import finite_or_null
from weathermart.schemas import TableSpec


def input_path(data_dir: str, spec: TableSpec) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{spec.name}.parquet"


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema.

    NaN and infinite values are treated as missing and converted to null. The JSON and CSV parsers do the same, so
    operators can assume that numbers are finite.
    """
    df = spark.read.schema(spec.schema).parquet(input_path(data_dir, spec))
    return df.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in spec.columns.items()
            if dtype == "double"
        }
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions, to spread expensive per-row work."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
