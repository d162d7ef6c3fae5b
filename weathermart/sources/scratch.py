"""Working space on storage that outlives any executor: the shared folder that ``spark.checkpoint.dir`` names.

Only a local session may leave the setting out. It gets a temporary folder that lasts as long as the process.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from weathermart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path whose contents are retained for inspection."""
    return f"{_scratch_root(spark)}/weathermart-{purpose}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    return f"{_intermediate_folder(spark, _scratch_root(spark))}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates its lineage, freezes non-deterministic columns and gives the planner accurate size statistics.
    The files are kept until ``drop_materialized`` is called or the application exits.
    """
    spark = df.sparkSession
    path = temporary_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        files.remove_temporary(df.sparkSession, _folders.pop(df))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _temporary_root()


@lru_cache(maxsize=1)
def _intermediate_folder(spark: SparkSession, root: str) -> str:
    return files.create_temporary_folder(spark, root, "weathermart-steps-")


@cache
def _temporary_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="weathermart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
