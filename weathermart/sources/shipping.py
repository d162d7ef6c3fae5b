"""Distribute this library to executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from weathermart.sources import files
from weathermart.sources.scratch import temporary_path


@lru_cache(maxsize=1)
def distribute_library(spark: SparkSession) -> None:
    """Zip this package into scratch storage and add it to the executors' Python path.

    Does nothing when running from an archive, which ``--py-files`` has already distributed.
    """
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{temporary_path(spark)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
