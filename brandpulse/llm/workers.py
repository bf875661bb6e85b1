"""Settings of Spark's Python workers: the import path and the size of their batches."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def share_import_path(spark: SparkSession) -> None:
    """Add the folder that holds this package to the workers' import path.

    A local session's workers do not inherit the import path of the process that started it.
    On a cluster the package is installed or sent with ``--py-files``; the added path is
    then simply not found there.
    """
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def bound_batches(spark: SparkSession, rows: int = 1000, size: int = 4 << 20) -> None:
    """Send at most ``rows`` rows and about ``size`` bytes at a time to the session's Python workers.

    Spark's default of ten thousand rows suits numbers; as many whole texts, with what is made of
    them, take hundreds of megabytes in each worker.  Smaller settings are left as they are.
    """
    for setting, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", size)):
        name = f"spark.sql.execution.arrow.{setting}"
        present = str(spark.conf.get(name)).lower().removesuffix("b")
        if not present.isdigit() or not 0 < int(present) <= most:
            spark.conf.set(name, most)
