"""Cutting the lineage of iterative jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation

from brandpulse.session import shared_root


def cut_lineage(df: DataFrame, metrics: dict[str, Column] | None = None):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Reading the written table starts a fresh plan, so neither the plan nor the recovery path
    of an iterative job grows with the number of steps, and a lost executor recomputes at
    most the current step from the shared copy.  (A ``checkpoint()`` result keeps a link to
    the plan it came from, so a long loop of them still drags its whole history along.)

    With ``metrics``, aggregate columns are computed during the same write and returned as a
    dict next to the DataFrame, so a loop learns, for example, how many labels changed
    without a second pass over the data.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/lineage/{uuid.uuid4().hex}"
    observation = None
    if metrics:
        observation = Observation(f"step-{uuid.uuid4().hex[:8]}")
        df = df.observe(observation, *[col.alias(name) for name, col in metrics.items()])
    df.write.mode("errorifexists").parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    if observation is None:
        return result
    values = observation.get
    return result, {name: values.get(name) for name in metrics}
