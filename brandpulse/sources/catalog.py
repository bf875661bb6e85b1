"""Reading the named Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int = 1000):
    """The same table read as a stream of its files, oldest first.

    A table is one file or a folder of files; files that land in the folder later arrive as new
    micro-batches of up to ``max_files`` files.
    """
    # A stream takes a single file only through a pattern; this one matches nothing else.
    path = table_path(tables_dir, name)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{path[:-1]}[{path[-1]}]")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over the cluster's cores before per-row heavy work.

    A table stored as one small file is scanned as one task, which would leave parsing and
    scoring on a single core.  When ``df`` has fewer partitions than the default parallelism
    its rows are dealt round-robin over that many; an input that is already split (any large
    table) is returned unchanged, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
