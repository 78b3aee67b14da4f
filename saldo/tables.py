"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
