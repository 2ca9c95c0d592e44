"""Loading a warehouse folder's tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscan.sources.tables import read_tables


def load(spark: SparkSession, warehouse_dir: str, *names: str) -> list[DataFrame]:
    """Read the named stored tables with their declared schemas."""
    return read_tables(spark, warehouse_dir, *names)
