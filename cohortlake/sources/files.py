"""Reading delivered Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.times import utc_instants


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` with zone-less times read as UTC instants."""
    return utc_instants(spark.read.parquet(f"{root}/{name}.parquet"))
