"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import new_run_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps then reread files every executor can reach instead of repeating the work, also
    after executors are lost, and all see the same rows.
    """
    folder, _ = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def identity(*columns: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that together stand for the values of ``columns``, nulls included."""
    parts = [x for c in columns for x in (c.isNull(), c)]
    return F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)


def share_of_rows(rows: DataFrame, column: str, share: float) -> DataFrame:
    """About this share of the rows, chosen by a hash of ``column``; however small, it isn't rounded to none."""
    return rows if share >= 1 else rows.where(F.xxhash64(column) < F.lit(round((share - 0.5) * 2**64)))
