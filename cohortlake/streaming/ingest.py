"""Incremental raw loads with Structured Streaming.

Deliveries land as Parquet files in a folder.  A load is a streaming query over
that folder with an ``availableNow`` trigger: it takes every file not yet
consumed, appends the named columns to the raw table and stops.  Its progress
(checkpoint) lives in the shared folder, so a later run - or a run restarted
after a lost executor or driver - picks up exactly the files not yet loaded.
The file sink commits each micro-batch in its own log, so a failed batch never
leaves half-written rows visible to readers.

Nothing is cast, trimmed, filtered or deduplicated; extra source columns are
dropped and a missing named column is an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cohortlake.sources.tables import Lake


#: Files are loaded however old their dates are, since copied and restored ones keep theirs.
ANY_AGE = "36500d"


def delivered_schema(spark: SparkSession, source: str) -> StructType | None:
    """Schema of the files delivered so far (from Parquet footers), or None if there is none yet."""
    try:
        return spark.read.parquet(source).schema
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def require_columns(schema: StructType, columns: Sequence[str], source: str) -> None:
    missing = [c for c in columns if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"delivered files in {source} lack the named columns {missing}")


#: What a column reads as where a file lacks it, by type; no delivered value looks like this.
ABSENT = {StringType(): "'\\u0000absent\\u0000'", TimestampType(): "TIMESTAMP '0001-01-01 00:00:00'"}


def marking_absent(schema: StructType) -> StructType:
    """``schema`` with column defaults, by which :func:`present` tells a missing column from NULL."""
    def marked(field: StructField) -> StructField:
        default = ABSENT.get(field.dataType)
        return StructField(field.name, field.dataType, True, {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default} if default else {})

    return StructType([marked(f) for f in schema])


def present(field: StructField) -> Column:
    """The column's value; the job fails on a row whose file lacks the column."""
    value = F.col(field.name)
    if field.dataType not in ABSENT:
        return value
    error = F.raise_error(F.concat(F.lit(f"no column {field.name} in "), F.col("_metadata.file_path")))
    return F.when(value == F.expr(ABSENT[field.dataType]), error).otherwise(value).alias(field.name)


@dataclass(frozen=True)
class Load:
    """Outcome of one incremental load: the raw table and the rows this run appended."""

    table: str
    rows: int


def ingest(
    lake: Lake,
    source: str,
    *,
    name: str,
    columns: Sequence[str],
    layer: str = "bronze",
    comment: str | None = None,
    max_files_per_trigger: int | None = None,
) -> Load:
    """Append every not-yet-consumed delivery in ``source`` to ``layer.name``.

    Running it again with nothing new appends nothing (``rows`` is 0).  A new file without one of the
    columns fails the load and nothing of its batch is appended; the load goes on once it is replaced.  Before the first delivery
    the table is created empty, with text columns.
    """
    spark = lake.spark
    schema = delivered_schema(spark, source)
    if schema is None:
        texts = StructType([StructField(c, StringType()) for c in columns])
        return Load(lake.create(layer, name, texts, comment=comment), 0)
    require_columns(schema, columns, source)
    kept = StructType([schema[c] for c in columns])
    table = lake.create(layer, name, kept, comment=comment)
    before = spark.table(table).count()
    reader = spark.readStream.schema(marking_absent(kept)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).select(*(present(f) for f in kept))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", lake.progress(layer, name))
        .option("path", lake.path(layer, name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return Load(table, spark.table(table).count() - before)
