"""Running aggregates over streamed deliveries.

* :func:`running_counts` keeps cohort and total counts per group in the
  streaming state store; after each micro-batch the whole (small) result is
  written over the result table, so replaying a batch after a failure writes
  the same rows again.  Late rows of old years simply update their group: no
  watermark drops anything.
* :func:`delivery_monitor` summarises each micro-batch per delivery file and
  stores the partial summaries partitioned by batch id (a replayed batch
  replaces its own partition); the report sums partials per file, so a file
  read over several batches is still summarised once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from cohortlake.functions.cohort import count_if, ratio
from cohortlake.functions.times import utc_instants
from cohortlake.sources.tables import Lake
from cohortlake.streaming.ingest import ANY_AGE, delivered_schema

#: Bytes of new files in a micro-batch, unless a number of files is asked for.  Each batch has fixed
#: costs, so batches have to follow the data's size: a backlog may consist of many small files.
BATCH_BYTES = 1 << 30


def _stream(lake: Lake, source: str, schema: StructType | None, max_files_per_trigger: int | None) -> DataFrame | None:
    schema = schema or delivered_schema(lake.spark, source)
    if schema is None:
        return None
    reader = lake.spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return utc_instants(reader.parquet(source))


def running_counts(
    lake: Lake,
    source: str,
    *,
    name: str,
    group: Sequence[str],
    cohort: Column,
    layer: str = "gold",
    comment: str | None = None,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keep cohort rows, all rows and share per group up to date as deliveries stream in.

    Before the first delivery the table is created empty, with text groups.
    """
    comment = comment or "Running cohort counts per group."
    stream = _stream(lake, source, schema, max_files_per_trigger)
    if stream is None:
        counted = {"cohort_links": LongType(), "all_links": LongType(), "share": DoubleType()}
        fields = {**dict.fromkeys(group, StringType()), **counted}
        return lake.create(layer, name, StructType([StructField(*f) for f in fields.items()]), comment=comment)
    table = lake.table(layer, name)
    counts = stream.groupBy(*group).agg(
        count_if(cohort).alias("cohort_links"), F.count(F.lit(1)).alias("all_links")
    ).select(*group, "cohort_links", "all_links", ratio("cohort_links", "all_links").alias("share"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.publish(batch, layer, name, comment=comment)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", lake.progress(layer, name))
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def delivery_monitor(
    lake: Lake,
    source: str,
    *,
    name: str,
    file_col: str,
    time_col: str,
    measures: dict[str, Column],
    layer: str = "silver",
    comment: str | None = None,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per delivery file: row count and ``measures`` (counts of rows matching each predicate)."""
    stream = _stream(lake, source, schema, max_files_per_trigger)
    partials = f"{name}_partials"
    comment = comment or "Per-batch delivery summaries."
    if stream is None:
        fields = {file_col: StringType(), time_col: TimestampType(), **dict.fromkeys(["linhas", *measures, "lote"], LongType())}
        lake.create(layer, partials, StructType([StructField(*f) for f in fields.items()]), comment=comment, partition_by=["lote"])
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            summary = batch.groupBy(file_col, time_col).agg(
                F.count(F.lit(1)).alias("linhas"), *[count_if(p).alias(m) for m, p in measures.items()]
            ).withColumn("lote", F.lit(batch_id).cast("bigint"))
            lake.publish(
                summary, layer, partials, comment=comment,
                partition_by=["lote"], only_partitions_present=True,
            )

        query = (
            stream.writeStream.option("checkpointLocation", lake.progress(layer, partials))
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    parts = lake.read(layer, partials)
    return parts.groupBy(file_col, time_col).agg(
        F.sum("linhas").alias("linhas"), *[F.sum(m).alias(m) for m in measures]
    )
