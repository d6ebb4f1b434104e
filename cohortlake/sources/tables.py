"""Stored layer tables: create or refresh Parquet tables in the session catalog.

A *lake* is one root folder holding a database per layer (``bronze``,
``silver``, ``gold``).  Tables have explicit locations under the root, so the
data outlives the session catalog; registering them again is a
``CREATE TABLE IF NOT EXISTS`` over the same location.

Publishing creates the table on first use with a comment and a ``quality``
property naming its layer, then replaces its contents with
``insertInto(overwrite=True)``, which keeps the comment and properties (an
overwriting ``saveAsTable`` would drop them).  Year-partitioned tables can be
refreshed one year at a time with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.session import new_run_folder

LAYERS = ("bronze", "silver", "gold")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ddl(schema: StructType, exclude: Sequence[str] = ()) -> str:
    """``name type, ...`` for a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    *,
    path: str,
    comment: str | None = None,
    layer: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create a Parquet table at ``path`` unless it exists (then only register its partitions)."""
    parts = list(partition_by)
    fields = {f.name: f for f in schema.fields}
    ordered = StructType([f for f in schema.fields if f.name not in parts] + [fields[p] for p in parts])
    clauses = [f"CREATE TABLE IF NOT EXISTS {table} ({column_ddl(ordered)}) USING parquet"]
    if parts:
        clauses.append("PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")")
    clauses.append(f"LOCATION {_quote(path)}")
    if comment is not None:
        clauses.append(f"COMMENT {_quote(comment)}")
    if layer is not None:
        clauses.append(f"TBLPROPERTIES ('quality' = {_quote(layer)})")
    registered = spark.catalog.tableExists(table)
    spark.sql(" ".join(clauses))
    if parts and not registered:
        # Re-registering a table over existing data: pick up its partitions.
        try:
            spark.catalog.recoverPartitions(table)
        except Exception as err:
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """One table property (``quality`` for the layer tag), or None."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == key:
            return row["value"]
    return None


def table_comment(spark: SparkSession, table: str) -> str | None:
    """The table comment recorded in the catalog."""
    return spark.catalog.getTable(table).description


#: Partitions that a task writes side by side.  Only a task with more of them sorts its rows first.
OPEN_PARTITIONS = 16


@contextmanager
def writing(spark: SparkSession, overwrite: str) -> Iterator[None]:
    """Settings for writing partitioned tables, which ``insertInto`` reads from the session alone.

    ``overwrite`` is ``static``, which replaces a table, or ``dynamic``, which replaces the partitions present.
    """
    settings = {"spark.sql.sources.partitionOverwriteMode": overwrite, "spark.sql.maxConcurrentOutputFileWriters": OPEN_PARTITIONS}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


class Lake:
    """Layered tables below one root folder; ``prefix`` namespaces the layer databases."""

    def __init__(self, spark: SparkSession, root: str, *, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Lake:
        """An empty lake in a new folder below ``spark.checkpoint.dir``."""
        root, prefix = new_run_folder(spark, job)
        return cls(spark, root, prefix=prefix)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def progress(self, layer: str, name: str) -> str:
        """Stream progress (checkpoint) folder of a table loaded incrementally."""
        return f"{self.root}/_progress/{layer}/{name}"

    def scratch(self, name: str) -> str:
        return f"{self.root}/_scratch/{name}"

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {_quote(self.root + '/' + layer)}"
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's current contents (the cached file listing is refreshed first)."""
        table = self.table(layer, name)
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def create(
        self,
        layer: str,
        name: str,
        schema: StructType,
        *,
        comment: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        self.ensure_database(layer)
        table = self.table(layer, name)
        create_table(
            self.spark, table, schema, path=self.path(layer, name), comment=comment, layer=layer,
            partition_by=partition_by,
        )
        return table

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        comment: str,
        partition_by: Sequence[str] = (),
        only_partitions_present: bool = False,
    ) -> str:
        """Create the table if needed, then replace its contents with ``df``.

        With ``only_partitions_present`` (partitioned tables), only the
        partitions that ``df`` holds are replaced and all others are left as
        they are.
        """
        table = self.create(layer, name, df.schema, comment=comment, partition_by=partition_by)
        target = self.spark.table(table).columns
        # A micro-batch's session is a clone of the lake's.
        with writing(df.sparkSession, "dynamic" if only_partitions_present else "static"):
            df.select(*target).write.insertInto(table, overwrite=True)
        return table

    def replace_part(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        part: tuple[str, str],
        *,
        comment: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Store ``df`` as one part of a table, replacing what the part held before.

        ``part`` names a partition column and its value for these rows; inside it they are
        partitioned by ``partition_by``.  Doing it again leaves one copy of the rows.
        """
        column, value = part
        schema = StructType([*df.schema.fields, StructField(column, StringType())])
        table = self.create(layer, name, schema, comment=comment, partition_by=[column, *partition_by])
        target = [c for c in self.spark.table(table).columns if c != column]
        spec = ", ".join([f"`{column}` = {_quote(value)}", *(f"`{c}`" for c in partition_by)])
        with writing(self.spark, "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {{rows}}", rows=df.select(*target))
