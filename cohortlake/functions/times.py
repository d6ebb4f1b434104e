"""Time literals that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def utc_timestamp(text: str) -> Column:
    """A wall-clock UTC time ('2025-06-30 23:59:59') as a timestamp, whatever the session time zone.

    Arrival times are stored as instants; parsing a cutoff in the session zone
    would move it by the zone's offset.
    """
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")


def utc_instants(df: DataFrame) -> DataFrame:
    """``df`` with every zone-less timestamp column read as the UTC instant it records.

    Delivered arrival times are UTC wall clocks stored without a zone; as
    instants they compare correctly with :func:`utc_timestamp` cutoffs and
    with each other in any session time zone.  A session in UTC reads them as they
    are, which is much cheaper than going through text.
    """
    naive = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not naive:
        return df
    if df.sparkSession.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC"):
        return df.withColumns({c: F.col(c).cast("timestamp") for c in naive})
    return df.withColumns({c: F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp") for c in naive})
