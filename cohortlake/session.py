"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for running the jobs at scale; callers merge them into their builder.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "cohortlake") -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Stored tables, stream progress and lineage checkpoints all go below it.  On
    a cluster the setting must exist, since a machine-local folder would be
    lost with its executor; only in local mode, where one machine runs every
    executor, is a fresh temporary folder set when the setting is missing.
    The folder is also made the checkpoint folder of ``DataFrame.checkpoint``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context_folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        context_folder = None
    folder = folder or context_folder
    if not folder and _is_local(spark):
        folder = tempfile.mkdtemp(prefix="cohortlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not context_folder:
        try:
            spark.sparkContext.setCheckpointDir(folder)
        except Exception:
            pass
    return folder.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_folder(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh folder below the shared folder and a matching name prefix, for one run of ``job``."""
    run = uuid.uuid4().hex[:10]
    return f"{shared_folder(spark)}/cohortlake/{job}-{run}", f"{job}_{run}_"
