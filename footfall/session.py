"""SparkSession setup for the CLI, and management of work directories on shared storage."""

import re
import tempfile
import uuid
import weakref
from collections.abc import Mapping

from pyspark.sql import SparkSession

from footfall.files import Location

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works with a user-provided session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this supports row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression adds noticeable micro-batch latency.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Isolation gives each streaming query its own class loader, so generated code is recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_work_dirs = weakref.WeakKeyDictionary()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("footfall").config(map=conf).getOrCreate()
    for name, value in get_local_defaults(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config defaults tuned for local mode, or an empty dict on a cluster."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if _is_local(spark) else {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {SHARED_DIR_SETTING} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory and register it for cleanup."""
    path = f"{get_shared_dir(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"
    _work_dirs.setdefault(spark.sparkContext, []).append(path)
    return path


def release_work_dirs(spark: SparkSession) -> None:
    """Delete the intermediate tables and other work directories created by this application.

    Result DataFrames read from them, so call this only once all are saved or no longer needed.
    """
    for path in _work_dirs.pop(spark.sparkContext, []):
        Location(spark, path).remove()


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
