"""Materialize intermediate DataFrames as Parquet on shared storage.

Materializing truncates lineage, survives executor loss, and gives the optimizer accurate size
statistics, so a table is only broadcast when it is small and skewed joins can be split.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Location
from footfall.session import new_work_dir

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. ``session.release_work_dirs`` deletes the files."""
    return _write_and_read(df, new_work_dir(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = Location(spark, new_work_dir(spark, "scratch"))
    scratch_dir.make_folder()
    try:
        yield lambda df: _write_and_read(df, f"{scratch_dir.path}/{uuid.uuid4().hex}")
    finally:
        scratch_dir.remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Shuffle files are not needed after the write, so delete them without waiting for GC.
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_setting)
    return spark.read.schema(df.schema).parquet(path)
