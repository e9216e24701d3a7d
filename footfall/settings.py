"""Configurable limits. Each is a Spark config that can be set with ``spark-submit --conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# How long superseded table data is retained for in-flight readers.
RETENTION_S = Setting("spark.footfall.retentionSeconds", 600)
# Maximum file input per micro-batch, which also bounds the data reprocessed after a failure.
BYTES_PER_BATCH = Setting("spark.footfall.bytesPerBatch", 64 << 30)
# Database result tables (one row per scope) are loaded on the driver; larger ones are rejected.
MAX_RESULT_ROWS = Setting("spark.footfall.maxResultRows", 10_000)
