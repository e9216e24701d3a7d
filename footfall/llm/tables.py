"""Standard table definitions for a corpus."""

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Location
from footfall.sources.tables import Table

# Default Parquet row group size. A row group is the smallest unit a task can read.
ROW_GROUP_BYTES = 128 << 20
# Minimum amount of compressed text that justifies a separate task.
MIN_TASK_BYTES = 1 << 20


class TextTable(Table):
    """A table whose rows are much more expensive to process than to shuffle."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, repartitioning a single small file so it is processed in parallel."""
        df = super().read(spark, data_dir)
        location = Location(spark, self.path(data_dir))
        if not location.is_file() or (file_size := location.size()) > ROW_GROUP_BYTES:
            return df
        n_partitions = min(
            file_size // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
        )
        return df.repartition(n_partitions) if n_partitions > 1 else df


DOCUMENTS = TextTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
EMBEDDINGS = Table("embeddings", "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text``. Ids may be numbers or strings, so they are not cast."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
