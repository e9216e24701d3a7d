"""Read and write rotated log files, stored in one directory per server."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.tables import create_file_stream_reader

SERVER_PREFIX = "server_name="
EMPTY_SERVER_FOLDER = f"{SERVER_PREFIX}__HIVE_DEFAULT_PARTITION__"
BYTE_ORDER_MARK = "\ufeff"
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` as one ``(server_name, received_at, log_line)`` row per line.

    Each file's parent directory is named ``<server>`` or ``server_name=<server>``. ``received_at``
    is the file's modification time, and compression is inferred from its extension. Uncompressed
    files are splittable, but a gzip file is read by one task, so rotate logs before they get large.
    """
    return _to_log_lines(spark.read.options(**TEXT_OPTIONS).text(root))


def stream_log_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming ``read_log_files``. Each file is read once, so only move in complete files."""
    return _to_log_lines(
        create_file_stream_reader(spark, files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(root)
    )


def write_log_files(lines_df: DataFrame, root: str, compression: str = "none") -> None:
    """Append non-null log lines as files that round-trip through ``read_log_files``."""
    non_null_df = lines_df.filter(F.col("log_line").isNotNull()).select(
        "server_name", "log_line"
    )
    has_bom = F.col("log_line").startswith(BYTE_ORDER_MARK)
    # The reader strips a file's leading byte order mark (BOM). Write each line that starts with a
    # BOM to its own file, prefixed with an extra BOM so that the original is preserved.
    escaped_line = F.concat(F.lit(BYTE_ORDER_MARK), "log_line")
    bom_df = non_null_df.filter(has_bom).withColumn("log_line", escaped_line)
    for writer in (
        non_null_df.filter(~has_bom).write,
        bom_df.write.option("maxRecordsPerFile", 1),
    ):
        writer.mode("append").partitionBy("server_name").text(
            root, compression=compression
        )


def _to_log_lines(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        _extract_server_name(F.col("_metadata.file_path")).alias("server_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        line_without_cr.alias("log_line"),
    )


def _extract_server_name(file_uri: Column) -> Column:
    parent_dir = _unescape(
        F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    )
    partition_value = _unescape(F.substr(parent_dir, F.lit(len(SERVER_PREFIX) + 1)))
    return (
        F.when(parent_dir == EMPTY_SERVER_FOLDER, "")
        .when(parent_dir.startswith(SERVER_PREFIX), partition_value)
        .otherwise(parent_dir)
    )


def _unescape(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
