"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import footfall
from footfall.files import Location
from footfall.session import get_shared_dir

BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Return type of a batch function: maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Iterable]

_contexts_with_library = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size if none is configured."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )
    if spark.sparkContext not in _contexts_with_library:
        # Store it outside the scratch directories, as executors added later still need to fetch it.
        archive = Location(
            spark, f"{get_shared_dir(spark)}/footfall/library-{uuid.uuid4().hex}.zip"
        )
        archive.write_bytes(_build_library_archive())
        spark.sparkContext.addPyFile(archive.path)
        _contexts_with_library.add(spark.sparkContext)


def map_column(
    column: Column, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``batch_fn`` to a column as an Arrow UDF, returning one struct per input value."""
    prepare_executors(SparkSession.active())
    to_batch = make_batch_builder(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in limit_batch_size(batches):
            yield to_batch(batch_fn(values)).to_struct_array()

    return F.arrow_udf(apply, schema)(column)


def map_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch, producing any number of output rows."""
    prepare_executors(rows.sparkSession)
    to_batch = make_batch_builder(schema)
    return rows.mapInArrow(
        lambda batches: map(to_batch, map(batch_fn, limit_batch_size(batches))), schema
    )


def map_groups(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Like ``map_batches``, but each batch holds complete groups, sorted by the BIGINT ``group``.

    Small groups share a batch to keep vectorized code efficient. A batch holds at most twice
    ``batch_bytes`` plus one group, so the caller must limit the group size.
    """
    prepare_executors(rows.sparkSession)
    to_batch = make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(to_batch, map(batch_fn, rebatch_by_group(batches, batch_bytes)))

    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(apply, schema)
    )


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named columns to a record batch with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def limit_batch_size[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], max_bytes: int = 2 * BATCH_BYTES
) -> Iterator[Rows]:
    """Split batches until each fits in ``max_bytes`` or has one row, skipping empty batches."""
    for batch in batches:
        midpoint = len(batch) // 2
        if midpoint and batch.nbytes > max_bytes:
            yield from limit_batch_size([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` so that no group is split across batches."""
    pending, pending_bytes, last_group = [], 0, None
    for batch in limit_batch_size(batches, batch_bytes):
        groups = batch["group"].to_numpy()
        if pending_bytes >= batch_bytes and groups[-1] != last_group:
            split_index = np.searchsorted(groups, last_group, side="right")
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
            pending_bytes = 0
            batch = batch[split_index:]
        pending.append(batch)
        pending_bytes = pending_bytes + batch.nbytes
        last_group = groups[-1]
    if pending:
        yield pa.concat_batches(pending)


def _build_library_archive() -> bytes:
    package_dir = Path(footfall.__file__).parent
    if not package_dir.is_dir():
        return (
            package_dir.parent.read_bytes()
        )  # Reuse the archive the package was imported from.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
