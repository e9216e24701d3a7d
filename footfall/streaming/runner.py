"""Start, await and stop streaming jobs."""

import math
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from footfall.operators.frames import empty_frame
from footfall.session import get_local_defaults
from footfall.sinks.daily import DailyTable, Days, IncrementalTable, with_day
from footfall.sinks.tables import SnapshotTable

# Applied to queries started by this module, unless already set on the session.
QUERY_DEFAULTS = {
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits rows when the watermark advances, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Identifies the clock tick source in query progress. This source emits a new row in every batch.
_TICK_SOURCE = "RatePerMicroBatchStream"

_start_lock = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and watermark settings for a streaming job.

    ``interval_s`` is the trigger interval. If unset, the job processes all available input and
    then terminates.

    ``lateness_s`` is the allowed lateness, which bounds state size: the job may evict state this
    far behind the latest event time and drop rows that arrive later than that. If unset, late rows
    are never dropped and the on-disk state grows without bound. It cannot be switched between set
    and unset across restarts.
    """

    interval_s: float | None = None
    lateness_s: int | None = None


UNTIL_CAUGHT_UP = StreamOptions()


@dataclass(frozen=True)
class RunningJob:
    """Handle to a job's queries (upstream first) and a function that reads its current result.

    Jobs that write asynchronously provide ``flushes``, which block until pending writes finish.

    If the job has an ``output``, ``read(days)`` scans only those day partitions, so its cost is
    independent of the other days. Sessions and inactivity gaps are then truncated at the boundaries
    of the selected days. If each day of the result is independent, ``read_dated`` returns the same
    rows with their ``day`` column. Jobs with cross-day dependencies may supply ``own_publisher``.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[..., DataFrame]
    flushes: Sequence[Callable[[], None]] = ()
    output: IncrementalTable | None = None
    read_dated: Callable[[Days], DataFrame] | None = None
    own_publisher: Callable[[str], Callable[[], None]] | None = None

    def wait(
        self,
        stop_requested: threading.Event | None = None,
        on_change: Callable[[], None] | None = None,
    ) -> None:
        """Await termination, or stop the job on request. If a query fails, stop all and raise.

        ``on_change`` is called whenever new batches have completed since its last call. It runs on
        the calling thread, so a slow callback does not block the job.
        """
        reported_count = None
        try:
            while True:
                active_queries = [query for query in self.queries if query.isActive]
                self._raise_failure()
                if on_change is not None and reported_count != (
                    batch_count := self._completed_batches()
                ):
                    reported_count = batch_count
                    on_change()
                if not active_queries:
                    break
                if stop_requested is not None and stop_requested.is_set():
                    self.stop()
                active_queries[0].awaitTermination(0.2)
            self._settle()
        finally:
            for query in self.queries:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its result."""
        self.wait()
        return self.read()

    def catch_up(self) -> None:
        """Block until the result reflects the pending input, or as much as fits in one batch."""
        for query in self.queries:
            _wait_until_caught_up(query, math.inf)
        self._settle()

    def drain(self) -> None:
        """Block until the result reflects all input, regardless of how many batches that takes.

        Unlike ``catch_up``, this keeps blocking as long as every batch finds new input.
        """
        for query in self.queries:
            _wait_until_caught_up(query, math.inf, _has_no_new_input)
        self._settle()

    def stop(self, patience_s: float = 120) -> None:
        """Stop each query after it processes the pending input, or as much as fits in one batch.

        A query that has a larger backlog or exceeds the ``patience_s`` timeout catches up on
        restart. Call ``drain`` first if the result must be complete.
        """
        for query in self.queries:
            _wait_until_caught_up(query, patience_s)
            query.stop()
        self._settle()

    def presenting(
        self, transform: Transform, partition_ts: Column | str | None = None
    ) -> "RunningJob":
        """Return a copy of this job that applies ``transform`` to its result on read.

        If the transform processes each day independently, ``partition_ts`` is the timestamp column
        that determines a row's day partition.
        """

        def read_dated(days: Days = None) -> DataFrame:
            df = with_day(transform(self.read(days)), partition_ts)
            return df if days is None else df.filter(F.col("day").isin(*days))

        job = replace(self, own_publisher=None)
        if partition_ts is None:
            return replace(
                job, read=lambda *days: transform(self.read(*days)), read_dated=None
            )
        transformed_job = replace(job, read=lambda *days: read_dated(*days).drop("day"))
        return replace(transformed_job, read_dated=read_dated)

    def publisher(self, path: str) -> Callable[[], None]:
        """Return a function that refreshes the table at ``path`` with the current result.

        A result partitioned by day goes to a ``DailyTable``, where only changed partitions are
        recomputed and overwritten. Any other result is written in full to a ``SnapshotTable``.
        """
        if self.own_publisher is not None:
            return self.own_publisher(path)
        result_df = (self.read_dated or self.read)()
        if self.read_dated is None:
            snapshot = SnapshotTable(result_df.sparkSession, path, result_df.schema)
            return lambda: snapshot.publish(self.read())
        table = DailyTable(result_df.sparkSession, path, result_df.schema)

        def publish() -> None:
            changed_days = dict(
                self.output.last_batches().items() - table.last_batches().items()
            )
            if changed_days or table.version() is None:
                table.replace(self.read_dated(changed_days), changed_days)

        return publish

    def along_with(self, start_other: Callable[[], "RunningJob"]) -> "RunningJob":
        """Start another job concurrently and return a combined job with the other job's result."""
        try:
            other_job = start_other()
        except Exception:
            self.stop(patience_s=0)
            raise
        flushes = [*self.flushes, *other_job.flushes]
        return replace(
            other_job, queries=[*self.queries, *other_job.queries], flushes=flushes
        )

    def feeding(
        self, start_downstream: Callable[[], "RunningJob"], options: StreamOptions
    ) -> "RunningJob":
        """Like ``along_with``, but for a downstream job, which must not finish before this one."""
        if options.interval_s is None:
            self.wait()
        return self.along_with(start_downstream)

    def _settle(self) -> None:
        self._raise_failure()
        for flush in self.flushes:
            flush()

    def _raise_failure(self) -> None:
        for query in self.queries:
            if (error := query.exception()) is not None:
                raise error

    def _completed_batches(self) -> int | None:
        progress = self.queries[-1].lastProgress
        if progress is None:
            return None
        # An idle query reports the ID of the next batch, which has not run yet.
        return progress.batchId + ("addBatch" in progress.durationMs)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state to ``<folder>/checkpoint``."""
    if options.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(options.interval_s * 1000)} milliseconds"
        )
    defaults = {**QUERY_DEFAULTS, **get_local_defaults(spark)}
    # A query copies the session config on start, so the config can be restored immediately.
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``handler(df, batch_id)`` with the new or updated rows of each micro-batch."""
    # Each batch belongs to the query's cloned session, where adaptive execution is disabled. A
    # union rebinds it to the job's session, so small results are not written as many tiny files.
    to_job_session = empty_frame(stream.sparkSession, stream.schema).union
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(to_job_session(df), batch_id)
    )
    return start_query(
        stream.sparkSession, writer.outputMode("update"), folder, options
    )


def start_append_job(
    stream: DataFrame,
    folder: str,
    options: StreamOptions,
    pre_aggregate: Transform = lambda df: df,
    merge: Transform = lambda df: df,
) -> RunningJob:
    """Apply ``pre_aggregate`` to each micro-batch and append exactly once to ``<folder>/output``.

    The output is partitioned by the ``day`` column of the pre-aggregated rows and compacted as it
    grows. During compaction, ``merge`` combines rows from multiple batches, preserving ``day``.
    """
    output = IncrementalTable(
        stream.sparkSession, f"{folder}/output", pre_aggregate(stream).schema, merge
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            consume(batch_df)
        else:
            output.append(pre_aggregate(batch_df), batch_id)

    def read_output(days: Days = None) -> DataFrame:
        return output.read(days).drop("day")

    query = start_foreach_batch(stream, append_batch, folder, options)
    return RunningJob([query], read_output, output=output, read_dated=output.read)


def make_sum_transform(*measures: str) -> Transform:
    """Return a transform that sums the measure columns, grouping by all other columns."""

    def sum_measures(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in measures]
        return df.groupBy(keys).agg(*[F.sum(name).alias(name) for name in measures])

    return sum_measures


def consume(batch_df: DataFrame) -> None:
    """Send a replayed, already written micro-batch to the noop sink so its state is committed."""
    batch_df.write.format("noop").mode("append").save()


def _has_no_new_input(progress: StreamingQueryProgress) -> bool:
    # Compare offsets, not row counts: a batch of empty or filtered files reads zero rows even
    # though more input may follow.
    data_sources = [
        source for source in progress.sources if _TICK_SOURCE not in source.description
    ]
    return all(source.startOffset == source.endOffset for source in data_sources)


def _wait_until_caught_up(
    query: StreamingQuery,
    patience_s: float,
    is_caught_up: Callable[[StreamingQueryProgress], bool] = lambda progress: True,
) -> None:
    """Wait until input is exhausted or a batch started after this call passes ``is_caught_up``."""
    requested_at = datetime.now(timezone.utc)
    deadline = time.monotonic() + patience_s

    def drain() -> None:
        # The caller checks query.exception() and raises any failure.
        with suppress(StreamingQueryException):
            query.processAllAvailable()

    drain_thread = threading.Thread(target=drain, daemon=True)
    drain_thread.start()
    while drain_thread.is_alive() and time.monotonic() < deadline:
        progress = query.lastProgress
        is_new_batch = (
            progress is not None
            and datetime.fromisoformat(progress.timestamp) > requested_at
        )
        if is_new_batch and is_caught_up(progress):
            return
        drain_thread.join(0.1)
