"""Analyzer service that computes unique-visitor counts for all scopes from one visit stream.

Each micro-batch is processed in three steps:

1. Compute the batch's increments: newly counted visitors for exact scopes, and visitor hashes to
   sketch for approximate scopes.
2. Merge the increments into a small table of running totals.
3. Close the windows whose end the clock has reached. Write each scope's latest closed window to
   the result table, and all closed windows to the history. Empty windows have a count of 0.
"""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import Location
from footfall.functions.sketches import visitor_hash
from footfall.operators.frames import union_all
from footfall.operators.visits import visits_from_messages
from footfall.operators.windows import RANGE_KEY, visit_ranges
from footfall.scopes import SCOPES, Scope
from footfall.sinks.counts import CountsTable
from footfall.sinks.history import CountHistory, HistorySink
from footfall.sources.topics import Topic
from footfall.streaming.runner import (
    UNTIL_CAUGHT_UP,
    RunningJob,
    StreamOptions,
    start_foreach_batch,
)
from footfall.streaming.state import compute_window_increments
from footfall.streaming.tally import RunningTotals, to_running_total_rows

log = logging.getLogger(__name__)


class Clock(Enum):
    """The time source the analyzer uses to close windows.

    ``VISITS``: the latest event time. Results depend only on the input, which suits replays.
    ``WALL``: wall-clock time, so counts drop to zero when traffic stops. Visits keep their event
    time, with future timestamps clamped to the current time.
    ``ARRIVAL``: wall-clock time, with each visit timestamped just before its processing time.
    """

    VISITS = "visits"
    WALL = "wall"
    ARRIVAL = "arrival"


def subscribe_to_visits(
    spark: SparkSession, topic: Topic, folder: str, from_latest: bool = False
) -> DataFrame:
    """Stream all visits in the topic, or only those published since the job first started.

    With ``from_latest``, the initial start time is persisted in ``folder`` so that a restart does
    not skip messages published while the job was down.
    """
    since_ms = None
    if from_latest:
        start_time_file = Location(spark, folder) / "subscribed_at_ms.txt"
        if not start_time_file.exists():
            start_time_file.write_text(str(time.time_ns() // 1_000_000))
        since_ms = int(start_time_file.read_text())
    return visits_from_messages(topic.subscribe(spark, since_ms), topic=topic.name)


def start_analyzer(
    visits: DataFrame,
    folder: str,
    options: StreamOptions = UNTIL_CAUGHT_UP,
    *,
    table: CountsTable | None = None,
    keep_history: bool = False,
    history_type: Callable[[SparkSession, str], HistorySink] = CountHistory,
    scopes: Sequence[Scope] = SCOPES,
    clock: Clock | None = None,
    lag_s: int = 0,
) -> RunningJob:
    """Start a job that maintains a result table, a history in ``<folder>/history``, or both.

    The job's result is the table if given, otherwise the history. Without a history, allowed
    lateness defaults to 0, since visits older than the current windows cannot affect them.

    The clock defaults to ``WALL`` for long-running jobs, so producer clock skew cannot close
    windows early, and to ``VISITS`` for jobs that stop once caught up. ``lag_s`` delays the
    wall clock so that in-flight visits can arrive before their windows close.

    The scopes, clock type and history type must not change across restarts.
    """
    if table is None and not keep_history:
        raise ValueError("the analyzer needs a result table or a history to write to")
    if any(scope.length_s % scope.slide_s for scope in scopes):
        raise ValueError("each scope's length must be a multiple of its slide")
    spark = visits.sparkSession
    history = history_type(spark, f"{folder}/history") if keep_history else None
    lateness_s = options.lateness_s if keep_history else options.lateness_s or 0
    clock = clock or (Clock.VISITS if options.interval_s is None else Clock.WALL)
    if clock is Clock.VISITS:
        changes = _build_change_stream(visits, scopes, lateness_s)
    else:
        changes = _build_processing_time_change_stream(
            visits, scopes, lateness_s, clock, lag_s
        )
    is_live = clock is not Clock.VISITS and options.interval_s is not None
    publisher = _Publisher(
        RunningTotals(spark, f"{folder}/tally"), scopes, table, history, is_live
    )
    query = start_foreach_batch(
        to_running_total_rows(changes), publisher.process, folder, options
    )
    return RunningJob([query], (table or history).read, [publisher.flush])


def _build_change_stream(
    visits: DataFrame, scopes: Sequence[Scope], lateness_s: int | None
) -> DataFrame:
    """Build the stream of increments to apply to the running totals."""
    streams = []
    if exact_scopes := [scope for scope in scopes if scope.exact]:
        increments = compute_window_increments(visits, exact_scopes, lateness_s)
        streams.append(increments.withColumn("visitor_hash", F.lit(None).cast("long")))
    if approx_scopes := [scope for scope in scopes if not scope.exact]:
        streams.append(
            visit_ranges(visits, approx_scopes).select(*RANGE_KEY, "ts", visitor_hash())
        )
    return union_all(streams)


def _build_processing_time_change_stream(
    visits: DataFrame,
    scopes: Sequence[Scope],
    lateness_s: int | None,
    clock: Clock,
    lag_s: int,
) -> DataFrame:
    """Build a change stream whose clock advances on a per-trigger heartbeat, not on event time."""
    now = F.current_timestamp()
    second = F.expr("INTERVAL 1 SECOND")
    timestamped = visits.withColumn(
        "ts", F.least("ts", now) if clock is Clock.WALL else now - second
    )
    changes = _build_change_stream(
        timestamped, scopes, None if lateness_s is None else lateness_s + lag_s
    )
    reader = visits.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = reader.load(rowsPerBatch=1, numPartitions=1).select(
        (now - second * lag_s).alias("ts")
    )
    return union_all([changes.drop("ts"), heartbeats])


@dataclass
class _Publisher:
    """Merges each micro-batch into the running totals and writes closed windows to the sinks."""

    tally: RunningTotals
    scopes: Sequence[Scope]
    table: CountsTable | None
    history: HistorySink | None
    is_live: bool
    _background: ThreadPoolExecutor = field(
        default_factory=lambda: ThreadPoolExecutor(1)
    )
    _pending: Future | None = None

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self.tally.add(changes, batch_id)
        # A live update lost in a crash is superseded on the next trigger, so it can be written
        # asynchronously. History writes are synchronous because they must not miss a batch.
        if self.is_live and self.history is None:
            self.flush()
            self._pending = self._background.submit(self._deliver, batch_id)
        else:
            self._deliver(batch_id)

    def flush(self) -> None:
        """Wait for the pending asynchronous write and propagate any error."""
        if self._pending is not None:
            self._pending.result()

    def _deliver(self, batch_id: int) -> None:
        totals = self.tally.totals(batch_id)
        if totals is None:
            return
        if self.table is not None:
            self.table.apply(totals.newest_counts(self.scopes))
        if self.history is not None:
            self.history.append(totals.history_entries(self.scopes), batch_id)
        published_until = datetime.fromtimestamp(totals.closed.latest, timezone.utc)
        log.info("batch %d published the counts up to %s", batch_id, published_until)
