"""JDBC-backed result tables.

Spark's JDBC writer supports append and overwrite but not update. Updates are therefore deduplicated
in Spark to one per target row, then applied from the driver over one connection in one transaction.
"""

import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.settings import MAX_RESULT_ROWS
from footfall.sinks.counts import COUNTS_SCHEMA, UPDATE_ORDER, CountsTable
from footfall.sinks.tables import AppendTable, SnapshotTable
from footfall.sources.tables import COUNT_UPDATES

log = logging.getLogger(__name__)

CREATE = """CREATE TABLE {table} (
    id BIGINT NOT NULL PRIMARY KEY,
    scope_name VARCHAR(1000) NOT NULL,
    unq_count BIGINT DEFAULT 0 NOT NULL,
    last_update_date {instant} NOT NULL,
    window_end {instant},
    computed_at {instant},
    update_id BIGINT
)"""
INSERT = "INSERT INTO {table} (id, scope_name, unq_count, last_update_date) VALUES (?, ?, ?, ?)"
SELECT = "SELECT id, scope_name, unq_count, window_end, last_update_date FROM {table}"
UPDATE = """UPDATE {table}
SET unq_count = ?, window_end = ?, computed_at = ?, update_id = ?,
    last_update_date = CURRENT_TIMESTAMP
WHERE id = ? AND (
    window_end IS NULL OR window_end < ?
    OR (window_end = ? AND (computed_at < ? OR (computed_at = ? AND update_id <= ?)))
)"""

# Legacy schema used by earlier deployments: four columns and a 32-bit count.
PLAIN_CREATE = """CREATE TABLE {table} (
    id BIGINT NOT NULL PRIMARY KEY,
    scope VARCHAR(1000) NOT NULL,
    unq_count INT DEFAULT 0 NOT NULL,
    last_update_date {instant} NOT NULL
)"""
PLAIN_INSERT = (
    "INSERT INTO {table} (id, scope, unq_count, last_update_date) VALUES (?, ?, ?, ?)"
)
PLAIN_SELECT = "SELECT id, scope, unq_count, CAST(NULL AS TIMESTAMP), last_update_date FROM {table}"
PLAIN_UPDATE = "UPDATE {table} SET unq_count = ?, last_update_date = CURRENT_TIMESTAMP WHERE id = ?"


class DatabaseError(RuntimeError):
    """A database connection or statement failed. No part of the transaction was committed."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user``, ``password`` and ``ssl``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def instant_type(self) -> str:
        supports_time_zone = self.url.startswith("jdbc:postgresql:")
        return "TIMESTAMP WITH TIME ZONE" if supports_time_zone else "TIMESTAMP"

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection, committing on success and rolling back on error."""
        try:
            connection = self._connect(spark)
            try:
                connection.setAutoCommit(False)
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()
        except Py4JJavaError as error:
            raise DatabaseError(error.java_exception.getMessage()) from error

    def _connect(self, spark: SparkSession) -> JavaObject:
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        # Unlike DriverManager, ServiceLoader also finds drivers in JARs passed to spark-submit.
        drivers = java.util.ServiceLoader.load(
            java.lang.Class.forName("java.sql.Driver")
        )
        for driver in drivers.iterator():
            if driver.acceptsURL(self.url):
                return driver.connect(self.url, properties)
        raise DatabaseError(
            "no JDBC library on the class path accepts the database URL"
        )


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database in the driver JVM, for experimentation."""
    system = spark._jvm.java.lang.System
    # Derby would otherwise leave a log file in the working directory.
    system.getProperties().putIfAbsent(
        "derby.stream.error.field", "java.lang.System.err"
    )
    return Database(f"jdbc:derby:memory:counts-{uuid.uuid4().hex};create=true")


class JdbcCountsTable(CountsTable):
    """JDBC-backed result table. Updates set ``last_update_date`` from the database clock.

    Rows are loaded into driver memory, so the row count is limited by ``MAX_RESULT_ROWS``.
    """

    _create_sql, _insert_sql, _select_sql = CREATE, INSERT, SELECT

    def __init__(
        self, spark: SparkSession, database: Database, name: str = "visits_count"
    ) -> None:
        if not re.fullmatch(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self._spark = spark
        self._database = database
        self._name = name
        self._max_rows = MAX_RESULT_ROWS.get(spark)

    def create(self, seed_df: DataFrame) -> None:
        if self._exists():
            self.read()  # Validate the schema; the error names the missing column.
            return
        insert_df = seed_df.select(
            "id", "scope_name", "unq_count", F.unix_micros("last_update_date")
        )
        rows = self._checked_size(insert_df.take(self._max_rows + 1))
        with self._database.transaction(self._spark) as connection:
            self._execute(connection, self._create_sql)
            for *values, updated_at_us in rows:
                self._execute(
                    connection, self._insert_sql, *values, self._instant(updated_at_us)
                )

    def apply(self, updates_df: DataFrame) -> None:
        self.deliver(updates_df)

    def deliver(self, updates_df: DataFrame) -> DataFrame:
        """Apply the updates and return ``(scope_name, rows_affected)`` for each matched scope.

        A matched row counts as affected even if it already holds a newer update.
        """
        rows_affected = Counter()
        with self._database.transaction(self._spark) as connection:
            # Match scope names here and update by ID, because many databases ignore case or
            # trailing spaces in string comparisons.
            scope_by_id = {row_id: name for row_id, name, *_ in self._rows(connection)}
            latest_by_scope = self._to_write(
                updates_df.where(_matches_scopes(scope_by_id.values()))
            )
            for row_id, scope_name in sorted(scope_by_id.items()):
                if scope_name in latest_by_scope:
                    self._update(connection, row_id, *latest_by_scope[scope_name])
                    rows_affected[scope_name] += 1
        log.info("rows matched in %s: %s", self._name, dict(rows_affected))
        return self._frame(
            list(rows_affected.items()), "scope_name STRING, rows_affected BIGINT"
        )

    def read(self) -> DataFrame:
        with self._database.transaction(self._spark) as connection:
            return self._frame(self._rows(connection), COUNTS_SCHEMA)

    def _exists(self) -> bool:
        try:
            with self._database.transaction(self._spark) as connection:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {self._name} WHERE 1 = 0"
                )
        except DatabaseError:
            # Errors other than a missing table will resurface on CREATE TABLE.
            return False
        return True

    def _rows(self, connection: JavaObject) -> list[tuple]:
        statement = connection.createStatement()
        statement.setMaxRows(self._max_rows + 1)
        result = statement.executeQuery(self._select_sql.format(table=self._name))
        rows = []
        while result.next():
            timestamps = [
                _to_epoch_micros(result.getTimestamp(column)) for column in (4, 5)
            ]
            rows.append(
                (result.getLong(1), result.getString(2), result.getLong(3), *timestamps)
            )
        return self._checked_size(rows)

    def _checked_size(self, rows: list) -> list:
        if len(rows) > self._max_rows:
            raise ValueError(
                f"the result table has more rows than {MAX_RESULT_ROWS.name} allows"
            )
        return rows

    def _to_write(self, updates_df: DataFrame) -> dict[str, list[int]]:
        return _collect_by_scope(_get_latest_updates(updates_df))

    def _update(
        self,
        connection: JavaObject,
        row_id: int,
        count: int,
        window_end_us: int,
        computed_at_us: int,
        update_id: int,
    ) -> None:
        window_end = self._instant(window_end_us)
        computed_at = self._instant(computed_at_us)
        staleness_params = (window_end, window_end, computed_at, computed_at, update_id)
        self._execute(
            connection,
            UPDATE,
            count,
            window_end,
            computed_at,
            update_id,
            row_id,
            *staleness_params,
        )

    def _execute(self, connection: JavaObject, template: str, *values: object) -> int:
        sql = template.format(table=self._name, instant=self._database.instant_type)
        statement = connection.prepareStatement(sql)
        for position, value in enumerate(values, start=1):
            statement.setObject(position, value)
        return statement.executeUpdate()

    def _instant(self, micros: int) -> JavaObject:
        seconds, fraction = divmod(micros, 1_000_000)
        timestamp = self._spark._jvm.java.sql.Timestamp(seconds * 1000)
        timestamp.setNanos(fraction * 1000)
        return timestamp

    def _frame(self, rows: list[tuple], ddl: str) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return self._spark.createDataFrame(pa.Table.from_pylist(records, schema))


class PlainCountsTable(JdbcCountsTable):
    """Result table that keeps the legacy ``id, scope, unq_count, last_update_date`` schema.

    The schema has no update metadata, so that is stored under ``folder`` and ``window_end`` reads
    as null. Updates whose count overflows 32 bits are skipped, logged and written to a dead-letter
    table; the remaining updates are still applied.
    """

    _create_sql, _insert_sql, _select_sql = PLAIN_CREATE, PLAIN_INSERT, PLAIN_SELECT

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        folder: str,
        name: str = "visits_count",
    ) -> None:
        super().__init__(spark, database, name)
        self._shown = SnapshotTable(spark, f"{folder}/shown", COUNT_UPDATES.schema)
        self._failed = AppendTable(spark, f"{folder}/failed", COUNT_UPDATES.schema)

    def failed_updates(self) -> DataFrame:
        """Return the distinct updates that matched a row but overflowed the count column."""
        return self._failed.read().distinct()

    def _to_write(self, updates_df: DataFrame) -> dict[str, list[int]]:
        updates_df = updates_df.to(self._shown.no_rows().schema)
        fits_int32 = F.col("unq_count").try_cast("int").isNotNull()
        if failed_count := updates_df.where(~fits_int32).count():
            log.error(
                "%d updates do not fit the count column of %s", failed_count, self._name
            )
            self._failed.append(updates_df.where(~fits_int32), uuid.uuid4().hex)
        # Collect once (one row per scope), since timestamps may change on each evaluation.
        candidates_df = self._spark.createDataFrame(
            _get_latest_updates(updates_df.where(fits_int32)).toArrow()
        )
        # Save state first: a batch replayed after a crash matches its own updates and applies them.
        self._shown.publish(
            _get_latest_updates(self._shown.read().unionByName(candidates_df))
        )
        return _collect_by_scope(
            self._shown.read().join(candidates_df, candidates_df.columns, "left_semi")
        )

    def _update(self, connection: JavaObject, row_id: int, count: int, *_: int) -> None:
        self._execute(connection, PLAIN_UPDATE, count, row_id)


def _matches_scopes(scope_names: Iterable[str]) -> Column:
    return F.col("scope_name").isin(*set(scope_names))


def _get_latest_updates(updates_df: DataFrame) -> DataFrame:
    latest_update = F.max(F.struct(*UPDATE_ORDER, "unq_count")).alias("newest")
    return (
        updates_df.groupBy("scope_name")
        .agg(latest_update)
        .select("scope_name", "newest.*")
    )


def _collect_by_scope(latest_df: DataFrame) -> dict[str, list[int]]:
    """Map each scope name to ``[unq_count, window_end_us, computed_at_us, update_id]``."""
    timestamp_columns = F.unix_micros("window_end"), F.unix_micros("computed_at")
    rows = latest_df.select(
        "scope_name", "unq_count", *timestamp_columns, "update_id"
    ).collect()
    return {scope_name: values for scope_name, *values in rows}


def _to_epoch_micros(timestamp: JavaObject | None) -> int | None:
    if timestamp is None:
        return None
    return timestamp.getTime() // 1000 * 1_000_000 + timestamp.getNanos() // 1000
