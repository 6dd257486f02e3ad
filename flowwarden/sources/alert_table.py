"""The append-only alert table, backed by a relational database if one is configured and by Parquet otherwise."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from flowwarden.functions.times import from_instant
from flowwarden.schema import (
    ALERT_COLUMNS,
    ALERT_KEY,
    ALERT_SCHEMA,
    STORED_ALERT_SCHEMA,
)
from flowwarden.session import runs_in_one_process
from flowwarden.settings import ConfigurationError, Settings
from flowwarden.sources.alert_store import AlertStore, AlertFilter
from flowwarden.sources.batch_log import BatchId, BatchLog
from flowwarden.sources.filesystem import join, qualify_path

_MAX_CONNECTIONS = 8
_IDS_PER_PARTITION = 1 << 33
_INDEXES = {
    "window": "window_start, window_end",
    "attack": "rule_attack_name",
    "hosts": "src_ip, dst_ip",
}


def has_required_values() -> Column:
    """Return a predicate that is true when an alert has a value in every non-nullable column."""
    return expr(
        " AND ".join(
            f"{field.name} IS NOT NULL" for field in ALERT_SCHEMA if not field.nullable
        )
    )


class AlertTable(ABC):
    """Stores a serial ``id``, the 19 alert columns and an ``inserted_at`` timestamp, in that order."""

    def __init__(self, spark: SparkSession, rejects_path: str) -> None:
        self._spark = spark
        self.rejects = BatchLog(spark, rejects_path, ALERT_SCHEMA)

    def append(self, alerts_df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch idempotently. Invalid alerts go to ``rejects``; an empty batch writes nothing.

        The input is evaluated several times, so it should come from a table or a checkpoint.
        """
        validity_flags = {
            is_valid
            for (is_valid,) in alerts_df.select(has_required_values())
            .distinct()
            .collect()
        }
        if False in validity_flags:
            self.rejects.append(
                alerts_df.filter(~has_required_values()).select(*ALERT_COLUMNS),
                batch_id,
            )
        if True in validity_flags:
            self._insert(
                alerts_df.filter(has_required_values()).select(*ALERT_COLUMNS), batch_id
            )

    @abstractmethod
    def _insert(self, alerts_df: DataFrame, batch_id: BatchId) -> None:
        """Insert valid alerts unless the batch is already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all stored alerts."""

    def look_up(self, alert_filter: AlertFilter) -> DataFrame:
        """Return the stored alerts that match the filter."""
        return alert_filter.filter(self.read())


class FileAlertTable(AlertTable):
    """Alert table backed by a Parquet ``AlertStore``."""

    def __init__(self, spark: SparkSession, path: str, rejects_path: str) -> None:
        super().__init__(spark, rejects_path)
        self._store = AlertStore(spark, path)
        self._last_id: int | None = None

    def _insert(self, alerts_df: DataFrame, batch_id: BatchId) -> None:
        if self._store.holds(batch_id):
            return
        # Invalidate the cached last id until the batch commits, so that it is reloaded after a failure.
        last_id, self._last_id = self._last_id or self._store.last_id(), None
        # The input is already materialized, so each partition can assign its own ids from a cumulative offset.
        row_counts = dict(alerts_df.groupBy(spark_partition_id()).count().collect())
        id_offsets = list(
            accumulate(
                (row_counts.get(i, 0) for i in range(max(row_counts) + 1)),
                initial=last_id,
            )
        )
        row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
        alert_id = get(lit(id_offsets), spark_partition_id()) + row_index + 1
        numbered_df = alerts_df.withColumns(
            {"id": alert_id, "inserted_at": from_instant(current_timestamp())}
        )
        self._store.append(numbered_df, batch_id)
        self._last_id = id_offsets[-1]

    def read(self) -> DataFrame:
        return self._store.read()

    def look_up(self, alert_filter: AlertFilter) -> DataFrame:
        return self._store.look_up(alert_filter)


@dataclass(frozen=True)
class Dialect:
    """Database-specific JDBC driver class and SQL column types."""

    jdbc_class: str
    text: str
    instant: str


DIALECTS = {
    "postgresql": Dialect("org.postgresql.Driver", "TEXT", "TIMESTAMP WITH TIME ZONE"),
    "derby": Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver", "VARCHAR(32672)", "TIMESTAMP"
    ),
}


def build_table_ddl(table: str, dialect: Dialect) -> dict[str, list[str]]:
    """Return the DDL for the alert table and its staging and batch-tracking tables, keyed by table name."""
    sql_types = {
        "timestamp_ntz": "TIMESTAMP",
        "string": dialect.text,
        "int": "INTEGER",
        "bigint": "BIGINT",
    }
    column_defs = ", ".join(
        f"{field.name} {sql_types[field.dataType.simpleString()]}{'' if field.nullable else ' NOT NULL'}"
        for field in ALERT_SCHEMA
    )
    return {
        table: [
            f"CREATE TABLE {table} (id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, {column_defs}, "
            f"inserted_at {dialect.instant} DEFAULT CURRENT_TIMESTAMP NOT NULL)",
            *(
                f"CREATE INDEX {table}_by_{suffix} ON {table} ({keys})"
                for suffix, keys in _INDEXES.items()
            ),
        ],
        f"{table}_staging": [
            f"CREATE TABLE {table}_staging ({column_defs}, delivery VARCHAR(32) NOT NULL, key_hash BIGINT NOT NULL)"
        ],
        f"{table}_batches": [
            f"CREATE TABLE {table}_batches (writer VARCHAR(200) NOT NULL, batch_no BIGINT NOT NULL, "
            "PRIMARY KEY (writer, batch_no))"
        ],
    }


class JdbcAlertTable(AlertTable):
    """Alert table backed by PostgreSQL or Derby, created with its indexes if it does not exist.

    Tasks write to a staging table, where a retried task can leave duplicate rows. A single transaction then
    inserts the deduplicated rows into the alert table and records the batch, so each alert is stored exactly once.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, rejects_path: str
    ) -> None:
        super().__init__(spark, rejects_path)
        dialect = DIALECTS.get(settings.db_url.removeprefix("jdbc:").partition(":")[0])
        if dialect is None:
            raise ConfigurationError(
                f"db_url must be a JDBC URL for one of: {', '.join(DIALECTS)}"
            )
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", settings.db_table):
            raise ConfigurationError(
                f"db_table must be a plain SQL name, not {settings.db_table!r}"
            )
        self._url = settings.db_url
        self._name = settings.db_table
        options = {
            "driver": dialect.jdbc_class,
            "user": settings.db_user,
            "password": settings.db_password,
        }
        self._options = {
            key: value for key, value in options.items() if value is not None
        }

        with self._transaction() as connection:
            for table, statements in build_table_ddl(self._name, dialect).items():
                if not _table_exists(connection, table):
                    for statement in statements:
                        _execute(connection, statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for key in self._options.keys() & {"user", "password"}:
            properties.setProperty(key, self._options[key])
        # Unlike java.sql.DriverManager, the context class loader also sees jars added with --packages.
        driver_class = (
            jvm.java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self._options["driver"])
        )
        with closing(
            driver_class.newInstance().connect(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _insert(self, alerts_df: DataFrame, batch_id: BatchId) -> None:
        staging_table = f"{self._name}_staging"
        batch_table = f"{self._name}_batches"
        batch_hash = hashlib.sha256(repr(tuple(batch_id)).encode()).hexdigest()[:32]
        columns = ", ".join(ALERT_COLUMNS)
        from_clause = f"FROM {staging_table} WHERE delivery = ?"
        with self._transaction() as connection:
            if _execute(
                connection,
                f"SELECT COUNT(*) FROM {batch_table} WHERE writer = ? AND batch_no = ?",
                *batch_id,
            ):
                return
            # A failed attempt may have left this batch partially staged.
            _execute(connection, f"DELETE {from_clause}", batch_hash)
        options = self._options | {"numPartitions": str(_MAX_CONNECTIONS)}
        # The key hash distinguishes addresses that differ only in trailing spaces, which a database may ignore.
        metadata_columns = {
            "delivery": lit(batch_hash),
            "key_hash": xxhash64(*ALERT_KEY),
        }
        alerts_df.withColumns(metadata_columns).write.jdbc(
            self._url, staging_table, "append", options
        )
        with self._transaction() as connection:
            dedup_query = f"SELECT {columns} FROM (SELECT DISTINCT {columns}, key_hash {from_clause}) AS alerts"
            _execute(connection, f"INSERT INTO {batch_table} VALUES (?, ?)", *batch_id)
            _execute(
                connection,
                f"INSERT INTO {self._name} ({columns}) {dedup_query}",
                batch_hash,
            )
            _execute(connection, f"DELETE {from_clause}", batch_hash)

    def read(self) -> DataFrame:
        with self._transaction() as connection:
            min_id, max_id = (
                _execute(connection, f"SELECT {agg}(id) FROM {self._name}")
                for agg in ("MIN", "MAX")
            )
        alerts_df = self._spark.read.jdbc(
            self._url,
            self._name,
            column="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=min(_MAX_CONNECTIONS, max_id + 1 - min_id),
            properties=self._options
            | {"preferTimestampNTZ": "true", "fetchsize": "10000"},
        )
        alerts_df = alerts_df.toDF(*(name.lower() for name in alerts_df.columns))
        if isinstance(alerts_df.schema["inserted_at"].dataType, TimestampType):
            alerts_df = alerts_df.withColumn(
                "inserted_at", from_instant(col("inserted_at"))
            )
        return alerts_df.select(*STORED_ALERT_SCHEMA.names)


def _execute(connection, sql: str, *parameters: str | int) -> int | None:
    """Execute a SQL statement. A query must produce a single integer, which is returned (0 for NULL)."""
    with closing(connection.prepareStatement(sql)) as statement:
        for position, parameter in enumerate(parameters, 1):
            statement.setObject(position, parameter)
        if not statement.execute():
            return None
        result_set = statement.getResultSet()
        result_set.next()
        return result_set.getLong(1)


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    # getTables treats the name as a LIKE pattern, in which an underscore matches any character.
    with closing(
        metadata.getTables(None, connection.getSchema(), name, None)
    ) as matches:
        while matches.next():
            if matches.getString("TABLE_NAME") == name:
                return True
    return False


def open_alert_table(spark: SparkSession, settings: Settings) -> AlertTable:
    """Open the configured alert table, creating it if it does not exist."""
    table_path = join(settings.tables_dir, settings.db_table)
    if settings.db_url:
        return JdbcAlertTable(spark, settings, f"{table_path}_rejected")
    return FileAlertTable(spark, table_path, f"{table_path}_rejected")


def with_embedded_database(spark: SparkSession, settings: Settings) -> Settings:
    """In local mode, fall back to the embedded Derby bundled with Spark if no database is configured.

    It needs no server and stores its files in ``database`` alongside the other tables. Only one process can open it.
    """
    db_location = urlsplit(qualify_path(spark, join(settings.tables_dir, "database")))
    if (
        settings.db_url
        or not runs_in_one_process(spark)
        or db_location.scheme != "file"
    ):
        return settings
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return replace(
        settings,
        db_url=f"jdbc:derby:{unquote(db_location.path)};create=true",
        db_user=None,
        db_password=None,
    )
