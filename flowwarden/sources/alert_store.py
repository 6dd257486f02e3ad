"""Append-only Parquet alert store with an index for partition pruning on lookups.

Each batch is a directory partitioned by ``alert_date``, the UTC date of the window start. It also contains its own
index entries, so a single rename commits both data and index. A batch never modifies another batch's files.
"""

from datetime import datetime
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, to_date

from flowwarden.functions.times import timestamp_literal
from flowwarden.operators.alert_log import filter_by_time_range
from flowwarden.schema import STORED_ALERT_SCHEMA
from flowwarden.sources import filesystem
from flowwarden.sources.batch_log import BatchId, BatchLog
from flowwarden.sources.filesystem import ManagedFolder, join
from flowwarden.sources.tables import create_literal_table, write_table
from flowwarden.workspace import generate_run_name

# The leading underscore hides the index from readers of the alert data.
_INDEX_PATH = "_directory/entries"
_INDEX_KEY = ("alert_date", "rule_attack_name", "src_ip", "dst_ip")
_INDEX_SCHEMA = (
    "alert_date date, rule_attack_name string, src_ip string, dst_ip string, row_count bigint, first_id bigint, "
    "last_id bigint, first_window_start timestamp_ntz, last_window_end timestamp_ntz, batch_name string"
)


class AlertFilter(NamedTuple):
    """Filter by time range (containing the whole window), attack, source and destination. None matches any value."""

    start: datetime | None = None
    end: datetime | None = None
    rule_attack_name: str | None = None
    src_ip: str | None = None
    dst_ip: str | None = None

    def _named(self, df: DataFrame) -> DataFrame:
        for column in _INDEX_KEY[1:]:
            if (value := getattr(self, column)) is not None:
                df = df.filter(col(column) == value)
        return df

    def filter(self, alerts_df: DataFrame) -> DataFrame:
        """Return the alerts that match this filter."""
        return filter_by_time_range(self._named(alerts_df), self.start, self.end)

    def possible(self, index_df: DataFrame) -> DataFrame:
        """Return the index entries that may refer to matching alerts."""
        if self.start:
            index_df = index_df.filter(col("alert_date") >= self.start.date())
        if self.end:
            index_df = index_df.filter(
                col("first_window_start") <= timestamp_literal(self.end)
            )
        return self._named(index_df)


def _with_alert_date(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.select(
        *STORED_ALERT_SCHEMA.names, to_date("window_start").alias("alert_date")
    )


def _build_index_entries(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.groupBy(
        *_INDEX_KEY, "batch", col("batch").alias("batch_name")
    ).agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
    )


class AlertStore:
    """Stores alerts with all 21 columns. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._log = BatchLog(spark, path, STORED_ALERT_SCHEMA)

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch has been committed."""
        return self._log.holds(batch_id)

    def append(self, alerts_df: DataFrame, batch_id: BatchId) -> None:
        """Append alerts whose ids are new, unless the batch is already committed."""
        if not self.holds(batch_id):
            self._publish(
                _with_alert_date(alerts_df).withColumn("batch", lit(batch_id.name))
            )

    def append_daily(self, log_df: DataFrame) -> None:
        """Append one batch per UTC date of ``inserted_at``, oldest first, skipping ids that are already stored."""
        log_df = _with_alert_date(log_df)
        existing_df = self._read_entries(
            self._all_entries().join(
                log_df.select("alert_date").distinct(), "alert_date"
            )
        )
        batch_name = concat(
            to_date("inserted_at").cast("string"), lit(f"-{generate_run_name()}")
        )
        self._publish(
            log_df.join(existing_df, "id", "anti").withColumn("batch", batch_name)
        )

    def _publish(self, df: DataFrame) -> None:
        """Write all batches and their index entries to a hidden staging directory, then commit each batch in turn."""
        with ManagedFolder(self._spark, self._path, "_draft") as staging_dir:
            data_dir = join(staging_dir, "rows")
            index_dir = join(staging_dir, "entries")
            staged_df = write_table(
                df.hint("rebalance", "batch", "alert_date"),
                data_dir,
                ["batch", "alert_date"],
            )
            _build_index_entries(staged_df).write.partitionBy("batch").parquet(
                index_dir
            )
            for name in filesystem.list_names(self._spark, data_dir):
                filesystem.make_folder(
                    self._spark,
                    dirname(batch_index_dir := join(data_dir, name, _INDEX_PATH)),
                )
                filesystem.publish(self._spark, join(index_dir, name), batch_index_dir)
                filesystem.publish(
                    self._spark, join(data_dir, name), join(self._path, name)
                )

    def _all_entries(self) -> DataFrame:
        paths = [
            join(self._path, name, _INDEX_PATH)
            for name in filesystem.list_names(self._spark, self._path)
        ]
        return (
            self._spark.read.schema(_INDEX_SCHEMA).parquet(*paths)
            if paths
            else create_literal_table(self._spark, [], _INDEX_SCHEMA)
        )

    def _read_entries(self, index_df: DataFrame) -> DataFrame:
        partitions = index_df.select("batch_name", "alert_date").distinct().collect()
        paths = [
            join(self._path, f"batch={batch_name}", f"alert_date={date}")
            for batch_name, date in partitions
        ]
        if not paths:
            return create_literal_table(self._spark, [], STORED_ALERT_SCHEMA)
        return self._spark.read.schema(STORED_ALERT_SCHEMA).parquet(*paths)

    def directory(self) -> DataFrame:
        """Return the merged index: row count, id range and window range per date, attack and host pair."""
        return (
            self._all_entries()
            .groupBy(*_INDEX_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("first_id").alias("first_id"),
                F.max("last_id").alias("last_id"),
                F.min("first_window_start").alias("first_window_start"),
                F.max("last_window_end").alias("last_window_end"),
            )
        )

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 if the store is empty. Reads only the index."""
        return self._all_entries().agg(F.max("last_id")).first()[0] or 0

    def look_up(self, alert_filter: AlertFilter) -> DataFrame:
        """Return the matching alerts, using the index to prune batch and date partitions."""
        return alert_filter.filter(
            self._read_entries(alert_filter.possible(self._all_entries()))
        )

    def read(self) -> DataFrame:
        """Return all stored alerts."""
        return self._log.read().drop("alert_date")
