"""A time-partitioned Parquet table with atomic partition overwrites.

Overwriting partitions in place can lose data or leave a batch partially applied if the job fails mid-write.
Instead, new rows are written to a new directory, and a JSON manifest then records each partition's directory and
the committed batches. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, to_date
from pyspark.sql.types import StructType

from flowwarden.functions.times import DAY_SECONDS, period_index
from flowwarden.sources import filesystem
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.days import split_by_day
from flowwarden.sources.filesystem import ManagedFolder, join
from flowwarden.sources.tables import create_literal_table

# Takes the existing rows of the affected partitions and a batch's rows, and returns those partitions' new contents.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A table partitioned by epoch-aligned periods of ``time_column``. Only affected partitions are rewritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        period_seconds: int = DAY_SECONDS,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._period_seconds = period_seconds
        self._data = join(path, "data")
        self._versions = join(path, "versions")
        self._written: list[ManagedFolder] = []
        versions = filesystem.list_names(spark, self._versions)
        self._state = {"version": 0, "folders": {}, "batches": {}, "merged_ids": {}}
        if versions:
            self._state = json.loads(
                filesystem.read_text(spark, join(self._versions, versions[-1]))
            )
        self.period = self.period_of(col(time_column))

    def period_of(self, timestamp: Column) -> Column:
        """Return the index of the period that contains ``timestamp``."""
        return period_index(timestamp, self._period_seconds)

    def _version_file(self, version: int) -> str:
        return join(self._versions, f"{version:012d}.json")

    def _latest(self) -> dict:
        while filesystem.exists(
            self._spark, next_manifest := self._version_file(self._state["version"] + 1)
        ):
            self._state = json.loads(filesystem.read_text(self._spark, next_manifest))
        return self._state

    def periods(self) -> list[int]:
        """Return the non-empty periods in ascending order."""
        return sorted(map(int, self._latest()["folders"]))

    def periods_in(self, rows: DataFrame) -> list[int]:
        """Return the distinct periods in ``rows``."""
        return [period for (period,) in rows.select(self.period).distinct().collect()]

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        last_committed = self._latest()["batches"].get(batch.writer)
        return last_committed is not None and last_committed >= batch.number

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to ``periods``."""
        folders = self._latest()["folders"]
        selected_periods = (
            folders if periods is None else folders.keys() & map(str, periods)
        )
        paths = [
            join(self._data, folders[period], f"period={period}")
            for period in sorted(selected_periods)
        ]
        if not paths:
            return create_literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self, periods: Iterable[int], rows: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``periods``."""
        self._replace(
            periods, rows, batches={batch.writer: batch.number} if batch else {}
        )

    def _replace(
        self, periods: Iterable[int], rows: DataFrame, **commit_metadata: dict
    ) -> None:
        prev_state = self._latest()
        folder = ManagedFolder(self._spark, self._data, "rows")
        self._written.append(folder)
        # Rebalance so that small partitions are written as one file while large ones are still split.
        rebalanced = rows.withColumn("period", self.period).hint("rebalance", "period")
        rebalanced.write.partitionBy("period").parquet(folder.path)

        replaced = set(map(str, periods))
        folders = {
            period: name
            for period, name in prev_state["folders"].items()
            if period not in replaced
        }
        for name in filesystem.list_names(self._spark, folder.path):
            folders[name.removeprefix("period=")] = folder.name
        metadata = {
            key: prev_state[key] | entries for key, entries in commit_metadata.items()
        }
        self._commit(
            prev_state
            | metadata
            | {"version": prev_state["version"] + 1, "folders": folders},
            folder.name,
        )
        self._remove_own_folders_except(
            {*folders.values(), *prev_state["folders"].values()}
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Combine,
        batch: BatchId,
        periods: list[int] | None = None,
    ) -> None:
        """Merge a batch into the affected partitions, unless it has already been committed."""
        if self.holds(batch):
            return
        periods = periods or self.periods_in(rows)
        if periods:
            self.replace(periods, combine(self.read(periods), rows), batch)

    def merge_daily(
        self, rows: DataFrame, key: str, arrival_column: str, combine: Combine
    ) -> None:
        """Merge the rows as one batch per UTC day of ``arrival_column``, oldest first.

        Each commit also records the unique ``key`` of every merged row. Redelivered rows are deduplicated against
        these keys, so a day's data may be split across any number of calls, in any order.
        """
        day = to_date(arrival_column).alias("day")
        merged_ids = self._latest()["merged_ids"]
        if merged_ids:
            days = [str(date) for (date,) in rows.select(day).distinct().collect()]
            if paths := [
                join(self._data, name)
                for date in days
                for name in merged_ids.get(date, ())
            ]:
                rows = rows.join(self._spark.read.parquet(*paths), key, "anti").select(
                    *rows.columns
                )
        periods = dict(rows.groupBy(day).agg(collect_set(self.period)).collect())
        if not periods:
            return
        ids_dir = ManagedFolder(self._spark, self._data, "ids")
        rows.select(key, day).hint("rebalance", "day").write.partitionBy("day").parquet(
            ids_dir.path
        )
        for date, daily_rows in split_by_day(rows, arrival_column, sorted(periods)):
            id_paths = {
                str(date): [
                    *merged_ids.get(str(date), ()),
                    join(ids_dir.name, f"day={date}"),
                ]
            }
            self._replace(
                periods[date],
                combine(self.read(periods[date]), daily_rows),
                merged_ids=id_paths,
            )

    def _commit(self, state: dict, staging_name: str) -> None:
        staging_path = join(self._versions, f"_{staging_name}")
        filesystem.write_text(
            self._spark, staging_path, json.dumps(state, sort_keys=True)
        )
        filesystem.publish(
            self._spark, staging_path, self._version_file(state["version"])
        )
        self._state = state

    def _remove_own_folders_except(self, referenced: set[str]) -> None:
        """Delete unreferenced directories written by this run. The previous version is kept for active readers."""
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)
