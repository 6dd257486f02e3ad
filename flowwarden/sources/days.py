"""Split a DataFrame into daily batches."""

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from flowwarden.functions.times import timestamp_literal
from flowwarden.sources.filesystem import join
from flowwarden.workspace import scratch_folder

# Writing a copy of a table costs about as much as this many scans.
_SCANS_PER_COPY = 5


def _filter_date_range(
    df: DataFrame, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.max)
    return df.filter(
        col(time_column).between(timestamp_literal(start), timestamp_literal(end))
    )


def split_by_day(
    df: DataFrame, time_column: str, days: Sequence[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(day, DataFrame)`` pairs that stay readable until the iteration ends. Every day must have rows.

    For a few days, filter the input directly. For more, write one date-partitioned copy to avoid a scan per day.
    """
    if len(days) <= _SCANS_PER_COPY:
        yield from (
            (day, _filter_date_range(df, time_column, day, day)) for day in days
        )
        return
    spark = df.sparkSession
    with scratch_folder(spark, "days") as temp_dir:
        dated_df = _filter_date_range(df, time_column, min(days), max(days)).withColumn(
            "day", to_date(time_column)
        )
        dated_df.write.partitionBy("day").parquet(temp_dir)
        for day in days:
            yield day, spark.read.schema(df.schema).parquet(
                join(temp_dir, f"day={day}")
            )
