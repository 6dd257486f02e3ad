"""Skew-resistant joins and window computations for data with hot keys.

Attack traffic is inherently skewed: a single flood can account for most of a table. A plain window or
join sends all rows of a key to one task. These operators give the same results without doing so.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from flowwarden.functions.numbers import zero_if_null, total
from flowwarden.workspace import checkpoint

ROWS_PER_SALT = 100_000
# Salt only the largest groups to bound the broadcast size. Any other group has under 1/10,000 of the rows.
_MAX_SALTED_GROUPS = 10_000
_MAX_SALTS = 100_000
_BROADCAST_BYTES = 16 * 1024 * 1024


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: Column | str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to ``groups``, which has one row per key, salting the hot keys.

    ``size`` names the column of ``groups`` that holds each group's row count. Large groups are salted with a
    hash of the rows' ``spread_by``; small groups are neither split nor replicated.
    """
    required_salts = least(ceil(col(size) / rows_per_salt), lit(_MAX_SALTS))
    hot_keys = broadcast(
        groups.filter(col(size) > rows_per_salt)
        .select(*keys, required_salts.alias("_salts"))
        .orderBy(desc("_salts"), *keys)
        .limit(_MAX_SALTED_GROUPS)
    )
    salt_count = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    return (
        with_salt(rows, pmod(xxhash64(spread_by), salt_count))
        .join(
            with_salt(groups, explode(sequence(lit(0), salt_count - 1))),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to estimate its size, and return whether it is within the broadcast threshold."""
    (size_bytes,) = table.agg(total(octet_length(to_json(struct("*"))))).first()
    return size_bytes <= _BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) to a lookup table that has one row per key.

    Measures the lookup table and broadcasts it if it is small. Otherwise counts rows per key and uses a salted join.
    """
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), key, how)
    else:
        groups = checkpoint(
            lookup.join(rows.groupBy(key).agg(count("*").alias("_rows")), key)
        )
        joined = salted_join(
            rows, groups, [key], size="_rows", spread_by=spark_partition_id(), how=how
        )
    return joined.select(*rows.columns, *lookup.drop(key).columns)


def _partition_by_range(
    rows: DataFrame, order: Sequence[Column | str], ranges: int | None
) -> DataFrame:
    """Split the rows into range partitions of roughly equal size, and add the partition id as ``_range``.

    Boundaries come from a random sample, so the result is checkpointed to give all consumers the same partitions.
    """
    partitioned = (
        rows.repartitionByRange(ranges, *order)
        if ranges
        else rows.repartitionByRange(*order)
    )
    return checkpoint(partitioned.withColumn("_range", spark_partition_id()))


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition by range id, as a window's hash partitioning would give some tasks several ranges and others none."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    *,
    count_as: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``. Without keys, all rows form one group.

    Rows are numbered within each range partition, then offset by the group's row count in preceding partitions.
    ``count_as`` names an optional output column for the group's total row count.
    """
    partitioned = _partition_by_range(rows, [*keys, *order], ranges).withColumn(
        "_group", struct(lit(0), *keys)
    )
    group_window = Window.partitionBy("_group")
    # Only a partition's first and last groups can cross its boundaries, so at most two rows per partition are broadcast.
    group_offsets = (
        partitioned.groupBy("_range", "_group")
        .agg(count("*").alias("_here"))
        .withColumns(
            {
                "_before": F.sum("_here").over(
                    group_window.orderBy("_range").rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
                "_overall": F.sum("_here").over(group_window),
            }
        )
        .filter(col("_overall") > col("_here"))
    )
    partition_window = Window.partitionBy("_range", *keys)
    new_columns = [
        (
            zero_if_null("_before")
            + row_number().over(partition_window.orderBy(*order))
        ).alias(output_col)
    ]
    if count_as:
        new_columns.append(
            coalesce("_overall", count("*").over(partition_window)).alias(count_as)
        )
    with_offsets = _repartition_by_range_id(partitioned).join(
        broadcast(group_offsets), ["_range", "_group"], "left"
    )
    return with_offsets.select(*rows.columns, *new_columns)


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Add the last non-null ``value_col`` among the preceding rows of the same group, like ``lag`` ignoring nulls.

    ``order`` must be unique within a group. If a row's range partition has no preceding value, the last value
    is carried forward from earlier partitions.
    """
    partitioned = _partition_by_range(rows, [*keys, *order], ranges)
    entry = struct(struct(*keys).alias("group"), *order, col(value_col).alias("value"))
    last_entries = partitioned.groupBy("_range").agg(
        F.max(when(col(value_col).isNotNull(), entry)).alias("entry")
    )
    # One row per partition is small enough for an unpartitioned window and a broadcast.
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_entries = last_entries.select(
        "_range", F.max("entry").over(preceding_ranges).alias("_carried")
    )

    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = coalesce(
        last(value_col, ignorenulls=True).over(preceding_rows),
        when(col("_carried.group") == struct(*keys), col("_carried.value")),
    )
    return (
        _repartition_by_range_id(partitioned)
        .join(broadcast(carried_entries), "_range")
        .select(*rows.columns, previous_value.alias(output_col))
    )
