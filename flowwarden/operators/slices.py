"""Pre-aggregate each conversation's packets by direction and *slice*, an interval too short to contain a timeout.

A single conversation may carry most of the traffic, so its packets are never shuffled to one task. Its slice
count is bounded by duration rather than traffic volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, last, lit, sequence, when

from flowwarden.functions.numbers import floor_divide, zero_if_null
from flowwarden.functions.times import MICROS, epoch_micros
from flowwarden.operators.flow_features import (
    BULK_GAP_SECONDS,
    BULK_PACKETS,
    IDLE_SECONDS,
    Family,
    PartialAggregate,
)

_LONGEST_SLICE_SECONDS = 120
_SLICES_PER_BUCKET = 4

_PARTIALS = {
    "packets": PartialAggregate("sum", "1"),
    "bytes": PartialAggregate("sum", "length"),
    "first": PartialAggregate("min", "micros"),
    "last": PartialAggregate("max", "micros"),
    "packet_id": PartialAggregate("earliest", "packet_id"),
}
_DATA_PARTIALS = {
    "data_packets": PartialAggregate("sum", "int(payload_len > 0)"),
    "data_bytes": PartialAggregate("sum", "if(payload_len > 0, payload_len, NULL)"),
    "data_packet_id": PartialAggregate("min", "if(payload_len > 0, packet_id, NULL)"),
}
_GAP_PARTIALS = {
    f"{gap}_{name}": partial
    for gap in ("gap", "side_gap")
    for name, partial in {
        "min": PartialAggregate("min", f"if(packets > 1, 0, {gap})"),
        "max": PartialAggregate("max", gap),
        "squares": PartialAggregate("sum", f"{gap} * {gap}"),
    }.items()
}
# The row at which a run reaches the bulk threshold contributes the run's totals. Later rows add only their own values.
_BULK_PARTIALS = {
    name: PartialAggregate(
        "sum",
        f"CASE WHEN was_bulk THEN {increment} WHEN run_packets >= {BULK_PACKETS} THEN {run_total} END",
    )
    for name, (run_total, increment) in {
        "bulk_count": ("1", "0"),
        "bulk_packets": ("run_packets", "data_packets"),
        "bulk_bytes": ("run_bytes", "data_bytes"),
        "bulk_micros": ("run_micros", "data_gap"),
    }.items()
}
# Encode (time, id) as one order-preserving number. Unlike a struct, it avoids a sort-based aggregation.
_PACKET_SORT_KEY = "CAST(micros AS decimal(18, 0)) * 20000000000000000000BD + packet_id"


def summarise_slices(
    packets: DataFrame,
    keys: Sequence[str],
    features: Family,
    timeout_seconds: int | None,
) -> DataFrame:
    """Compute the features' partial aggregates per conversation (``keys``), ``slice`` and direction (``from_a``)."""
    needs_order = features.needs_gaps or features.needs_bulks
    max_slice_seconds = (
        IDLE_SECONDS
        if needs_order or features.needs_idle_periods
        else _LONGEST_SLICE_SECONDS
    )
    slice_micros = min(max_slice_seconds, timeout_seconds or max_slice_seconds) * MICROS
    group_keys = [*keys, "slice", "from_a"]
    packets = packets.withColumn("micros", epoch_micros(col("ts")))
    packets = packets.withColumn("slice", floor_divide(col("micros"), slice_micros))
    partials = {**_PARTIALS, **features.partials}
    if not needs_order:
        return _merge_partials(
            packets.withColumn("place", expr(_PACKET_SORT_KEY)),
            group_keys,
            partials,
            order="place",
        )

    # Aggregating by timestamp first bounds the number of rows to sort, even under a flood of duplicate packets.
    per_timestamp = _merge_partials(
        packets, [*group_keys, "micros"], partials | _DATA_PARTIALS, order="packet_id"
    )
    partials = {
        name: PartialAggregate(partial.merge, name)
        for name, partial in partials.items()
    }
    # A lookback of a few seconds is enough to tell whether a run has reached the bulk threshold at a given packet.
    lookback_micros = (
        BULK_PACKETS * BULK_GAP_SECONDS * MICROS if features.needs_bulks else 0
    )
    per_timestamp = _assign_time_buckets(
        per_timestamp, slice_micros * _SLICES_PER_BUCKET, lookback_micros
    )
    order = ["micros", "data_packet_id"] if features.needs_bulks else ["micros"]
    ordered_window = Window.partitionBy(*keys, "stretch").orderBy(*order)
    if features.needs_gaps:
        per_timestamp, partials = (
            _with_gaps(per_timestamp, ordered_window, slice_micros),
            partials | _GAP_PARTIALS,
        )
    if features.needs_bulks:
        per_timestamp, partials = (
            _with_runs(per_timestamp, ordered_window),
            partials | _BULK_PARTIALS,
        )
    return _merge_partials(
        per_timestamp.filter("NOT is_lead_in"),
        [*group_keys, "stretch"],
        partials,
        order="micros",
    ).drop("stretch")


def last_time_in_direction(time_col: str, ordered_window: WindowSpec) -> Column:
    """Return the maximum ``time_col`` among the preceding rows with the same direction as the current row."""
    preceding_rows = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_a = col("from_a")
    last_from_a, last_from_b = (
        F.max(when(direction, col(time_col))).over(preceding_rows)
        for direction in (from_a, ~from_a)
    )
    return when(from_a, last_from_a).otherwise(last_from_b)


def _merge_partials(
    df: DataFrame,
    keys: Sequence[str],
    partials: Mapping[str, PartialAggregate],
    order: str,
) -> DataFrame:
    def build_agg_sql(merge: str, value: str) -> str:
        return (
            f"min_by({value}, {order})" if merge == "earliest" else f"{merge}({value})"
        )

    return df.groupBy(*keys).agg(
        *(
            expr(f"{build_agg_sql(*partial)} AS {name}")
            for name, partial in partials.items()
        )
    )


def _assign_time_buckets(
    df: DataFrame, bucket_micros: int, lookback_micros: int
) -> DataFrame:
    """Assign time buckets to be sorted independently, copying trailing data packets to the next bucket as lookback."""
    own_bucket, last_bucket = (
        floor_divide(col("micros") + offset, bucket_micros)
        for offset in (0, lookback_micros)
    )
    if not lookback_micros:
        return df.withColumns({"stretch": own_bucket, "is_lead_in": lit(False)})
    buckets = sequence(
        own_bucket, when(col("data_packets") > 0, last_bucket).otherwise(own_bucket)
    )
    return df.withColumn("stretch", explode(buckets)).withColumn(
        "is_lead_in", col("stretch") != own_bucket
    )


def _with_gaps(
    df: DataFrame, ordered_window: WindowSpec, slice_micros: int
) -> DataFrame:
    """Add the packet inter-arrival times within each slice, both overall and per direction."""

    def gap_since(previous_time: Column) -> Column:
        return when(
            previous_time >= col("slice") * slice_micros, col("micros") - previous_time
        )

    previous = lag("micros").over(ordered_window)
    previous_in_direction = last_time_in_direction("micros", ordered_window)
    return df.withColumns(
        {"gap": gap_since(previous), "side_gap": gap_since(previous_in_direction)}
    )


def _with_runs(df: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Add cumulative totals per run of consecutive same-direction data packets at most ``BULK_GAP_SECONDS`` apart."""
    preceding_rows = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_data = col("data_packets") > 0

    def previous_data_value(column: str) -> Column:
        return last(when(has_data, col(column)), ignorenulls=True).over(preceding_rows)

    def delta_since_run_start(column: str) -> Column:
        continues_run = col("same_sender") & (
            col("data_gap") <= BULK_GAP_SECONDS * MICROS
        )
        start_value = when(has_data & ~continues_run.eqNullSafe(True), col(column))
        return when(
            has_data,
            col(column) - last(start_value, ignorenulls=True).over(cumulative_window),
        )

    return (
        df.withColumns(
            {
                "same_sender": col("from_a") == previous_data_value("from_a"),
                "data_gap": col("micros") - previous_data_value("micros"),
                "packets_before": zero_if_null(
                    F.sum("data_packets").over(preceding_rows)
                ),
                "bytes_before": zero_if_null(F.sum("data_bytes").over(preceding_rows)),
            }
        )
        .withColumns(
            {
                "run_packets": delta_since_run_start("packets_before")
                + col("data_packets"),
                "run_bytes": delta_since_run_start("bytes_before") + col("data_bytes"),
                "run_micros": delta_since_run_start("micros"),
            }
        )
        .withColumn(
            "was_bulk", col("run_packets") - col("data_packets") >= BULK_PACKETS
        )
    )
