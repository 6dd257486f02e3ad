"""Group packets into bidirectional flows and compute their features.

Sessionization sorts each conversation's slice summaries (see ``slices``), never its raw packets. For gap and bulk
features this costs three shuffles of wide rows, which only skewed conversations need. Other packets are shuffled
once, unaggregated.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    when,
    xxhash64,
)

from flowwarden.functions.numbers import total
from flowwarden.functions.times import MICROS, from_epoch_micros
from flowwarden.operators.conversations import CONVERSATION_KEY, with_conversation_key
from flowwarden.operators.flow_features import ALL_FEATURES, IDLE_SECONDS, Family
from flowwarden.operators.skew import fits_broadcast
from flowwarden.operators.slices import last_time_in_direction, summarise_slices
from flowwarden.schema import RECORD_COLUMNS
from flowwarden.workspace import checkpoint

# Conversations with more packets than this are treated as skewed.
_PACKETS_PER_TASK = 200_000


def assemble_flows(
    packets: DataFrame,
    features: Family,
    timeout_seconds: int | None,
    *,
    per_file: bool = False,
) -> DataFrame:
    """Return one row per flow with its first packet id, endpoints, protocol, start and end times, and features.

    Packets are ordered by ``ts`` and ``packet_id``, and the first defines the *forward* direction. If a timeout is
    set, a longer gap ends the flow. With ``per_file``, flows never span files and the output includes ``file_name``.
    """
    file_cols = ["file_name"] if per_file else []
    # Sorts compare the leading key first, and a hash distinguishes conversations faster than their addresses do.
    keys = ["conversation_hash", *file_cols, *CONVERSATION_KEY]
    packets = with_conversation_key(packets).withColumn(
        "conversation_hash", xxhash64(*keys[1:])
    )
    if per_file:
        # Each file was read by one task, so it fits in one partition. No later step shuffles, so its flows
        # stay co-located.
        packet_dfs = [packets.repartition("file_name")]
    else:
        packet_dfs = (
            _split_skewed_conversations(packets)
            if features.needs_gaps or features.needs_bulks
            else [packets]
        )
    feature_exprs = [expr(f"{sql} AS {name}") for name, sql in features.columns.items()]
    flow_dfs = (
        _sessionize_slices(
            summarise_slices(df, keys, features, timeout_seconds), keys, timeout_seconds
        )
        .groupBy(*keys, "flow_first", "first_packet_id", "opened_by_a")
        .agg(F.max("last").alias("flow_last"), *feature_exprs)
        for df in packet_dfs
    )
    return reduce(DataFrame.union, flow_dfs).select(
        *file_cols,
        "first_packet_id",
        expr("if(opened_by_a, ip_a, ip_b) AS src_ip"),
        expr("if(opened_by_a, port_a, port_b) AS src_port"),
        expr("if(opened_by_a, ip_b, ip_a) AS dst_ip"),
        expr("if(opened_by_a, port_b, port_a) AS dst_port"),
        "protocol",
        from_epoch_micros(col("flow_first")).alias("flow_start"),
        from_epoch_micros(col("flow_last")).alias("flow_end"),
        *features.columns,
    )


def build_flow_records(
    packets: DataFrame, timeout_seconds: int | None, *, per_file: bool = False
) -> DataFrame:
    """Build full flow records: ``file_name`` (if ``per_file``), ``first_packet_id``, then the 82 record columns."""
    flows = assemble_flows(packets, ALL_FEATURES, timeout_seconds, per_file=per_file)
    file_cols = ["file_name"] if per_file else []
    return flows.withColumnRenamed("flow_start", "timestamp").select(
        *file_cols, "first_packet_id", *RECORD_COLUMNS
    )


def _split_skewed_conversations(packets: DataFrame) -> list[DataFrame]:
    """Split packets into regular conversations and skewed ones, if any.

    Regular packets are repartitioned by conversation into partitions of bounded size.
    """
    key, count = "conversation_hash", col("count")
    key_counts = packets.groupBy(key).count()
    is_skewed = count > _PACKETS_PER_TASK
    regular_rows, skewed_key_count = key_counts.agg(
        total(when(~is_skewed, count)), count_if(is_skewed)
    ).first()
    if not regular_rows:
        return [packets]
    partitions = max(
        math.ceil(regular_rows / _PACKETS_PER_TASK),
        packets.sparkSession.sparkContext.defaultParallelism,
    )
    if not skewed_key_count:
        return [packets.repartition(partitions, key)]
    skewed_keys = checkpoint(key_counts.filter(is_skewed).select(key))
    skewed_keys = broadcast(skewed_keys) if fits_broadcast(skewed_keys) else skewed_keys
    return [
        packets.join(skewed_keys, key, "anti").repartition(partitions, key),
        packets.join(skewed_keys, key, "semi"),
    ]


def _sessionize_slices(
    slices: DataFrame, keys: Sequence[str], timeout_seconds: int | None
) -> DataFrame:
    """Assign each slice to a flow and add its direction and preceding pauses; see ``flow_features``."""
    ordered_window = Window.partitionBy(*keys).orderBy("first", "packet_id")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_start = col("first")
    gap_micros = col("silence")

    def forward_fill(flag_col: str, value_col: str) -> Column:
        return last(when(col(flag_col), col(value_col)), ignorenulls=True).over(
            running_window
        )

    previous_slice = lag("slice").over(ordered_window)
    previous_packet_time = F.max("last").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timed_out = gap_micros > timeout_seconds * MICROS if timeout_seconds else lit(False)
    flagged_slices = (
        slices.withColumns(
            {
                "opens": previous_slice.isNull(),
                "silence": when(
                    previous_slice != col("slice"), slice_start - previous_packet_time
                ),
            }
        )
        .withColumn("starts_flow", (col("opens") | timed_out).eqNullSafe(True))
        .withColumn(
            "wakes",
            (col("starts_flow") | (gap_micros > IDLE_SECONDS * MICROS)).eqNullSafe(
                True
            ),
        )
    )
    sessionized_slices = flagged_slices.withColumns(
        {
            "flow_first": forward_fill("starts_flow", "first"),
            "first_packet_id": forward_fill("starts_flow", "packet_id"),
            "opened_by_a": forward_fill("starts_flow", "from_a"),
            "side_last": last_time_in_direction("last", ordered_window),
            "awake_since": forward_fill("wakes", "first"),
            "falls_idle": lead("wakes", default=True).over(ordered_window),
            "last_so_far": F.max("last").over(running_window),
        }
    )
    return sessionized_slices.withColumns(
        {
            "forward": col("from_a") == col("opened_by_a"),
            "pause": when(~col("starts_flow"), gap_micros),
            "side_pause": when(
                col("side_last") >= col("flow_first"), slice_start - col("side_last")
            ),
            "active_micros": when(
                col("falls_idle"), col("last_so_far") - col("awake_since")
            ),
        }
    )
