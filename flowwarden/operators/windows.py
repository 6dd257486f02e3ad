"""Aggregations by time window and host pair, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
)
from pyspark.sql.types import TimestampType

from flowwarden.functions.numbers import sum_directions, zero_if_null, try_cast_integral
from flowwarden.functions.times import from_instant, to_instant
from flowwarden.functions.traffic import service_counts
from flowwarden.schema import VOTE_MEASURES, WINDOW_SERVICES

# A sketch of 2^10 hashes is exact up to 1,024 ports, and has a standard error of 3% above that.
_PORT_SKETCH_BITS = 10


def with_port_and_packets(flows: DataFrame) -> DataFrame:
    """Default a missing or invalid ``dst_port`` to 0, and add ``flow_packets`` (0 if either count column is absent)."""
    count_cols = ("tot_fwd_pkts", "tot_bwd_pkts")
    packets = (
        sum_directions(*count_cols)
        if set(count_cols) <= set(flows.columns)
        else lit(0).cast("long")
    )
    port = (
        try_cast_integral("dst_port", "int") if "dst_port" in flows.columns else lit(0)
    )
    return flows.withColumns({"dst_port": zero_if_null(port), "flow_packets": packets})


def with_watermark(flows: DataFrame, lateness_seconds: int) -> DataFrame:
    """Set a watermark on ``ts`` so that each window closes once event time is ``lateness_seconds`` past its end."""
    return flows.withColumn("ts", to_instant(col("ts"))).withWatermark(
        "ts", f"{lateness_seconds} seconds"
    )


def _count_distinct_ports(is_streaming: bool, approximate: bool) -> Column:
    if approximate:
        return theta_sketch_estimate(theta_sketch_agg("dst_port", _PORT_SKETCH_BITS))
    if is_streaming:
        # Streaming does not support distinct aggregates. The set is bounded at 65,536 ports regardless of volume.
        return size(collect_set("dst_port")).cast("long")
    return count_distinct("dst_port")


def compute_rate_measures(
    flows: DataFrame,
    seconds: int,
    *,
    slide_seconds: int | None = None,
    approximate_ports: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count flows, packets and distinct ports per epoch-aligned window of ``ts`` and host pair.

    A null address is a valid grouping key. ``extra`` lists additional aggregates to compute in the same pass.
    All measures are partially aggregated before the shuffle, reducing a flood to one row per port and task.
    """
    window = F.window("ts", f"{seconds} seconds", f"{slide_seconds or seconds} seconds")
    aggregated = (
        with_port_and_packets(flows)
        .groupBy(window, "src_ip", "dst_ip")
        .agg(
            count("*").alias("flow_count"),
            F.sum("flow_packets").alias("pkt_count"),
            _count_distinct_ports(flows.isStreaming, approximate_ports).alias(
                "unique_dst_ports"
            ),
            *extra,
        )
    )
    start = col("window.start")
    end = col("window.end")
    if isinstance(flows.schema["ts"].dataType, TimestampType):
        start = from_instant(start)
        end = from_instant(end)
    return aggregated.select(
        start.alias("window_start"), end.alias("window_end"), *aggregated.columns[1:]
    )


def compute_window_measures(
    flows: DataFrame,
    seconds: int,
    vote: str,
    *,
    extra: Sequence[Column] = (),
    **options,
) -> DataFrame:
    """Extend ``compute_rate_measures`` with flow counts per service and class. ``vote`` names the class column."""
    if "protocol" not in flows.columns:
        flows = flows.withColumn("protocol", lit(0))
    aggregates = [*service_counts(WINDOW_SERVICES), *build_vote_counts(vote), *extra]
    return compute_rate_measures(flows, seconds, extra=aggregates, **options)


def build_vote_counts(vote: str, prefix: str = "") -> list[Column]:
    """Build one aggregate per class that has a rule, counting the flows whose ``vote`` column equals that class."""
    return [
        count_if(col(vote) == class_name).alias(prefix + measure)
        for measure, class_name in VOTE_MEASURES.items()
    ]
