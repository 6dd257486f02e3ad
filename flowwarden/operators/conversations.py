"""Group packets into conversations: bidirectional traffic of one protocol between two (address, port) endpoints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from flowwarden.functions.numbers import total
from flowwarden.functions.times import period_start, seconds_between
from flowwarden.functions.traffic import is_tcp_or_udp

CONVERSATION_KEY = ("ip_a", "port_a", "ip_b", "port_b", "protocol")
FLOW_SPAN_SCHEMA = (
    "ip_a string, port_a int, ip_b string, port_b int, protocol int, flow_start timestamp_ntz, "
    "flow_end timestamp_ntz, packet_count bigint, packets_from_a bigint, byte_count bigint"
)


def with_conversation_key(packets: DataFrame) -> DataFrame:
    """Add the conversation key, keeping only TCP and UDP packets with non-null timestamps, addresses and ports.

    Endpoint ``a`` is the smaller one, ordered by address and then port; ``from_a`` is true if it sent the packet.
    """
    valid_packets = packets.filter(is_tcp_or_udp())
    for column in ("ts", "src_ip", "src_port", "dst_ip", "dst_port"):
        valid_packets = valid_packets.filter(col(column).isNotNull())
    return valid_packets.withColumn(
        "from_a", expr("src_ip < dst_ip OR (src_ip = dst_ip AND src_port <= dst_port)")
    ).selectExpr(
        "*",
        "if(from_a, src_ip, dst_ip) AS ip_a",
        "if(from_a, src_port, dst_port) AS port_a",
        "if(from_a, dst_ip, src_ip) AS ip_b",
        "if(from_a, dst_port, src_port) AS port_b",
    )


def build_flow_fragments(packets: DataFrame, timeout_seconds: int) -> DataFrame:
    """Pre-aggregate each conversation into buckets of ``timeout_seconds``, within which a flow cannot time out."""
    return (
        with_conversation_key(packets)
        .groupBy(*CONVERSATION_KEY, period_start("ts", timeout_seconds).alias("period"))
        .agg(
            F.min("ts").alias("flow_start"),
            F.max("ts").alias("flow_end"),
            count("*").alias("packet_count"),
            count_if("from_a").alias("packets_from_a"),
            total("length").alias("byte_count"),
        )
        .drop("period")
    )


def merge_fragments(fragments: DataFrame, timeout_seconds: int) -> DataFrame:
    """Merge a conversation's fragments or flows that overlap or are at most ``timeout_seconds`` apart."""
    ordered_window = Window.partitionBy(*CONVERSATION_KEY).orderBy("flow_start")
    max_previous_end = F.max("flow_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "timed_out",
            seconds_between(max_previous_end, col("flow_start")) > timeout_seconds,
        )
        .withColumn("flow_no", count_if("timed_out").over(ordered_window))
        .groupBy(*CONVERSATION_KEY, "flow_no")
        .agg(
            F.min("flow_start").alias("flow_start"),
            F.max("flow_end").alias("flow_end"),
            *(
                F.sum(name).alias(name)
                for name in ("packet_count", "packets_from_a", "byte_count")
            ),
        )
        .drop("flow_no")
    )
