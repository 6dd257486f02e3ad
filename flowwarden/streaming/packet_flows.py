"""Incrementally sessionize a stream of packets into flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval

from flowwarden.functions.times import HOUR_SECONDS
from flowwarden.operators.conversations import (
    CONVERSATION_KEY,
    FLOW_SPAN_SCHEMA,
    build_flow_fragments,
    merge_fragments,
)
from flowwarden.sources.batch_log import BatchId
from flowwarden.sources.versioned_table import VersionedTable
from flowwarden.streaming.sinks import StreamingJob, for_each_batch
from flowwarden.workspace import step_store


def build_packet_flows_job(
    packets: DataFrame, path: str, checkpoint_dir: str, timeout_seconds: int
) -> StreamingJob:
    """Maintain a table of all flows, including open ones. Late packets are never dropped and may merge two flows.

    Session windows would need a watermark, which drops late packets, so the table itself holds the state. It is
    partitioned by flow end hour. A batch reopens only flows within the timeout of its packets' time range in the
    same conversation, and rewrites only the partitions for the old and new flow end times.
    """
    table = VersionedTable(
        packets.sparkSession, path, FLOW_SPAN_SCHEMA, "flow_end", HOUR_SECONDS
    )
    timeout = make_dt_interval(secs=lit(timeout_seconds))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.holds(batch):
            return
        with step_store(packets.sparkSession) as materialize:
            fragments = materialize(build_flow_fragments(batch_df, timeout_seconds))
            (min_hour,) = fragments.agg(
                table.period_of(F.min("flow_start") - timeout)
            ).first()
            if min_hour is None:
                return
            spans = fragments.groupBy(*CONVERSATION_KEY).agg(
                (F.min("flow_start") - timeout).alias("since"),
                (F.max("flow_end") + timeout).alias("until"),
            )
            existing = table.read(hour for hour in table.periods() if hour >= min_hour)
            matched = existing.join(spans, list(CONVERSATION_KEY)).filter(
                "flow_end >= since AND flow_start <= until"
            )
            reopened = materialize(matched.select(*existing.columns))
            merged = materialize(
                merge_fragments(reopened.unionByName(fragments), timeout_seconds)
            )
            hours = table.periods_in(reopened.unionByName(merged))
            unchanged = table.read(hours).join(
                reopened, [*CONVERSATION_KEY, "flow_start"], "anti"
            )
            table.replace(hours, unchanged.unionByName(merged), batch)

    return StreamingJob(
        [for_each_batch(packets, process_batch, checkpoint_dir)], table.read
    )
