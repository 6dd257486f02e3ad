"""Temporal reachability: the earliest time an intruder could reach each host through a time-ordered path of flows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit

from flowwarden.functions.times import epoch_micros, from_epoch_micros
from flowwarden.operators.skew import lookup_join
from flowwarden.tasks import iter_chunks, encode_hosts, pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

_NEVER_EXPOSED = np.iinfo(np.int64).max
_FIRST_SWEEP = 4


def trace_exposure(alert_log: DataFrame, flows: DataFrame) -> DataFrame:
    """Return the hosts reachable from the targets of Infiltration alerts, with their earliest exposure times.

    A flow propagates exposure if its source was exposed at or before its event time. Each iteration joins only the
    outgoing edges of the frontier (hosts whose exposure time just decreased), until the frontier is empty. At
    iterations 4, 8, 16 and so on, edges that can no longer lower their target's exposure time are pruned and each
    task propagates exposure over its local edges to a fixed point, so long paths do not need one iteration per hop.
    """
    with step_store(alert_log.sparkSession) as materialize:
        edges = materialize(
            flows.filter(col("src_ip") != col("dst_ip"))
            .select(
                col("src_ip").alias("host_ip"),
                "dst_ip",
                epoch_micros(col("ts")).alias("micros"),
            )
            .distinct()
        )
        hosts = materialize(
            alert_log.filter(col("rule_attack_name") == "Infiltration")
            .groupBy(col("dst_ip").alias("host_ip"))
            .agg(epoch_micros(F.min("window_start")).alias("since"))
            .withColumns({"was_alerted": lit(True), "moved": lit(True)})
        )
        iteration = 0
        while not (
            frontier := hosts.filter("moved").select("host_ip", "since")
        ).isEmpty():
            if (
                iteration := iteration + 1
            ) >= _FIRST_SWEEP and iteration.bit_count() == 1:
                edges = materialize(_prune_contacts(edges, hosts))
                seeded_edges = lookup_join(edges, frontier, "host_ip", "left")
                reached = seeded_edges.mapInArrow(
                    _propagate_exposure, "host_ip string, micros long"
                )
            else:
                reached = expand_frontier(edges, frontier)
            current_time, candidate_time = F.min("since"), F.min("micros")
            hosts = materialize(
                hosts.unionByName(reached, allowMissingColumns=True)
                .groupBy("host_ip")
                .agg(
                    least(current_time, candidate_time).alias("since"),
                    bool_or("was_alerted").eqNullSafe(True).alias("was_alerted"),
                    (current_time.isNull() | (candidate_time < current_time))
                    .eqNullSafe(True)
                    .alias("moved"),
                )
            )
        return checkpoint(
            hosts.select(
                "host_ip",
                from_epoch_micros(col("since")).alias("exposed_at"),
                "was_alerted",
            )
        )


def expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the target and time of each edge leaving a frontier host at or after its exposure time."""
    exposed_edges = lookup_join(edges, frontier, "host_ip").filter("since <= micros")
    return exposed_edges.select(col("dst_ip").alias("host_ip"), "micros")


def _prune_contacts(edges: DataFrame, hosts: DataFrame) -> DataFrame:
    targets = hosts.select(col("host_ip").alias("dst_ip"), "since")
    return (
        lookup_join(edges, targets, "dst_ip", "left")
        .filter("since IS NULL OR micros < since")
        .drop("since")
    )


def _propagate_exposure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in iter_chunks(batches):
        times = edges["micros"].to_numpy()
        active_mask = edges["since"].fill_null(_NEVER_EXPOSED).to_numpy() <= times
        if not active_mask.any():
            continue
        host_ips, sources, targets = encode_hosts(edges["host_ip"], edges["dst_ip"])
        exposed_at = np.full(len(host_ips), _NEVER_EXPOSED)
        while active_mask.any():
            np.minimum.at(exposed_at, targets[active_mask], times[active_mask])
            active_mask = (exposed_at[sources] <= times) & (times < exposed_at[targets])
        yield pa.record_batch({"host_ip": host_ips, "micros": exposed_at}).filter(
            exposed_at < _NEVER_EXPOSED
        )
