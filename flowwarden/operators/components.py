"""Connected components of a graph of hosts.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
In practice it takes a logarithmic number of iterations, even for long chains, and the edge count never grows.
Before each iteration, every task also applies path compression to its local edges, which saves most iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, when

from flowwarden.operators.skew import salted_join
from flowwarden.tasks import iter_chunks, encode_hosts, pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """Given ``src_ip``/``dst_ip`` edges, map each ``host`` to its ``root``, the smallest host in its component.

    Roots themselves have no output row. Hosts may be of any orderable type.
    """
    endpoints = greatest("src_ip", "dst_ip").alias("host"), least(
        "src_ip", "dst_ip"
    ).alias("neighbour")
    with step_store(links.sparkSession) as store:
        links = store(
            _shortcut(links.filter(col("src_ip") != col("dst_ip")).select(*endpoints))
        )
        while not _has_converged(links):
            links = store(_shortcut(_run_star_steps(links)))
        return checkpoint(links.withColumnRenamed("neighbour", "root"))


def find_component_roots(
    hosts: np.ndarray, neighbours: np.ndarray, host_count: int
) -> np.ndarray:
    """Return the smallest index in each host's connected component, given edges between zero-based host indices."""
    roots = np.arange(host_count)
    while (roots_differ := roots[hosts] != roots[neighbours]).any():
        hosts = roots[hosts[roots_differ]]
        neighbours = roots[neighbours[roots_differ]]
        np.minimum.at(
            roots, np.maximum(hosts, neighbours), np.minimum(hosts, neighbours)
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def _shortcut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in iter_chunks(batches):
        names, hosts, neighbours = encode_hosts(links["host"], links["neighbour"])
        roots = find_component_roots(hosts, neighbours, len(names))
        yield pa.record_batch({"host": names, "neighbour": names.take(roots)}).filter(
            roots < np.arange(len(names))
        )


def _shortcut(links: DataFrame) -> DataFrame:
    """Compress paths by linking each host directly to the smallest host reachable within its partition.

    Range partitioning co-locates the hosts of a subnet while still splitting the edges of a high-degree host.
    """
    partitioned = links.repartitionByRange("host", "neighbour")
    return partitioned.mapInArrow(
        _shortcut_batches, links.schema.toNullable()
    ).distinct()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    host_stats = links.groupBy("host").agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return salted_join(
        links, host_stats, ["host"], size="degree", spread_by="neighbour"
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, host, neighbour, neighbour, host) AS (host, neighbour)"
    )


def _run_star_steps(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges always point from a host to a smaller neighbour."""
    host = col("host")
    neighbour = col("neighbour")
    min_neighbour = col("least")
    large_star_links = (
        _with_min_neighbour(_symmetrise_edges(links))
        .filter(neighbour > host)
        .select(neighbour.alias("host"), least(host, min_neighbour).alias("neighbour"))
    )
    return _with_min_neighbour(large_star_links).select(
        when(neighbour == min_neighbour, host).otherwise(neighbour).alias("host"),
        min_neighbour.alias("neighbour"),
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every host with a smaller neighbour has degree 1."""
    hosts = (
        _symmetrise_edges(links)
        .groupBy("host")
        .agg(expr("bool_or(neighbour < host) AND count(*) > 1 AS in_chain"))
    )
    return hosts.filter("in_chain").isEmpty()
