"""Build an approximate k-nearest-neighbour graph by inner product with NN-descent (Dong, Charikar and Li, 2011).

Neighbours are initialised randomly. Each iteration runs a local join that scores the pairs within each node's
neighbourhood (the node and its forward and reverse neighbours), then keeps the top candidates for every node. Nodes
are partitioned into shards of bounded size. Identical vectors are deduplicated into one node, and hub nodes have the
same link limit as any other node.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode,
    first,
    flatten,
    forall,
    get,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from flowwarden.functions.numbers import is_infinite
from flowwarden.llm.arrays import (
    from_list_array,
    list_array_to_matrix,
    positions_in_run,
    is_run_start,
    to_list_array,
)
from flowwarden.operators.skew import with_row_number
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import checkpoint, step_store

pickle_module_by_value(__name__)

_ADJACENCY_SCHEMA = "node long, neighbours array<long>, scores array<float>"
_CANDIDATE_FACTOR = 4
_NODES_PER_BATCH = 128
# A vector is shuffled once per shard that needs it, so shards are large, but a medium-sized table still gets several.
_USUAL_SHARDS, _FEWEST_SHARD_NODES = 8, 1024
# Budget for the vector components sent to one task. In the worst case, its nodes' neighbourhoods do not overlap.
_VISITING_VALUES = 1 << 23
# The multiplier and modulus of the "minimal standard" (MINSTD) random number generator.
_MULTIPLIER, _MODULUS = 48271, 2**31 - 1


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` has ``node``, ``digest``, ``vector`` and ``links``; ``members`` maps ``vec_id`` to ``digest``."""

    nodes: DataFrame
    members: DataFrame
    size: int
    shards: int
    dimension: int


def assign_shards[Nodes: (Column, np.ndarray)](nodes: Nodes, num_shards: int) -> Nodes:
    """Assign each node a pseudo-random shard, with identical results in Spark and NumPy."""
    return (
        nodes % _MODULUS * _MULTIPLIER % _MODULUS * _MULTIPLIER % _MODULUS % num_shards
    )


def select_valid_vectors(
    rows: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``vec_id``, ``vector`` and its 128-bit ``digest``, along with the vector dimension.

    Rows are dropped if the id is null or the embedding is null, all zeros, or has a null or non-finite component.
    Vectors are zero-padded or truncated to ``dimension``, which defaults to the length of the longest valid embedding.
    """
    is_float = rows.schema["embedding"].dataType.elementType == FloatType()
    element_type = "float" if is_float else "double"
    embedding = col("embedding").cast(f"array<{element_type}>")
    all_finite = forall(
        embedding, lambda x: x.isNotNull() & ~isnan(x) & ~is_infinite(x)
    )
    rows = rows.filter(
        col("vec_id").isNotNull() & all_finite & exists(embedding, lambda x: x != 0)
    )
    if dimension is None:
        dimension = rows.agg(F.max(F.size(embedding))).first()[0] or 1
    vector = F.slice(
        concat(embedding, array_repeat(lit(0).cast(element_type), dimension)),
        1,
        dimension,
    )
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    vectors = rows.select(col("vec_id").cast("long"), vector.alias("vector"))
    return vectors.withColumn("digest", digest), dimension


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    steps: int | None = None,
    shard_nodes: int = 8192,
) -> NeighbourGraph:
    """Build a neighbour graph from the ``vec_id`` and ``embedding`` rows that pass ``select_valid_vectors``.

    Each node links to its ``degree`` nearest neighbours, up to ``degree`` reverse neighbours, and the next node, which
    keeps the graph connected. ``steps`` defaults to the estimated number of hops needed to reach all nodes.
    """
    vectors, dimension = select_valid_vectors(embeddings)
    with step_store(embeddings.sparkSession) as store:
        # Number the nodes in id order so that ties are broken by the smaller id.
        deduped = store(
            vectors.groupBy("digest").agg(
                F.min("vec_id").alias("id"), first("vector").alias("vector")
            )
        )
        nodes = store(
            with_row_number(deduped, [], ["id"], "node")
            .withColumn("node", col("node") - 1)
            .drop("id")
        )
        size = nodes.count()
        num_shards = max(
            math.ceil(size / shard_nodes),
            min(size // _FEWEST_SHARD_NODES + 1, _USUAL_SHARDS),
        )
        num_tasks = max(num_shards, _required_task_count(size, dimension, degree))

        def select_top_neighbours(adjacency: DataFrame) -> DataFrame:
            by_shard = adjacency.withColumn(
                "shard", assign_shards(col("node"), num_tasks)
            ).groupBy("shard")
            return store(
                by_shard.applyInArrow(
                    lambda rows: _top_neighbours(*_flatten_edges(rows), degree),
                    _ADJACENCY_SCHEMA,
                )
            )

        def add_reverse_edges(adjacency: DataFrame) -> DataFrame:
            reverse = store(_reverse_neighbours(adjacency, degree))
            worst_score = coalesce(get("scores", degree - 1), lit(-math.inf)).alias(
                "worst"
            )
            return adjacency.select("node", "neighbours", worst_score).unionByName(
                reverse, allowMissingColumns=True
            )

        random_neighbours = array(
            *(pmod(xxhash64("node", lit(i)), lit(max(size, 1))) for i in range(degree))
        )
        initial_scores = array_repeat(lit(-math.inf).cast("float"), degree)
        knn = nodes.select(
            "node",
            random_neighbours.alias("neighbours"),
            initial_scores.alias("scores"),
        )
        for _ in range(
            math.ceil(math.log(size + 1, degree)) if steps is None else steps
        ):
            knn = select_top_neighbours(
                knn.unionByName(
                    _gather_two_hop_candidates(
                        nodes, add_reverse_edges(knn), num_tasks, degree
                    )
                )
            )

        next_node = array((col("node") + 1) % max(size, 1))
        links = sort_array(array_union(flatten(collect_list("neighbours")), next_node))
        linked_nodes = nodes.join(
            add_reverse_edges(knn).groupBy("node").agg(links.alias("links")), "node"
        )
        return NeighbourGraph(
            checkpoint(linked_nodes),
            vectors.select("vec_id", "digest"),
            size,
            num_shards,
            dimension,
        )


def _required_task_count(size: int, dimension: int, degree: int) -> int:
    """Return the task count needed to fit the per-task vector budget. It does not affect the resulting links."""
    if size * dimension <= _VISITING_VALUES:
        return 1
    return math.ceil(size * (2 * degree + 1) * dimension / _VISITING_VALUES)


def _reverse_neighbours(adjacency: DataFrame, degree: int) -> DataFrame:
    """Return each node's top ``degree`` reverse neighbours. Spark also limits a hub's rows before the shuffle."""
    edges = adjacency.select(
        col("node").alias("source"), inline(arrays_zip("neighbours", "scores"))
    )
    rank = row_number().over(
        Window.partitionBy("neighbours").orderBy(desc("scores"), "source")
    )
    top_edges = edges.withColumn("place", rank).filter(col("place") <= degree)
    return (
        top_edges.groupBy("neighbours")
        .agg(collect_list("source"))
        .toDF("node", "neighbours")
    )


def _gather_two_hop_candidates(
    nodes: DataFrame, links: DataFrame, num_shards: int, degree: int
) -> DataFrame:
    """Return scored two-hop candidates, sending each vector once to every shard that needs it."""
    neighbourhoods = links.select(
        assign_shards(col("node"), num_shards).alias("shard"), "node", "neighbours"
    )
    vector_requests = links.select(
        explode(array_append("neighbours", col("node"))).alias("member"),
        assign_shards(col("node"), num_shards).alias("at"),
        "node",
        "worst",
    )
    member_worst_score = F.max(when(col("member") == col("node"), col("worst")))
    shard_vectors = (
        vector_requests.groupBy("member")
        .agg(collect_set("at").alias("at"), member_worst_score.alias("worst"))
        .join(nodes.select(col("node").alias("member"), "vector"), "member")
        .select(explode("at").alias("at"), "member", "vector", "worst")
    )
    cogrouped = neighbourhoods.groupBy("shard").cogroup(shard_vectors.groupBy("at"))
    return cogrouped.applyInArrow(
        lambda left, right: _introduce(left, right, degree), _ADJACENCY_SCHEMA
    )


def _flatten_edges(
    adjacency: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    neighbours, lengths = from_list_array(adjacency["neighbours"])
    return (
        np.repeat(adjacency["node"].to_numpy(), lengths),
        neighbours,
        from_list_array(adjacency["scores"])[0],
    )


def _top_neighbours(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, degree: int
) -> pa.Table:
    """Return each node's top ``degree`` distinct neighbours in descending score order."""
    order = np.lexsort((neighbours, nodes))
    run_starts = np.flatnonzero(is_run_start(nodes[order], neighbours[order]))
    scores = np.maximum.reduceat(scores[order], run_starts).astype(np.float32)
    nodes = nodes[order[run_starts]]
    neighbours = neighbours[order[run_starts]]
    top_idx = np.lexsort((-scores, nodes))[positions_in_run(nodes) < degree]
    unique_nodes, lengths = np.unique(nodes[top_idx], return_counts=True)
    return pa.table(
        {
            "node": unique_nodes,
            "neighbours": to_list_array(neighbours[top_idx], lengths),
            "scores": to_list_array(scores[top_idx], lengths),
        }
    )


def _introduce(circles: pa.Table, visitors: pa.Table, degree: int) -> pa.Table:
    """Run the NN-descent local join on one shard's adjacency lists (``circles``) and vectors (``visitors``).

    Within each neighbourhood, select each member's top candidates that score higher than its current worst neighbour.
    """
    visitors = visitors.sort_by("member")
    ids = visitors["member"].to_numpy()
    vectors = list_array_to_matrix(visitors["vector"])
    worst_scores = visitors["worst"].to_numpy()
    circles = circles.sort_by("node")
    members, lengths = from_list_array(circles["neighbours"])
    centre_nodes, rows = np.unique(
        np.repeat(circles["node"].to_numpy(), lengths), return_inverse=True
    )
    member_idx = np.repeat(
        np.searchsorted(ids, centre_nodes)[:, None], 2 * degree + 1, axis=1
    )
    member_idx[rows, positions_in_run(rows)] = np.searchsorted(ids, members)
    member_idx.sort(axis=1)

    candidate_edges = []
    for batch in np.array_split(
        member_idx, math.ceil(len(member_idx) / _NODES_PER_BATCH)
    ):
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        is_duplicate = np.diff(batch, axis=1, prepend=-1) == 0
        scores[
            is_duplicate[:, :, None]
            | is_duplicate[:, None, :]
            | np.eye(batch.shape[1], dtype=bool)
        ] = -np.inf
        is_top_candidate = (
            scores >= np.sort(scores, axis=2)[:, :, -_CANDIDATE_FACTOR, None]
        )
        row, src, dst = np.nonzero(
            is_top_candidate & (scores > worst_scores[batch][:, :, None])
        )
        within_limit = positions_in_run(row, src) < _CANDIDATE_FACTOR
        row = row[within_limit]
        src = src[within_limit]
        dst = dst[within_limit]
        candidate_edges.append(
            (ids[batch[row, src]], ids[batch[row, dst]], scores[row, src, dst])
        )
    return _top_neighbours(
        *map(np.concatenate, zip(*candidate_edges, strict=True)), degree
    )
