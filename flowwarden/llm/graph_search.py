"""Distributed greedy beam search over a sharded nearest neighbour graph.

Each query keeps a beam of the best nodes seen so far. In each iteration, the neighbours of newly added nodes are sent
to their shards, which score them and return the qualifying candidates with their adjacency lists. A query converges
when its beam stops changing. Recall is measured against brute force, and the beam is widened until it meets the target.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from flowwarden.functions.numbers import total
from flowwarden.llm.arrays import (
    from_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    parent_indices,
    positions_in_run,
)
from flowwarden.llm.neighbour_graph import (
    NeighbourGraph,
    assign_shards,
    select_valid_vectors,
)
from flowwarden.operators.skew import lookup_join
from flowwarden.session import with_defaults
from flowwarden.tasks import pickle_module_by_value
from flowwarden.workspace import cached, checkpoint, step_store

pickle_module_by_value(__name__)

_log = logging.getLogger(__name__)

_PROBES_PER_BLOCK = 256
_REQUESTS_PER_TASK = 100_000
# Request and reply sizes grow with the beam width, so also cap the number of ids and vector components per task.
_VALUES_PER_TASK = 1 << 22
_VALUES_PER_BATCH = 1 << 18
_SPARE_REPLIES = 4
_REPLY_SCHEMA = "probe long, found long, score double, links array<long>"
_REQUEST_ARROW_TYPE = pa.struct(
    {"shard": pa.int64(), "quota": pa.int64(), "candidates": pa.list_(pa.int64())}
)


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    beam: int = 192,
    min_recall: float = 0.92,
    recall_sample_size: int = 200,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each ``vec_id`` and ``embedding`` in ``queries``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (double precision), excluding self-matches. Ties
    go to the smaller id. If the graph has fewer than ``k`` other rows, all are returned. Queries rejected by
    ``select_valid_vectors`` are skipped, and duplicate rows count once.

    Recall is measured against brute force on at most ``recall_sample_size`` queries. The ``beam`` width is doubled
    until the sample reaches ``min_recall``, so recall holds regardless of the size or difficulty of the data.
    """
    vectors, _ = select_valid_vectors(queries, graph.dimension)
    with step_store(queries.sparkSession) as store:
        # Deduplicate identical query vectors into one probe, which starts at the node with that vector if one exists.
        entry_node = coalesce("node", pmod("digest.high", lit(max(graph.size, 1))))
        probes = store(
            vectors.filter(lit(graph.size > 0))
            .dropDuplicates(["digest"])
            .join(graph.nodes.select("digest", "node"), "digest", "left")
            .select(
                monotonically_increasing_id().alias("probe"),
                "digest",
                "vector",
                entry_node.alias("start"),
            )
        )
        ground_truth = _exact_scores(
            graph, probes.orderBy("digest").limit(recall_sample_size), k + 1
        )
        beam = max(beam, k + 1)
        while True:
            found = _beam_search(graph, probes, beam, k + 1)
            recall = _recall(found, ground_truth)
            _log.info("A beam of %d has a recall of %.3f", beam, recall)
            if recall >= min_recall or beam >= graph.size:
                break
            beam *= 2

        # When many rows share a node, only its smallest ids can appear in the top k.
        id_rank = dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
        member_ids = graph.members.withColumn("place", id_rank).filter(
            col("place") <= k + 1
        )
        member_ids = member_ids.groupBy("digest").agg(
            collect_set("vec_id").alias("ids")
        )
        hits = found.select(
            "probe", inline(arrays_zip("beam", "scores")).alias("node", "score")
        )
        hits = lookup_join(
            hits,
            store(member_ids.join(graph.nodes, "digest").select("node", "ids")),
            "node",
        )
        hits = hits.select(
            "probe", (-col("score")).alias("distance"), explode("ids").alias("id")
        )
        best = F.slice(sort_array(collect_list(struct("distance", "id"))), 1, k + 1)
        results = store(
            hits.groupBy("probe")
            .agg(best.alias("best"))
            .join(probes, "probe")
            .select("digest", "best")
        )

        query_digests = vectors.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("digest").alias("digest")
        )
        neighbours = F.slice(
            F.filter("best", lambda hit: hit["id"] != col("query_id")), 1, k
        )
        return checkpoint(
            lookup_join(query_digests, results, "digest")
            .select("query_id", posexplode(neighbours))
            .selectExpr(
                "query_id",
                "pos + 1 AS rank",
                "col.id AS vec_id",
                "0D - col.distance AS score",
            )
        )


def _beam_search(
    graph: NeighbourGraph, probes: DataFrame, width: int, top_k: int
) -> DataFrame:
    """Run beam search for each ``probe`` and return the ``top_k`` nodes of its final ``beam`` with their ``scores``."""
    max_degree = graph.nodes.agg(F.max(size("links"))).first()[0] or 1
    max_replies = math.ceil(1.25 * width) + (_SPARE_REPLIES + 1) * min(
        graph.shards, width * max_degree
    )
    block_size = min(
        _PROBES_PER_BLOCK,
        math.ceil(_VALUES_PER_TASK / (max_replies * max_degree + graph.dimension)),
    )
    # Parquet reader batches are sized by row count, regardless of array length.
    batch_size = min(
        _PROBES_PER_BLOCK,
        math.ceil(_VALUES_PER_TASK / (width * max_degree + graph.dimension)),
    )
    reader_conf = with_defaults(
        probes.sparkSession,
        {"spark.sql.parquet.columnarReaderBatchSize": str(batch_size)},
    )
    initial_request = struct(
        assign_shards(col("start"), graph.shards).alias("shard"),
        lit(1).cast("long").alias("quota"),
        array("start").alias("candidates"),
    )
    empty_beam = array().cast("array<long>").alias("beam"), array().cast(
        "array<double>"
    ).alias("scores")
    state = probes.select(
        "probe", "vector", *empty_beam, array(initial_request).alias("requests")
    )
    # A probe's load is the size of its largest request, including replies. The sum of loads bounds any shard's load.
    state = state.withColumn("load", lit(1 + max_degree + graph.dimension).cast("long"))
    schema = state.schema.toNullable()
    num_shards = graph.shards
    finished = [state.limit(0)]
    is_done = col("load") == 0

    def measure_remaining_work(state: DataFrame) -> tuple[int, int]:
        return state.agg(count("*"), total("load")).first()

    nodes = graph.nodes.select(
        assign_shards(col("node"), num_shards).alias("home"), "node", "vector", "links"
    )
    with reader_conf, step_store(probes.sparkSession) as store, cached(
        nodes.repartition("home")
    ) as nodes:
        num_active, load = measure_remaining_work(state)
        while num_active:
            block = pmod(xxhash64("probe"), lit(math.ceil(num_active / block_size)))
            fits_one_task = (
                num_active <= _REQUESTS_PER_TASK and load <= _VALUES_PER_TASK
            )
            replies = _query_shards(
                state, nodes, width, max_degree, fits_one_task
            ).withColumn("to", block)
            grouped = (
                state.drop("requests")
                .withColumn("block", block)
                .groupBy("block")
                .cogroup(replies.groupBy("to"))
            )
            state = store(
                grouped.applyInArrow(
                    lambda left, right: _advance_beams(
                        left, right, width, num_shards, max_degree
                    ),
                    schema,
                )
            )
            finished.append(state.filter(is_done))
            state = state.filter(~is_done)
            num_active, load = measure_remaining_work(state)
        top_k_columns = (
            F.slice(name, 1, top_k).alias(name) for name in ("beam", "scores")
        )
        return checkpoint(
            reduce(DataFrame.union, finished).select("probe", *top_k_columns)
        )


def _query_shards(
    state: DataFrame, nodes: DataFrame, width: int, links: int, fits_one_task: bool
) -> DataFrame:
    """Route requests to their shards for scoring. Unless ``fits_one_task``, salt hot shards across multiple tasks."""
    min_score = coalesce(get("scores", width - 1), lit(-math.inf))
    requests = state.select(
        col("probe").alias("asker"),
        "vector",
        min_score.alias("floor"),
        inline("requests"),
    )
    if fits_one_task:
        return (
            requests.groupBy("shard")
            .cogroup(nodes.groupBy("home"))
            .applyInArrow(_score, _REPLY_SCHEMA)
        )
    load = F.sum(size("candidates") + col("quota") * links + size("vector"))
    num_salts = ceil(greatest(count("*") / _REQUESTS_PER_TASK, load / _VALUES_PER_TASK))
    salt_counts = checkpoint(requests.groupBy("shard").agg(num_salts.alias("lanes")))
    requests = lookup_join(requests, salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64("asker"), "lanes")
    )
    nodes = lookup_join(nodes, salt_counts.toDF("home", "copies"), "home")
    nodes = nodes.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
    return (
        requests.groupBy("shard", "lane")
        .cogroup(nodes.groupBy("home", "copy"))
        .applyInArrow(_score, _REPLY_SCHEMA)
    )


def _score(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Score each request's candidates and return the top ``quota`` with a score of at least ``floor``."""
    shard = shard.sort_by("node")
    candidates, lengths = from_list_array(requests["candidates"])
    request_idx = parent_indices(lengths)
    node_idx = np.searchsorted(shard["node"].to_numpy(), candidates)
    scores = np.empty(len(candidates))
    if len(candidates):
        queries = list_array_to_matrix(requests["vector"]).astype(float)
        vectors = list_array_to_matrix(shard["vector"]).astype(float)
        batch_size = math.ceil(_VALUES_PER_BATCH / vectors.shape[1])
        for start in range(0, len(scores), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[request_idx[batch]], vectors[node_idx[batch]]
            )
    hits = np.flatnonzero(scores >= requests["floor"].to_numpy()[request_idx])
    hits = hits[np.lexsort((-scores[hits], request_idx[hits]))]
    hits = hits[
        positions_in_run(request_idx[hits])
        < requests["quota"].to_numpy()[request_idx[hits]]
    ]
    replies = {
        "probe": requests["asker"].take(request_idx[hits]),
        "found": candidates[hits],
        "score": scores[hits],
    }
    return pa.table(replies | {"links": shard["links"].take(node_idx[hits])})


def _advance_beams(
    state: pa.Table, replies: pa.Table, width: int, num_shards: int, max_degree: int
) -> pa.Table:
    """Merge the replies into the beams and build requests for the neighbours of newly added nodes."""
    state = state.sort_by("probe")
    replies = replies.sort_by("probe")
    bounds = np.append(
        np.searchsorted(replies["probe"].to_numpy(), state["probe"].to_numpy()),
        len(replies),
    )
    reply_nodes = replies["found"].to_numpy()
    reply_scores = replies["score"].to_numpy()
    links = replies["links"].combine_chunks()
    (prev_nodes, lengths), (prev_scores, _) = from_list_array(
        state["beam"]
    ), from_list_array(state["scores"])

    beams, beam_scores, requests = [], [], []
    for (start, end), (lo, hi) in zip(
        pairwise(lengths_to_offsets(lengths)), pairwise(bounds), strict=True
    ):
        nodes = np.concatenate([reply_nodes[lo:hi], prev_nodes[start:end]])
        scores = np.concatenate([reply_scores[lo:hi], prev_scores[start:end]])
        best = np.lexsort((nodes, -scores))[:width]
        beams.append(nodes[best])
        beam_scores.append(scores[best])
        neighbours = links.take(lo + best[best < hi - lo]).flatten().to_numpy()
        requests.append(
            _build_shard_requests(
                np.setdiff1d(neighbours, nodes[best]), width, num_shards
            )
        )
    dimension = len(state["vector"][0])
    loads = [
        max(
            (len(ids) + quota * max_degree + dimension for _, quota, ids in reqs),
            default=0,
        )
        for reqs in requests
    ]
    return (
        state.select(["probe", "vector"])
        .append_column("beam", pa.array(beams, pa.list_(pa.int64())))
        .append_column("scores", pa.array(beam_scores, pa.list_(pa.float64())))
        .append_column("requests", pa.array(requests, pa.list_(_REQUEST_ARROW_TYPE)))
        .append_column("load", pa.array(loads, pa.int64()))
    )


def _build_shard_requests(
    candidates: np.ndarray, width: int, num_shards: int
) -> list[tuple[int, int, np.ndarray]]:
    """Group candidates into one ``(shard, quota, candidates)`` request per shard.

    Nodes are sharded randomly, so each quota only slightly exceeds the shard's proportional share of the beam.
    """
    shard_ids = assign_shards(candidates, num_shards)
    target_shards, counts = np.unique(shard_ids, return_counts=True)
    groups = np.split(
        candidates[np.lexsort((candidates, shard_ids))], np.cumsum(counts)
    )[:-1]
    return [
        (
            shard,
            math.ceil(1.25 * width * len(group) / len(candidates)) + _SPARE_REPLIES,
            group,
        )
        for shard, group in zip(target_shards.tolist(), groups, strict=True)
    ]


def _exact_scores(
    graph: NeighbourGraph, probes: DataFrame, top_k: int
) -> dict[int, list[float]]:
    """Compute the ``top_k`` scores for a small sample of probes by brute force over all nodes."""
    sample = probes.select("probe", "vector").toArrow()
    if not len(sample):
        return {}
    probe_ids = sample["probe"].to_numpy()
    queries = list_array_to_matrix(sample["vector"]).astype(float)

    def compute_partition_top_k(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((len(probe_ids), 0))
        for batch in batches:
            top_scores = np.sort(
                np.hstack(
                    [top_scores, queries @ list_array_to_matrix(batch["vector"]).T]
                )
            )[:, -top_k:]
        yield pa.record_batch(
            {
                "probe": np.repeat(probe_ids, top_scores.shape[1]),
                "score": top_scores.ravel(),
            }
        )

    scores = graph.nodes.select("vector").mapInArrow(
        compute_partition_top_k, "probe long, score double"
    )
    scores = scores.withColumn(
        "place", row_number().over(Window.partitionBy("probe").orderBy(desc("score")))
    )
    return dict(
        scores.filter(col("place") <= top_k)
        .groupBy("probe")
        .agg(collect_list("score"))
        .collect()
    )


def _recall(found: DataFrame, ground_truth: dict[int, list[float]]) -> float:
    """Return the fraction of the sampled probes' true neighbours that were found, counting tied scores as hits."""
    if not ground_truth:
        return 1.0
    hits = 0
    for probe, scores in (
        found.filter(col("probe").isin(*ground_truth))
        .select("probe", "scores")
        .collect()
    ):
        min_score = min(ground_truth[probe])
        hits += sum(
            score >= min_score or math.isclose(score, min_score, rel_tol=1e-12)
            for score in scores
        )
    return hits / sum(map(len, ground_truth.values()))
