"""Tests for nearest-neighbour graph construction and search, checked against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from flowwarden.llm import graph_search, neighbour_graph
from flowwarden.llm.graph_search import find_nearest_neighbours
from flowwarden.llm.neighbour_graph import build_graph
from flowwarden.sources.tables import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def make_embeddings_df(spark, records):
    return with_conflicting_columns(
        create_literal_table(spark, records, "vec_id long, embedding array<float>")
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return random vectors with varying norms, a third of which are near-duplicates of one vector."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1500, 12)) * rng.uniform(0.7, 1.3, (1500, 1))
    embeddings[::3] = embeddings[0] + rng.normal(scale=0.01, size=(500, 12))
    return embeddings.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def graph(spark, vectors):
    return build_graph(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        degree=12,
        steps=4,
        shard_nodes=400,
    )


def test_nn_descent_finds_most_true_neighbours_with_bounded_degree(graph, vectors):
    adjacency = dict(collect_rows(graph.nodes, "node", "links"))
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    true_neighbours = np.argsort(-scores, axis=1)[:, :5]
    assert len(adjacency) == len(vectors)
    assert max(map(len, adjacency.values())) <= 2 * 12 + 1
    assert (
        np.mean(
            [
                np.isin(true_neighbours[node], neighbours).mean()
                for node, neighbours in adjacency.items()
            ]
        )
        > 0.7
    )


def test_beam_is_widened_until_min_recall_is_met(spark, graph, vectors, monkeypatch):
    monkeypatch.setattr(graph_search, "_REQUESTS_PER_TASK", 60)
    query_ids = range(0, len(vectors), 20)
    queries_df = make_embeddings_df(
        spark, [(vec_id, vectors[vec_id].tolist()) for vec_id in query_ids]
    )
    result = find_nearest_neighbours(
        graph, queries_df, k=20, beam=1, min_recall=0.97
    ).collect()
    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    assert sorted((row.query_id, row.rank) for row in result) == list(
        product(query_ids, range(1, 21))
    )
    assert [row.score for row in result] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in result], rel=1e-12
    )
    assert (
        np.mean(
            [(scores[row.query_id] > row.score + 1e-9).sum() < 20 for row in result]
        )
        >= 0.96
    )


def test_search_respects_task_size_limit_without_changing_results(
    spark, graph, vectors, monkeypatch
):
    queries_df = make_embeddings_df(
        spark,
        [(vec_id, vectors[vec_id].tolist()) for vec_id in range(0, len(vectors), 10)],
    )
    expected = collect_rows(
        find_nearest_neighbours(graph, queries_df, beam=64, min_recall=0)
    )
    original_score = graph_search._score

    def score_with_size_check(requests, shard):
        assert len(requests["candidates"].combine_chunks().flatten()) <= 10_000
        return original_score(requests, shard)

    monkeypatch.setattr(graph_search, "_VALUES_PER_TASK", 10_000)
    monkeypatch.setattr(graph_search, "_score", score_with_size_check)
    assert_same_rows(
        find_nearest_neighbours(graph, queries_df, beam=64, min_recall=0), expected
    )


def test_build_graph_limits_vectors_per_task_without_changing_edges(
    spark, graph, vectors, monkeypatch
):
    original_introduce = neighbour_graph._introduce

    def introduce_with_size_check(neighbourhoods, candidate_vectors, degree):
        assert len(candidate_vectors) <= 1000
        return original_introduce(neighbourhoods, candidate_vectors, degree)

    monkeypatch.setattr(neighbour_graph, "_VISITING_VALUES", 1000 * vectors.shape[1])
    monkeypatch.setattr(neighbour_graph, "_introduce", introduce_with_size_check)
    rebuilt_graph = build_graph(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        degree=12,
        steps=4,
        shard_nodes=400,
    )
    assert dict(collect_rows(rebuilt_graph.nodes, "node", "links")) == dict(
        collect_rows(graph.nodes, "node", "links")
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_records = [
        (9, [1, 0]),
        (4, [1, 0]),
        (4, [1, 0]),
        (7, [1]),
        (5, [1, 3]),
        (2, [-2, 0]),
        (8, [0, 1]),
    ]
    invalid_records = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, math.nan]),
        (15, [math.inf, 1]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_records, *invalid_records, (None, [5, 5])]
    )
    result_df = find_nearest_neighbours(
        build_graph(embeddings_df),
        embeddings_df.filter("vec_id IN (4, 8) OR vec_id >= 10"),
        k=20,
    )
    expected = {
        4: [(5, 1.0), (7, 1.0), (9, 1.0), (8, 0.0), (2, -2.0)],
        8: [(5, 3.0), (2, 0.0), (4, 0.0), (7, 0.0), (9, 0.0)],
    }
    assert_same_rows(
        result_df,
        [
            (query_id, rank, *row)
            for query_id in expected
            for rank, row in enumerate(expected[query_id], 1)
        ],
    )


def test_empty_graph_returns_no_neighbours(spark):
    assert (
        collect_rows(
            find_nearest_neighbours(
                build_graph(make_embeddings_df(spark, [])),
                make_embeddings_df(spark, [(1, [1])]),
            )
        )
        == []
    )
