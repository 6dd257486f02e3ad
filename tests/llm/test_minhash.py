"""Tests for near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import linking, queries, statements
from flowwarden.llm.arrays import list_array_to_matrix
from flowwarden.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    make_documents_df,
    find_connected_components,
    generate_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def deduplicate_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized_texts = [tuple((text or "").encode().lower().split()) for text in texts]
    shingles = [
        {
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def generate_near_duplicates(count: int, edit_counts: range) -> list[str]:
    rng, texts = Random(count), []
    for doc_id in range(count):
        words = generate_words(100, seed=0)
        for position in rng.sample(range(100), rng.choice(edit_counts)):
            words[position] = f"changed{doc_id}-{position}"
        texts.append(" ".join(words))
    return texts


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.NEAR_DUPLICATE_GROUPS).fetchall()
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_words(200, seed=1)
    long_text = generate_text(60_000, seed=2)
    at_threshold = [" ".join(words[:length]) for length in (101, 81, 64)]
    chain = [
        " ".join(generate_words(200, seed=3)[start : start + 100])
        for start in range(90, -1, -10)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "Word",
        "wORD\r\n",
        "É",
        "é",
        "a b",
        "b a",
        "a b a b a",
        "b a b",
    ]
    texts = [*at_threshold, *chain, *edge_cases, long_text, f"{long_text} end"]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHash(shingle_words=2)),
        deduplicate_brute_force(texts, 2),
    )


def test_small_graph_uses_distributed_connected_components(spark, monkeypatch):
    monkeypatch.setattr(
        linking, "connected_components", spy := Mock(wraps=linking.connected_components)
    )
    texts = [
        generate_text(50, seed=1),
        generate_text(51, seed=1),
        generate_text(50, seed=2),
    ]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHash(shingle_words=2)),
        deduplicate_brute_force(texts, 2),
    )
    assert spy.called


def test_tiling_skewed_group_preserves_connectivity(spark, nothing_is_small):
    texts = (
        generate_near_duplicates(150, range(2, 10)) + [generate_text(30, seed=5)] * 80
    )
    expected = deduplicate_brute_force(texts, 2)
    assert 5 < len({root for _, _, root, _ in expected}) < 100
    assert_same_rows(
        find_near_duplicates(
            make_documents_df(spark, texts), MinHash(shingle_words=2), tile_rows=8
        ),
        expected,
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(shingle_words=1, permutations=4096, bits=bits)
    words = generate_words(600, seed=1)
    texts = pa.array(" ".join(words[start : start + 300]) for start in (0, 0, 100, 300))
    signatures = list_array_to_matrix(minhash.sketch(texts).field("signature")).view(
        np.uint64
    )
    assert signatures.shape == (4, 64 * bits)
    assert minhash.estimate(signatures[:1], signatures[1:]) == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(200, seed=1)
    docs_df = make_documents_df(
        spark,
        [f"{text} more", text, "again", "again", "nameless", None],
        [5, -3, 7, 7, None, 9],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "root"),
        [(-3, "mine"), (7, "mine"), (9, "mine")],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicates(make_documents_df(spark, []))) == []
