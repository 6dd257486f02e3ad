"""Tests for line deduplication against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm.edit_distance import are_similar
from flowwarden.llm.line_dedup import (
    LineSimilarity,
    block_masks,
    fingerprint_lines,
    remove_repeated_lines,
    repeated_lines,
)
from tests.llm.support import (
    make_documents_df,
    find_connected_components,
    generate_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def compute_fingerprints(lines: list[str]) -> np.ndarray:
    return (
        fingerprint_lines(pa.array(lines))
        .flatten()
        .field("simhash")
        .to_numpy()
        .view(np.uint64)
    )


def make_line_variant(num_words: int, seed: int, variant: int) -> str:
    words = generate_words(num_words, seed)
    words[variant % num_words] = f"other{variant}"
    return " ".join(words)


def test_keeps_one_line_per_connected_component(spark, nothing_is_small):
    lines = [
        make_line_variant(30, seed, variant)
        for seed in range(4)
        for variant in range(40)
    ]
    lines += [
        " ".join(Random(shuffle_seed).sample(generate_words(30, seed=9), 30))
        for shuffle_seed in range(20)
    ] + lines[:20]
    Random(1).shuffle(lines)
    indices = range(len(lines))
    roots = find_connected_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if are_similar(lines[a], lines[b], 80)
        ),
    )
    expected = [
        (*divmod(index, 4), *divmod(root, 4))
        for index, root in roots.items()
        if index != root
    ]
    assert 100 < len(expected) <= len(lines) - 24
    docs_df = make_documents_df(
        spark, ("\n".join(lines[start : start + 4]) for start in indices[::4])
    )
    assert_same_rows(repeated_lines(docs_df, tile_rows=8), expected)


def test_short_and_heavily_edited_lines_match_brute_force_grouping(spark):
    # The footers and typos are synthetic test data.
    lines, rng = [
        "copyright 2023 acme",
        "copyright 2024 acme",
        "enble",
        "inble",
        "版权所有翻印必究",
        "版权所有复印必究",
    ], Random(1)
    for length in [*range(4, 60), 119, 120, 399, 400]:
        line, position = generate_text(80, seed=length)[:length].strip(), rng.randrange(
            length - 1
        )
        lines += [line, f"{line[:position]}7{line[position + length % 2 :]}"]
    for seed in range(500, 510):
        words = generate_words(12, seed)
        lines += [
            " ".join(words),
            " ".join(word + "s" * (i % 2) for i, word in enumerate(words)),
        ]
    indices = range(len(lines))
    roots = find_connected_components(
        indices,
        (
            (a, b)
            for a, b in combinations(indices, 2)
            if are_similar(lines[a], lines[b], 80)
        ),
    )
    expected = [
        (position, 0, root, 0) for position, root in roots.items() if position != root
    ]
    assert len(expected) > 70
    assert_same_rows(repeated_lines(make_documents_df(spark, lines)), expected)


def test_deduplicates_large_cluster_and_keeps_dissimilar_line(spark):
    words = generate_words(300, seed=1)
    dissimilar_df = make_documents_df(spark, [" ".join(words * 2)], [777]).select(
        "doc_id", "text"
    )
    near_duplicates_df = spark.range(1000, 6000).selectExpr(
        "id AS doc_id", f"concat('{' '.join(words)} ', id) AS text"
    )
    removal_stats_df = repeated_lines(
        near_duplicates_df.union(dissimilar_df)
    ).selectExpr("count(*)", "min(doc_id)", "collect_set(kept_doc_id)")
    assert collect_rows(removal_stats_df) == [(4999, 1001, [1000])]


def test_preserves_remaining_lines_byte_for_byte(spark):
    long_line = generate_text(40_000, seed=1)
    cases = {
        0: (
            "All rights reserved.\r\n\n  Kept  \r\n---\nkept",
            "All rights reserved.\r\n\n  Kept  \r\n---",
            [4],
        ),
        1: ("ALL  RIGHTS — reserved", "", [0]),
        2: (f"---\n{long_line}\n", f"---\n{long_line}\n", []),
        3: (f"Own line\n{long_line} typo\n", "Own line\n", [1]),
        4: (None, None, []),
        5: ("", "", []),
    }
    docs_df = make_documents_df(
        spark,
        [*(text for text, *_ in cases.values()), cases[3][0], "No id"],
        [*cases, 3, None],
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [
        (doc_id, text, removed, "mine") for doc_id, (_, text, removed) in cases.items()
    ]
    assert_same_rows(
        collect_rows(result_df, "doc_id", "text", "removed_lines", "lines"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(make_documents_df(spark, []))) == []


def test_hamming_distance_separates_most_near_duplicates_from_unrelated_lines():
    originals = compute_fingerprints([generate_text(40, seed) for seed in range(500)])
    variants = compute_fingerprints(
        [make_line_variant(40, seed, seed) for seed in range(500)]
    )
    assert (np.bitwise_count(originals ^ variants) <= 3).mean() > 0.85
    assert LineSimilarity().close(originals, variants).mean() > 0.97
    assert np.bitwise_count(originals[1:] ^ originals[:-1]).min() > 12


@pytest.mark.parametrize("lines", [0, 10**8, 10**11])
def test_block_masks_tolerate_any_three_differing_bits(lines):
    masks = block_masks(3, lines)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize(("lines", "tables"), [(10**6, 6), (10**8, 12), (10**10, 30)])
def test_similar_fingerprints_share_bucket_and_cell_at_each_corpus_size(lines, tables):
    rng = Random(1)
    masks = np.array(block_masks(5, lines)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), 5)) for _ in range(50_000)],
        np.uint64,
    )
    assert len(masks) == tables
    assert (differences & masks[:, None] == 0).any(axis=0).all()
    assert (np.array(LineSimilarity().cell_keys(differences)) == 0).any(axis=0).all()
