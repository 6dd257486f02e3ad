"""Tests for line bucket prefiltering and the bounds that skip most edit distance computations. All lines are synthetic."""

from itertools import permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from flowwarden.llm import line_dedup, linking, sieve
from flowwarden.llm.arrays import from_bytes, mix64, to_bytes
from flowwarden.llm.edit_distance import (
    _changed_passages,
    _EncodedLines,
    are_similar,
    lcs_lengths,
    edit_distance,
    char_bit_planes,
    similar_pairs,
)
from flowwarden.llm.letter_grams import (
    GRAM_LETTERS,
    sketches_match,
    ngram_fingerprints,
    in_length_class,
    lengths_compatible,
)
from flowwarden.llm.line_partners import LongLineMatcher, ShortLineMatcher
from flowwarden.llm.shared_keys import shared_keys
from tests.llm.support import (
    make_documents_df,
    find_connected_components,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_edit_distance(left: str, right: str) -> int:
    dp = np.add.outer(range(len(left) + 1), range(len(right) + 1)).tolist()
    for row, column in product(range(len(left)), range(len(right))):
        substitution_cost = dp[row][column] + (left[row] != right[column])
        dp[row + 1][column + 1] = min(
            substitution_cost, dp[row][column + 1] + 1, dp[row + 1][column] + 1
        )
    return dp[-1][-1]


def generate_edited_pairs(count: int, max_length: int) -> list[tuple[str, str]]:
    rng, pairs = Random(1), []
    for _ in range(count):
        line = edited = "".join(rng.choices("abé ", k=rng.randint(1, max_length)))
        for _ in range(rng.randint(0, len(line) // 2)):
            position = rng.randint(0, len(edited))
            edited = (
                edited[:position]
                + rng.choice(["", "a", "c", " "])
                + edited[position + rng.randint(0, 1) :]
            )
        pairs.append((line, edited[:max_length] or "a"))
    return pairs


def test_only_lines_with_a_candidate_match_reach_bucket_linking(spark, monkeypatch):
    original_linked_groups = line_dedup.linked_groups
    entry_counts = []

    def spy_linked_groups(items_df, *args):
        entry_counts.append(items_df.agg(F.sum(size("buckets"))).first()[0])
        return original_linked_groups(items_df, *args)

    monkeypatch.setattr(line_dedup, "linked_groups", spy_linked_groups)
    monkeypatch.setattr(line_dedup, "_LINES_PER_TURN", 500)
    lines = [generate_text(5 + seed % 90, seed) for seed in range(1000)]
    duplicates_df = line_dedup.repeated_lines(
        make_documents_df(spark, [*lines, *(f"{line}s" for line in lines[:90])])
    )
    assert_same_rows(
        duplicates_df, [(1000 + doc_id, 0, doc_id, 0) for doc_id in range(90)]
    )
    assert entry_counts[0] < 600


def test_hot_bucket_keeps_members_from_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_CROWD", 20)
    form_expr = "if(id < 100 OR id = 250, 'the very same words in this line', md5(string(id))) AS form"
    items_df = spark.range(300, numPartitions=3).selectExpr("id AS digest", form_expr)
    tag_counts_df = (
        sieve.with_partner(items_df, ShortLineMatcher(80, 1), entries=10_000)
        .groupBy("tag")
        .count()
    )
    assert sorted(collect_rows(tag_counts_df)) == [
        (tag, 32) for tag in [*range(100), 250]
    ]


def test_hot_bucket_is_not_split_by_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_CROWD", 20)
    form_expr = "if(id < 200 OR id = 250, 'the very same words in this line', md5(string(id))) AS form"
    items_df = spark.range(300, numPartitions=3).selectExpr("id AS digest", form_expr)
    bucket_counts_df = (
        sieve.with_partner(items_df, ShortLineMatcher(80, 1), entries=1_000_000)
        .groupBy("bucket")
        .count()
    )
    assert collect_rows(bucket_counts_df, "count") == [(201,)] * 32


def test_unique_lines_skip_shuffle_and_dissimilar_lines_with_shared_prefix_skip_linking(
    spark, monkeypatch
):
    original_with_partner = line_dedup.with_partner
    original_linked_groups = line_dedup.linked_groups
    shuffled_counts = []
    linked_counts = []

    def spy_with_partner(items_df, matcher, entries):
        shuffled_counts.append(entries * ("prints" in items_df.columns))
        return original_with_partner(items_df, matcher, entries)

    def spy_linked_groups(items_df, *args):
        linked_counts.append(items_df.select("id").distinct().count())
        return original_linked_groups(items_df, *args)

    monkeypatch.setattr(line_dedup, "with_partner", spy_with_partner)
    monkeypatch.setattr(line_dedup, "linked_groups", spy_linked_groups)
    lines = [
        f"{generate_text(20, seed // 2)[:50]} {generate_text(20, 500 + seed)[:40]}"
        for seed in range(200)
    ]
    lines += [generate_text(40, seed) for seed in range(1000, 2000)]
    duplicates_df = line_dedup.repeated_lines(
        make_documents_df(spark, [*lines, f"{lines[7]}s"])
    )
    assert collect_rows(duplicates_df) == [(1200, 0, 7, 0)]
    # The 201 lines that carry character data are shuffled for every band; the unique long lines are never shuffled.
    assert shuffled_counts == [201 * 32, 0]
    assert linked_counts[0] < 20


def test_lines_with_incompatible_lengths_are_not_shuffled(spark, monkeypatch):
    original_with_partner = line_dedup.with_partner
    shuffled_counts = []

    def spy_with_partner(items_df, matcher, entries):
        shuffled_counts.append(entries * ("prints" in items_df.columns))
        return original_with_partner(items_df, matcher, entries)

    monkeypatch.setattr(line_dedup, "with_partner", spy_with_partner)
    lines = [
        generate_text(100, seed)[:length]
        for seed in range(100)
        for length in (200, 300)
    ]
    assert (
        collect_rows(line_dedup.repeated_lines(make_documents_df(spark, lines))) == []
    )
    assert shuffled_counts == [0]


@pytest.mark.parametrize("percent", [0, 50, 80, 100])
def test_key_filter_passes_lines_at_length_ratio_boundary(spark, percent):
    matcher = LongLineMatcher(percent, 4)
    longer_lengths = np.geomspace(60, 1_000_000, 500).astype(int)
    fingerprints = np.zeros(2 * len(longer_lengths), matcher._print)
    fingerprints["length"] = [
        *longer_lengths,
        *np.maximum(-(-longer_lengths * percent // 100), 1),
    ]
    fingerprints["bands"] = np.arange(len(fingerprints))[:, None] % len(longer_lengths)
    batch = pa.record_batch(
        {"digest": np.arange(len(fingerprints)), "prints": to_bytes(fingerprints)}
    )
    with shared_keys(
        spark.createDataFrame(pa.table(batch)), matcher.keys, 3_000_000, matcher.reach
    ) as key_filter:
        assert key_filter.passes(matcher.entries(batch)[1]).all()


def test_key_filter_passes_all_shared_keys_with_few_false_positives(spark):
    # In id order: keys shared by two items, one hot key, unique keys, then duplicates of the unique-key items.
    key_expr = "CASE WHEN id < 200 THEN id % 100 WHEN id < 5000 THEN 100 ELSE digest END AS key"
    items_df = (
        spark.range(15_000)
        .selectExpr("id", "if(id < 10000, id, id - 5000) AS digest")
        .selectExpr("digest", key_expr)
    )
    with shared_keys(
        items_df.repartition(4),
        lambda batch: mix64(batch["key"].to_numpy().view("u8"))[None],
        15_000,
    ) as key_filter:
        pass_mask = key_filter.passes(mix64(np.arange(10_000, dtype=np.uint64)))
    assert pass_mask[:101].all()
    assert pass_mask[5000:].sum() < 100
    assert 5000 <= key_filter.entries < 5200


@pytest.mark.parametrize("longs", [1, 2, 3])
def test_lcs_lengths_match_dynamic_programming_reference(longs):
    def reference_lcs_length(left: str, right: str) -> int:
        dp = np.zeros((len(left) + 1, len(right) + 1), int).tolist()
        for row, column in product(range(len(left)), range(len(right))):
            match_length = dp[row][column] + (left[row] == right[column])
            dp[row + 1][column + 1] = max(
                match_length, dp[row][column + 1], dp[row + 1][column]
            )
        return dp[-1][-1]

    pairs = generate_edited_pairs(100, 64 * longs)
    left_encoded, right_encoded = (
        (char_bit_planes(side, 8, longs).T, np.array([*map(len, side)]))
        for side in zip(*pairs, strict=True)
    )
    assert lcs_lengths(*left_encoded, *right_encoded).tolist() == [
        reference_lcs_length(*pair) for pair in pairs
    ]


@pytest.mark.parametrize("percent", [20, 50, 80, 100])
def test_lines_are_close_if_sketches_match_in_any_shared_length_class(percent):
    left_lines = [
        generate_text(200, length)[:length].strip() for length in range(5, 600, 3)
    ]
    right_lines = [
        line[: len(line) * 2 // 3] + "7" * (len(line) // (3 + len(line) % 4))
        for line in left_lines
    ]
    similarity = line_dedup._CombinedSimilarity(
        line_dedup.LineSimilarity(percent=percent)
    )
    sketches = (
        from_bytes(similarity.sketches(pa.array(side)), "u8").reshape(len(side), -1)
        for side in (left_lines, right_lines)
    )
    is_close = similarity.close(*sketches)
    lengths = np.array([[*map(len, side)] for side in (left_lines, right_lines)])
    for length_class in range(len(GRAM_LETTERS)):
        is_match = sketches_match(
            ngram_fingerprints(left_lines, length_class)[0].T,
            ngram_fingerprints(right_lines, length_class)[0].T,
        )
        assert is_close[
            is_match
            & in_length_class(lengths, length_class, percent).all(axis=0)
            & lengths_compatible(*lengths, percent)
        ].all()


def test_prefilter_keeps_exactly_the_entries_with_a_candidate_match():
    rng = np.random.default_rng(1)
    matcher = line_dedup._SimHashBlockMatcher(line_dedup.LineSimilarity(), [0x3F])
    random_hashes = rng.integers(0, 1 << 62, 3000)
    near_duplicate_hashes = 1 << rng.integers(6, 62, 400) | 1 << rng.integers(
        6, 62, 400
    )
    fingerprints = rng.permutation(
        np.concatenate(
            [random_hashes, random_hashes[:1000] ^ 1 << 40, near_duplicate_hashes]
        )
    )
    batch = pa.record_batch(
        {"digest": np.arange(len(fingerprints)), "simhash": fingerprints}
    )
    filtered_batch = pa.concat_batches(
        list(
            sieve._filter_partitions(
                matcher, sieve._partition_entries(matcher, 3, [batch, batch])
            )
        )
    )
    differing_bits = (fingerprints ^ fingerprint for fingerprint in fingerprints)
    match_counts = np.array(
        [
            ((bits & 0x3F == 0) & (np.bitwise_count(bits) <= 5)).sum() - 1
            for bits in differing_bits
        ]
    )
    assert (
        sorted(filtered_batch["tag"].to_pylist())
        == np.flatnonzero(match_counts).tolist()
    )


def test_distinct_items_unpacks_and_deduplicates_packed_rows():
    digests = np.array([5, 7, 5, 9, 7, 1])
    counts = np.array([3, 1, 2])
    packed_batch = pa.record_batch(
        {"digest": to_bytes(digests, counts), "prints": [b"aabbaa", b"cc", b"bbdd"]}
    )
    (distinct_batch,) = sieve.distinct_items([packed_batch])
    assert distinct_batch.to_pydict() == {
        "digest": [5, 7, 9, 1],
        "prints": [b"aa", b"bb", b"cc", b"dd"],
    }


def test_distance_bounds_do_not_change_similarity_results():
    for left, right in generate_edited_pairs(600, 100):
        distance = reference_edit_distance(left, right)
        length = max(len(left), len(right))
        assert edit_distance(left, right) == distance
        for percent in range(0, 101, 5):
            assert are_similar(left, right, percent) == (
                distance * 100 <= length * (100 - percent)
            )


def test_edit_distance_exits_early_when_limit_is_exceeded():
    assert 10 < edit_distance("a" * 1000, "b" * 1000, limit=10) < 100


def test_edit_distance_of_long_lines_is_exact_up_to_limit():
    pairs = generate_edited_pairs(12, 400)
    for left, right in [
        *pairs,
        *(
            (line, line[len(line) // 8 :] + "版" * (len(line) // 9))
            for line, _ in pairs
        ),
    ]:
        distance = reference_edit_distance(left, right)
        assert (
            edit_distance(left, right)
            == edit_distance(left, right, distance)
            == distance
        )
        assert edit_distance(left, right, distance - 1) >= distance


def test_short_line_matcher_prunes_only_dissimilar_pairs():
    pairs = generate_edited_pairs(600, 50)
    matcher = ShortLineMatcher(80, 1)
    line_indices, _, fields = matcher.entries(
        pa.record_batch({"form": [line for pair in pairs for line in pair]})
    )
    entries = {
        name: field.T for (name, *_), field in zip(matcher.fields, fields, strict=True)
    }
    entry_offsets = np.searchsorted(line_indices, np.arange(2 * len(pairs)))
    assert matcher.possible(entries, entry_offsets[::2], entry_offsets[1::2])[
        [are_similar(*pair, 80) for pair in pairs]
    ].all()
    assert (
        matcher.possible(entries, entry_offsets[:-2:2], entry_offsets[2::2]).mean()
        < 0.05
    )


@pytest.mark.parametrize("longest", [5, 70, 200, 700])
def test_batch_similarity_matches_pairwise_edit_distance(longest):
    pairs = generate_edited_pairs(500, longest)
    pairs += [
        (line, line[len(line) // 10 :] + "版" * (len(line) // 10))
        for line, _ in pairs[:200]
    ]
    lines = [line for pair in pairs for line in pair]
    left_indices = np.arange(2 * len(pairs))
    distances, lengths = np.repeat(
        [(edit_distance(*pair), max(map(len, pair))) for pair in pairs], 2, axis=0
    ).T
    for percent in (0, 50, 80, 90, 100):
        assert (
            similar_pairs(lines, left_indices, left_indices ^ 1, percent)
            == (distances * 100 <= lengths * (100 - percent))
        ).all()


def test_symbol_collisions_do_not_cause_false_matches():
    rng = Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(200)]
    lines = []
    for _ in range(2000):
        chars = rng.choices(alphabet, k=30)
        lines.append("".join(chars))
        for position in rng.sample(range(30), rng.choice([6, 7])):
            chars[position] = rng.choice(alphabet)
        lines.append("".join(chars))
    left_indices = np.arange(0, len(lines), 2)
    expected = [edit_distance(lines[i], lines[i + 1]) <= 6 for i in left_indices]
    assert similar_pairs(lines, left_indices, left_indices + 1, 80).tolist() == expected


def get_confirmed_groups(lines: list[str], **column_overrides: list) -> dict[int, int]:
    """Map each line ID to its group after link verification. By default, all lines share one tile and sketch."""
    ids = list(range(len(lines)))
    zeros = [0] * len(lines)
    all_true = [True] * len(lines)
    default_columns = {
        "bucket": zeros,
        "tile": zeros,
        "id": ids,
        "root": ids,
        "sketch": zeros,
        "asks": all_true,
        "answers": all_true,
    }
    tiles = pa.record_batch(default_columns | column_overrides | {"content": lines})
    (links,) = linking._verify_links_in_tiles(line_dedup.LineSimilarity(), [tiles])
    return find_connected_components(ids, zip(*links.to_pydict().values(), strict=True))


@pytest.fixture
def judged_singly(monkeypatch) -> list:
    compared_pairs = []

    def spy_changed_passages(*pair):
        compared_pairs.append(pair)
        return _changed_passages(*pair)

    monkeypatch.setattr(
        "flowwarden.llm.edit_distance._changed_passages", spy_changed_passages
    )
    return compared_pairs


def test_dissimilar_lines_with_shared_prefix_are_not_compared_individually(
    judged_singly,
):
    lines = [
        f"{generate_text(20, seed=0)} {generate_text(30, seed)}"
        for seed in range(1, 101)
    ]
    assert get_confirmed_groups([*lines, f"{lines[70]}s"]) == {
        line_id: line_id for line_id in range(100)
    } | {100: 70}
    assert len(judged_singly) < 300


def test_many_near_duplicates_are_not_compared_individually(judged_singly):
    lines = [
        f"{generate_text(20, seed)}{suffix}"
        for seed in range(500)
        for suffix in ("", "s")
    ]
    left_indices = np.arange(0, len(lines), 2)
    assert similar_pairs(lines, left_indices, left_indices + 1, 80).all()
    assert judged_singly == []


def test_dissimilar_pairs_are_rejected_before_reading_half_their_characters(
    monkeypatch,
):
    original_read_block = _EncodedLines._read_block
    char_counts = []

    def spy_read_block(symbols, steps, pattern, text_block, *band_args):
        char_counts.append(text_block.size)
        original_read_block(symbols, steps, pattern, text_block, *band_args)

    monkeypatch.setattr(_EncodedLines, "_read_block", spy_read_block)
    lines = [generate_text(300, seed)[:1000] for seed in range(400)]
    left_indices = np.arange(0, 400, 2)
    assert not similar_pairs(lines, left_indices, left_indices + 1, 80).any()
    assert 0 < sum(char_counts) < 500 * len(left_indices)


def test_large_cluster_on_both_sides_of_a_tile_needs_few_comparisons(judged_singly):
    lines = [f"{generate_text(20, seed=0)} {i}" for i in range(400)]
    is_query = [True, False] * 200
    assert set(
        get_confirmed_groups(lines, asks=is_query, answers=is_query[::-1]).values()
    ) == {0}
    assert len(judged_singly) < 2 * len(lines)


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_links_exactly_the_similar_query_candidate_pairs_in_each_tile(
    monkeypatch, at_once
):
    monkeypatch.setattr(linking, "_SKETCH_PAIRS", at_once)
    monkeypatch.setattr(linking, "_CONTENT_PAIRS", at_once)
    rng, ids = Random(1), range(300)
    lines = ["".join(rng.choices("ab", k=12)) for _ in ids]
    tiles = sorted(rng.choices(range(20), k=len(ids)))
    is_query = [rng.random() < 0.5 for _ in ids]
    is_candidate = [
        tile % 2 == 0 or not query_flag
        for tile, query_flag in zip(tiles, is_query, strict=True)
    ]
    candidate_pairs = (
        (a, b)
        for a, b in permutations(ids, 2)
        if tiles[a] == tiles[b] and is_query[a] and is_candidate[b]
    )
    expected = find_connected_components(
        ids, ((a, b) for a, b in candidate_pairs if are_similar(lines[a], lines[b], 80))
    )
    assert 100 < len(set(expected.values())) < 280
    assert (
        get_confirmed_groups(lines, tile=tiles, asks=is_query, answers=is_candidate)
        == expected
    )
