"""Tests for benchmark contamination detection. All questions and answers are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from flowwarden.llm import queries
from flowwarden.llm.decontamination import drop_contaminated, find_leaks, split_items
from flowwarden.llm.wand import BlockMaxIndex
from flowwarden.sources.tables import create_literal_table
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows, read_records, collect_rows

QUESTION = generate_text(20, seed=1)
ANSWER = generate_text(10, seed=2)
ESSAY = generate_text(300, seed=3)


def items(spark, *records):
    return create_literal_table(
        spark, records, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("block_entries", [1, 8, 500])
def test_search_matches_brute_force_scoring(block_entries):
    rng = np.random.default_rng(1)
    impacts = rng.random((40, 120)) * (
        rng.random((40, 120)) < np.linspace(0.6, 0.02, 40)[:, None]
    )
    query_term_mask = rng.random((300, 40)) < 0.2
    terms, entries = impacts.nonzero()
    index = BlockMaxIndex(terms, entries, impacts[terms, entries], block_entries)
    query_ids, query_terms = query_term_mask.nonzero()
    hits = sorted(index.search(query_ids, index.term_numbers(query_terms), 3.0))
    scores = query_term_mask @ impacts
    assert 100 < len(hits) < scores.size / 4
    assert [[query, entry] for query, entry, _ in hits] == np.argwhere(
        scores >= 3.0
    ).tolist()
    assert [score for *_, score in hits] == pytest.approx(scores[scores >= 3.0])


@pytest.mark.parametrize("shard_words", [10_000, 100])
def test_finds_leaks_regardless_of_position_and_formatting(spark, shard_words):
    texts = [
        f"{generate_text(50_000, seed=4)}\n{QUESTION}? {ANSWER}",
        f"{generate_text(31, seed=5)} {QUESTION.upper().replace(' ', ',\n ')} {generate_text(40, seed=6)}",
        ANSWER,
        QUESTION.replace(QUESTION.split()[9], "changed"),
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())),
        " ".join(QUESTION.split()[:8]),
        f"{ESSAY} 42",
        "42",
        f"{generate_text(9, seed=7)} {' '.join(ESSAY.split()[104:119])}",
        None,
        "",
    ]
    benchmark_df = items(
        spark,
        (7, QUESTION, ANSWER),
        (7, QUESTION, ANSWER),
        (8, ESSAY, "42"),
        (9, None, None),
        (10, "?", ""),
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts), benchmark_df, shard_words=shard_words
    )
    expected = [
        (0, 7, 1.0, 1.0),
        (1, 7, 1.0, 0.0),
        (2, 7, 0.0, 1.0),
        (3, 7, 0.95, 0.0),
        (6, 8, 1.0, 1.0),
    ]
    expected.append((8, 8, 0.05, 0.0))
    assert_same_rows(
        collect_rows(
            leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
        ),
        expected,
    )


@pytest.mark.parametrize("shard_words", [10_000, 100])
def test_keeps_clean_documents_and_preserves_columns(
    spark, nothing_is_small, shard_words
):
    docs_df = make_documents_df(
        spark,
        [QUESTION, QUESTION, "clean", None, "no id", ESSAY],
        [1, 1, 2, 3, None, 4],
    )
    clean_df = drop_contaminated(
        docs_df,
        items(spark, (None, QUESTION, None), (1, None, ESSAY)),
        shard_words=shard_words,
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(clean_df, "doc_id", "score"), [(2, "mine"), (3, "mine")]
    )


@pytest.mark.parametrize("edit", ["changed", "", "{} added"])
def test_finds_short_item_after_any_one_or_two_edits(spark, edit):
    words = generate_text(15, seed=8).split()
    # The edited copies are synthetic test data.
    edited_texts = [
        " ".join(
            edit.format(word) if position in edit_positions else word
            for position, word in enumerate(words)
        )
        for num_edits in (1, 2)
        for edit_positions in combinations(range(15), num_edits)
    ]
    clean_texts = [" ".join(words[10:]), " ".join(reversed(words)), " ".join(words[:6])]
    docs_df = make_documents_df(
        spark,
        (
            f"{generate_text(i, seed=9)} {text} {generate_text(9, 10)}"
            for i, text in enumerate(edited_texts + clean_texts)
        ),
    )
    leaks_df = find_leaks(
        docs_df, items(spark, (1, " ".join(words[:10]), " ".join(words[10:])))
    )
    assert_same_rows(
        collect_rows(leaks_df, "doc_id"),
        [(doc_id,) for doc_id in range(len(edited_texts))],
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        collect_rows(find_leaks(make_documents_df(spark, [QUESTION]), items(spark)))
        == []
    )
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, []), items(spark, (1, QUESTION, ANSWER))
            )
        )
        == []
    )


def test_splits_items_into_question_and_answer(spark):
    expected = {
        "Why? Is it so?\nAnswer: Yes": ("Why? Is it so?", " Yes"),
        "Why? Is it so? Yes": ("Why? Is it so?", " Yes"),
        "one two\nthree four five six?": ("one two three four", "five six?"),
        None: ("", ""),
    }
    split_df = split_items(
        create_literal_table(spark, enumerate(expected), "item_id long, text string")
    )
    assert collect_rows(split_df, "question", "answer") == list(expected.values())


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    benchmark_texts = [item["text"] for item in read_records(sample_dir, "benchmark")]
    docs = read_records(sample_dir, "documents")
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in benchmark_texts))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        ),
        expected,
    )
