"""Tests for source mixing, checked against hand-computed targets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from flowwarden.llm import mixing, queries
from flowwarden.sources.tables import create_literal_table, write_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_records, collect_rows


def make_corpus_df(spark, records):
    return create_literal_table(
        spark, records, "doc_id long, source string, text string"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 500, "b": 100, "é": 0, None: 190}
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, source, "w\t" * size)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # Of the 1,200-word budget, Z and b are capped at 20 and 200, then the null source at 380. That leaves 600 for a.
    expected = [
        ("Z", 3.0, 20.0),
        ("a", 1.0, 600.0),
        ("b", 2.0, 200.0),
        ("é", 3.0, 0.0),
        (None, 1.0, 380.0),
    ]
    assert_same_rows(
        collect_rows(
            mixing.compute_sampling_rates(mixing.compute_document_sizes(docs_df)),
            "source",
            "weight",
            "target",
        ),
        expected,
    )


def test_documents_are_upsampled_at_source_rate_regardless_of_partitioning(
    spark, nothing_is_small
):
    records = [
        (doc_id, "hot" if doc_id % 4 else None, "one two") for doc_id in range(2000)
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, records)).withColumn(
        "copy", lit("replaced")
    )

    def mix_with_equal_weights(df):
        return mixing.mix_sources(
            df,
            lambda sources_df: sources_df.withColumn("weight", lit(1.0)),
            budget=1.2,
            max_rate=9,
        )

    result = mix_with_equal_weights(docs_df).collect()
    assert list(result[0].asDict()) == docs_df.columns
    assert result[0]["rate"] == result[0]["a.b"] == "mine"
    for source, expected_counts in (("hot", {1}), (None, {2, 3})):
        copy_counts = Counter(row.doc_id for row in result if row.source == source)
        assert set(copy_counts.values()) == expected_counts
        assert copy_counts.total() == pytest.approx(1200, rel=0.01)
    assert_same_rows(mix_with_equal_weights(docs_df.repartition(5)), result)


def test_mixing_handles_nulls_duplicates_and_empty_input(spark):
    records = [
        (None, "a", "x " * 50_000),
        (1, "b", None),
        (2, "b", ""),
        (3, "c", "y"),
        (3, "c", "y"),
    ]
    copy_counts = Counter(
        collect_rows(
            mixing.mix_sources(make_corpus_df(spark, records), budget=2), "doc_id"
        )
    )
    assert copy_counts == {(None,): 2, (3,): 4}
    assert collect_rows(mixing.mix_sources(make_corpus_df(spark, []))) == []


def test_job_reports_sampled_words_for_duplicate_and_null_ids(spark, tmp_path):
    # Source a is capped at twice its 4 words, which leaves b a target of exactly its own 4 words.
    records = [(1, "a", "w"), (None, "a", "w w w"), (1, "b", "w w"), (1, "b", "w w")]
    write_table(make_corpus_df(spark, records), str(tmp_path / "documents.parquet"))
    result = collect_rows(
        queries.source_mix(spark, str(tmp_path)), "doc_id", "source", "taken"
    )
    assert_same_rows(result, [(1, "a", 2), (None, "a", 6), (1, "b", 2), (1, "b", 2)])


def test_job_samples_each_source_close_to_its_target(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).collect()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_records(sample_dir, "documents")
    }
    assert_same_rows([(row.doc_id, row.size) for row in result], sizes.items())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert sum(
            row.taken for row in result if row.source == source
        ) == pytest.approx(target, rel=0.05)
