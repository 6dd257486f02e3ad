"""Tests that joins by ID match a plain join regardless of join strategy."""

import pytest

from flowwarden.llm import frames
from flowwarden.sources.tables import create_literal_table
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "marks", [[(1, 10), (1, 11), (-3, None), (None, 12), (9, 13)], []]
)
def test_bloom_filtered_join_matches_plain_join(spark, nothing_is_small, how, marks):
    docs_df = make_documents_df(
        spark, ["a", "a", None, "", "b"], [1, 1, 2, -3, None]
    ).selectExpr("*", "0 AS bitmap")
    right_df = create_literal_table(spark, marks, "doc_id int, mark long")
    actual_df = frames.join_by_id(docs_df, right_df, how)
    expected_df = docs_df.join(right_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 4), "id"
    )
    ((true_positives, false_positives),) = collect_rows(
        candidates_df.selectExpr("count_if(id % 4 = 0)", "count_if(id % 4 > 0)")
    )
    assert (true_positives, false_positives + unmatched_df.count()) == (50_000, 150_000)
    assert false_positives < 150


def test_saturated_bloom_filter_does_not_change_join_result(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(frames, "_BITMAPS", 1)
    odd_ids_df = frames.join_by_id(
        spark.range(60_000), spark.range(0, 60_000, 2), "anti", "id"
    )
    assert sorted(collect_rows(odd_ids_df)) == [
        (number,) for number in range(1, 60_000, 2)
    ]
