"""Tests for the weakly supervised quality scorer, checked against known accuracies and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import queries
from flowwarden.llm.heuristics import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    SILENT,
    compute_votes,
)
from flowwarden.llm.quality import fit_label_model, quality, train
from tests.llm.support import make_documents_df, generate_text, load_sample_table
from tests.support import collect_rows


def good_text(seed: int) -> str:
    return "\n".join(
        f"The {generate_text(4, seed * 9 + line_no)} of a {generate_text(3, -seed * 9 - line_no - 1)}."
        for line_no in range(9)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(40_000) < 0.7
    voted_good = is_good[:, None] == (rng.random((len(is_good), 5)) < accuracies)
    votes = np.where(
        rng.random(voted_good.shape) < 0.3, SILENT, np.where(voted_good, GOOD, BAD)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_each_corruption_type_is_flagged_by_multiple_labelling_functions():
    # The low-quality samples are deliberately corrupted for this test.
    text = good_text(1)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy " * 300,
        "\n".join([text] * 4),
    ]
    clean_votes, *corrupted_votes, empty_votes, null_votes = compute_votes(
        pa.array([text, *corrupted_texts, "", None])
    )
    assert clean_votes.tolist() == [GOOD] * len(LABELLING_FUNCTIONS)
    assert all((votes == BAD).sum() >= 2 for votes in corrupted_votes)
    assert set(empty_votes) == set(null_votes) == {SILENT}


def test_scorer_generalises_to_unseen_text_and_handles_nulls_and_blanks(spark):
    texts = [
        good_text(seed) if seed % 5 else good_text(seed).replace(" ", "### ")
        for seed in range(300)
    ]
    model = train(
        make_documents_df(spark, [*texts, None, "", texts[1]], [*range(302), None]),
        sample_size=100,
    )
    unseen_texts = [
        "\n".join(map(good_text, range(1000, 2000))),
        good_text(999).replace(" ", "%%% "),
        None,
        " ",
    ]
    long_score, corrupted_score, null_score, blank_score = (
        score
        for (score,) in collect_rows(
            make_documents_df(spark, unseen_texts).select(quality(model))
        )
    )
    assert long_score > 0.9
    assert corrupted_score < 0.5
    assert null_score == blank_score == 0


def test_model_trained_on_clean_or_empty_corpus_accepts_good_text(spark):
    for texts in (map(good_text, range(30)), []):
        model = train(make_documents_df(spark, texts))
        assert (
            make_documents_df(spark, [good_text(99)]).select(quality(model)).first()[0]
            >= 0.5
        )


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    labels_df = load_sample_table(spark, sample_dir, "labels")
    scored_rows = (
        queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    for label in (0, 1):
        is_correct = [row.kept == label for row in scored_rows if row.quality == label]
        assert sum(is_correct) >= 0.95 * len(is_correct)
