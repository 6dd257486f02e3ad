"""Tests for toxicity scoring. All insults are synthetic test data and are not directed at anyone."""

import zlib

import pytest

from flowwarden.llm import queries
from flowwarden.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity, train
from flowwarden.sources.tables import create_literal_table
from tests.llm.support import (
    make_documents_df,
    generate_words,
    generate_text,
    load_sample_table,
)
from tests.support import assert_same_rows, collect_rows


def score_texts(spark, texts, model: ToxicityModel = ToxicityModel()) -> list[float]:
    return [
        score
        for (score,) in collect_rows(
            make_documents_df(spark, texts).select(score_toxicity(model)["score"])
        )
    ]


def make_labels_df(spark, records):
    return create_literal_table(spark, records, "doc_id long, toxic int")


def test_obfuscated_and_misspelt_terms_are_detected(spark):
    texts = [
        "IDIOT!!!",
        "1d10t",
        "id!ot",
        "$tupid",
        "st*pid",
        "stupiiiiid",
        "morron",
        "a$$hole",
        "*moron*",
        "imbecils",
    ]
    assert (
        min(score_texts(spark, [*texts, f"{generate_text(200_000, seed=1)} moron"]))
        > 0.5
    )


def test_benign_and_null_texts_score_low(spark):
    assert (
        max(
            score_texts(
                spark,
                [
                    "boron, a cupid and a pitch",
                    "an oxymoron",
                    "10107",
                    "",
                    None,
                    "$",
                    "!",
                ],
            )
        )
        < 0.2
    )


def test_quoted_insults_score_lower_than_direct_abuse(spark):
    quoted_texts = [
        'The sign read "go home, moron" today',
        "Er rief „Idiot“",
        "> what a moron",
        "He called me a moron",
    ]
    abusive_texts = [
        "What a moron",
        'It\'s "fine" says nothing, and it isn\'t, so that was a moron\'s "plan"',
    ]
    *quoted_scores, unquoted_score, between_quotes_score, targeted_score = score_texts(
        spark, [*quoted_texts, *abusive_texts, "You are a moron"]
    )
    assert (
        max(quoted_scores)
        < 0.5
        < unquoted_score
        == between_quotes_score
        < targeted_score
    )


def test_training_learns_toxic_terms_but_not_benign_words_in_duplicated_abuse(spark):
    toxic_texts = [
        f"{generate_text(20, seed)} zorblat {generate_text(5, -seed)} zorblat"
        for seed in range(1, 30)
    ]
    toxic_texts += ["innocent bystander zorblat zorblat zorblat"] * 40
    texts = [
        *toxic_texts,
        *(generate_text(25, seed) for seed in range(100, 300)),
        "innocent",
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = train(
        make_documents_df(spark, texts),
        make_labels_df(spark, [*labels, *labels, (None, 1), (0, None), (9999, 1)]),
    )
    exact_score, misspelt_score, benign_score = score_texts(
        spark, ["zorblat zorblat", "zorblatt z0rbl4t", "innocent bystander"], model
    )
    assert min(exact_score, misspelt_score) > 0.5 > benign_score


def test_unseen_insult_variants_are_detected_by_stem(spark):
    variants = [f"zorb{suffix}" for suffix in generate_words(82, seed=1)]
    toxic_texts = [
        f"{generate_text(20, seed + 2)} {variants[2 * seed]} {variants[2 * seed + 1]}"
        for seed in range(40)
    ]
    texts = [*toxic_texts, *(generate_text(22, seed) for seed in range(100, 300))]
    model = train(
        make_documents_df(spark, texts),
        make_labels_df(
            spark,
            [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        ),
    )
    unseen_score, unrelated_score = score_texts(
        spark, [" ".join(variants[80:]), "absorbing zorro"], model
    )
    assert unseen_score > 0.5 > unrelated_score


def test_training_learns_every_term_in_a_large_vocabulary(spark):
    insults = generate_words(3200, seed=1)
    texts = [*insults, *insults, *["fine"] * 3600]
    model = train(
        make_documents_df(spark, texts),
        make_labels_df(
            spark, [(doc_id, int(text != "fine")) for doc_id, text in enumerate(texts)]
        ),
    )
    matches = collect_rows(
        make_documents_df(spark, insults).select(score_toxicity(model)["terms"])
    )
    assert all(terms for (terms,) in matches)


@pytest.mark.parametrize(
    ("texts", "known"), [([], []), (["a"], []), (["a", "b"], [(0, 1), (1, 1)])]
)
def test_training_without_both_classes_returns_default_model(spark, texts, known):
    assert (
        train(make_documents_df(spark, texts), make_labels_df(spark, known))
        == ToxicityModel()
    )


def test_training_handles_null_and_empty_texts(spark):
    model = train(
        make_documents_df(spark, [None, ""]), make_labels_df(spark, [(0, 1), (1, 0)])
    )
    assert (
        score_texts(spark, [None], model)[0]
        < 0.5
        < score_texts(spark, ["moron"], model)[0]
    )


def test_drop_toxic_preserves_non_toxic_rows_and_all_columns(spark):
    docs_df = make_documents_df(spark, ["moron", "fine", "fine", None], [1, 2, 2, None])
    assert_same_rows(
        drop_toxic(docs_df, ToxicityModel()),
        docs_df.filter("text IS DISTINCT FROM 'moron'"),
    )
    assert collect_rows(drop_toxic(docs_df.limit(0), ToxicityModel())) == []


def test_job_meets_precision_and_recall_targets_on_held_out_documents(
    spark, large_sample_dir
):
    labels_df = load_sample_table(spark, large_sample_dir, "labels")
    scored_rows = (
        queries.toxicity_scores(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_sample_dir, tmp_path):
    load_sample_table(spark, small_sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flip_held_out_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    flipped_labels_df = load_sample_table(spark, small_sample_dir, "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, small_sample_dir)
