"""Evaluate the language classifier on held-out texts. Languages outside the sample dataset are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from tallyward.llm import queries
from tallyward.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_classifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_texts_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return training data with a 100:1 class imbalance and thousands of duplicates of one text."""
    rng = random.Random(1)
    languages = ["aa"] * 3000 + ["oo"] * 300 + ["ee"] * 30
    rows = [(generate_text(rng, 40, lang), lang) for lang in languages]
    return create_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [*rows, *[rows[-1]] * 2000, (None, "xx"), ("123", "xx"), ("kata", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_classifier(
        with_clashing_columns(labelled), TrainingConfig(sample_rows=300)
    )


def test_learns_rare_languages_from_bounded_sample(spark, model):
    rng = random.Random(2)
    held_out_df = create_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [(generate_text(rng, 20, lang).upper(), lang) for lang in [*SYLLABLES] * 100],
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        identify_languages(held_out_df, model)
        .where("lang_pred != lang OR rejected")
        .isEmpty()
    )


def test_training_is_independent_of_row_order(labelled, model):
    retrained_model = train_language_classifier(
        labelled.repartition(5), TrainingConfig(sample_rows=300)
    )
    assert (
        retrained_model.embeddings == model.embeddings
    ).all() and retrained_model.temperature == model.temperature


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    rng = random.Random(3)
    mostly_oo = f"{generate_text(rng, 20_000)} {generate_text(rng, 200_000, 'oo')}"
    texts = [
        None,
        "",
        "12 + 😀",
        "Съешь ещё этих мягких булок",
        "kata nama",
        "kata nama",
        mostly_oo,
    ]
    rows = (
        identify_languages(with_clashing_columns(create_texts_df(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    assert rows[3].rejected and rows[3].lang_pred in SYLLABLES
    assert [(row.lang_pred, row.rejected, row.fields) for row in rows[4:]] == [
        (lang, False, "extra") for lang in ("aa", "aa", "oo")
    ]
    assert rows[4].score == rows[5].score
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows, expected",
    [([], "und"), ([("kata", "aa")], "aa"), ([("zug", "oo"), ("kata", "aa")], "aa")],
)
def test_tiny_training_set_does_not_reject_valid_text(spark, rows, expected):
    result = identify_languages(
        create_texts_df(spark, ["taka", None]),
        train_language_classifier(create_df(spark, LABELLED_TEXT_SCHEMA, rows)),
    )
    assert_rows_equal(
        result.select("doc_id", "lang_pred", "rejected"),
        [(0, expected, False), (1, "und", True)],
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(4)
    rows = [
        (generate_text(rng, 40, lang), lang if rng.random() < 0.8 else wrong_lang)
        for lang, wrong_lang in [("aa", "oo"), ("oo", "aa")] * 2000
    ]
    model = train_language_classifier(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows[:3000])
    )
    predictions = identify_languages(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows[3000:]), model
    ).toPandas()
    assert predictions.score.mean() == pytest.approx(
        (predictions.lang_pred == predictions.lang).mean(), abs=0.05
    )
    assert predictions.rejected.mean() < 0.05


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.agg(
        expr("avg(int(lang_pred = lang))"), expr("avg(int(rejected))")
    ).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.02
