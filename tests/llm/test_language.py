"""Tests for the byte network and language identification, using two small synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import byte_network, jobs, language
from tests.comparison import to_tuples
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
SYLLABLES = {"north": "sk ør ve nd ig", "south": "ta ño li ma cu"}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (n, generate_words(n, 60, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    rows += [(50, None, "silent"), (51, "123", "digits"), (52, "unlabelled", None)]
    return language.fit_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA), steps=80
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(257, size=(6, 20))
    classes = np.arange(6) % 3
    trained = byte_network.train(windows, classes, steps=2)
    network = byte_network.ByteNetwork(*(weights.astype(float) for weights in trained))

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[range(6), classes]).mean()

    for weights, gradient in zip(network, network.gradient(windows, classes)):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    true_labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    masked_lang = F.when(jobs.held_out(), "wrong").otherwise(F.col("lang"))
    docs = jobs.read_table(spark, medium_data).withColumn("lang", masked_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_words(1, 3000, SYLLABLES['north'])} {generate_words(2, 9000, SYLLABLES['south'])}"
    (row,) = language.identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.75, abs=0.03))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, model, rows):
    docs = make_documents_df(spark, rows)
    predictions_df = language.identify_languages(docs, model)
    assert model.languages == list(SYLLABLES)
    no_letter_flags = [(i, not any(map(str.isalpha, text or ""))) for i, text in rows]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und' AND score = 0"),
        no_letter_flags,
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(i,) for i, rejected in no_letter_flags if not rejected],
    )


def test_untrained_model_predicts_und_and_keeps_texts_with_letters(spark):
    docs = make_documents_df(
        spark, [(1, "some words", None), (2, "42", None)], LABELLED_SCHEMA
    )
    untrained = language.fit_language_model(docs)
    predictions_df = language.identify_languages(docs, untrained)
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0.0)] * 2
    assert to_tuples(
        language.filter_by_language_score(docs, untrained).select("doc_id")
    ) == [(1,)]


def test_small_training_sample_includes_rare_language(spark):
    rows = [
        (n, generate_words(n, 5), "rare" if n < 3 else "common") for n in range(3000)
    ]
    fitted = language.fit_language_model(
        make_documents_df(spark, rows, LABELLED_SCHEMA), max_documents=10, steps=1
    )
    assert fitted.languages == ["common", "rare"]
