"""Tests for the block-max index and toxicity scoring. The toxic term and texts are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import jobs, toxicity
from quoteloom.llm.block_max import BlockMaxIndex
from quoteloom.llm.terms import count_terms
from tests.comparison import to_tuples
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
    generate_words,
)
from tests.rows import frame

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_search_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (650, 40)) * (
        rng.random((650, 40)) < np.linspace(0, 0.2, 40)
    )
    example_ids, term_ids = vectors[:600].nonzero()
    index = BlockMaxIndex(
        example_ids,
        term_ids,
        vectors[example_ids, term_ids].astype(float),
        40,
        block_size,
    )
    for query in vectors[600:]:
        scores = vectors[:600] @ query
        expected_ids = [i for i in np.argsort(-scores, kind="stable")[:5] if scores[i]]
        actual_ids, actual_scores = index.nearest(
            query.nonzero()[0], query[query > 0], 5
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_terms_are_lowercased_words_and_stems():
    vocabulary, row_indices, term_ids, counts = count_terms(
        pa.array(["", "Écrit,écrit! a-b", "?!"])
    )
    assert set(row_indices) == {1}
    term_counts = dict(zip(vocabulary.take(term_ids).to_pylist(), counts))
    assert term_counts == {"écrit": 2, "écri*": 2, "écrit*": 2, "a": 1, "b": 1, "*": 4}


def test_tf_idf_vectors_weight_log_term_frequency_by_idf():
    bags_of_words = pa.array(
        [{"terms": [], "counts": []}, {"terms": [0, 2], "counts": [1, 3]}]
    )
    (empty_ids, _), (term_ids, weights) = toxicity.compute_tf_idf_vectors(
        bags_of_words, np.array([2.0, 9.0, 1.0])
    )
    raw_weights = np.array([2, 1 + math.log(3)])
    assert (len(empty_ids), term_ids.tolist()) == (0, [0, 2])
    assert weights == pytest.approx(raw_weights / math.hypot(*raw_weights))


def test_held_out_precision_and_recall_without_label_leakage(
    spark, medium_data, tmp_path
):
    true_labels = dict(read_table_rows(medium_data, "labels", "doc_id", "toxic"))
    result_df = jobs.toxicity_scores(spark, medium_data)
    outcomes = [
        (true_labels[i], p)
        for i, held_out, _, p, _ in to_tuples(result_df)
        if held_out and i in true_labels
    ]
    tp = outcomes.count((1, 1))
    assert (
        tp / (tp + outcomes.count((0, 1))) > 0.9
        and tp / (tp + outcomes.count((1, 0))) > 0.7
    )

    flipped_label = F.when(jobs.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = jobs.read_table(spark, medium_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    rescored_df = jobs.toxicity_scores(spark, str(tmp_path))
    assert_rows(rescored_df.drop("evidence"), to_tuples(result_df.drop("evidence")))


def test_handles_edge_cases_and_toxic_term_at_end_of_long_document(spark):
    examples = [
        (100 + n, generate_words(n, 30) + " blorfhead" * (n % 4 == 0))
        for n in range(80)
    ]
    labels = [(i, int("blorfhead" in text)) for i, text in examples]
    labels += [
        (100, 0),
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
        (20, 0),
        (21, 0),
        (999, 1),
    ]
    rows = [
        *examples,
        *make_edge_case_documents(),
        (500, f"{generate_words(0, 50_000)} BLORFHEADS!"),
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, rows), frame(spark, LABEL_SCHEMA, labels)
    )
    expected = [(i, "blorf" in (text or "").lower()) for i, text in rows]
    assert_rows(scored_df.selectExpr("doc_id", "score >= 0.7"), expected)
    assert_rows(scored_df.selectExpr("doc_id", "size(evidence) > 0"), expected)
    evidence = scored_df.filter("doc_id = 500").first().evidence
    assert len(evidence) == 5
    assert all(
        neighbour.toxic == 1 and neighbour.doc_id % 4 == 0 and 0 < neighbour.cosine < 1
        for neighbour in evidence
    )


@pytest.mark.parametrize(
    ("terms", "rants"), [(21_000, 10), (15_000, 70)], ids=["rare", "common"]
)
def test_weakest_predictive_term_is_used_despite_many_stronger_terms(
    spark, terms, rants
):
    rng = np.random.default_rng(0)
    stronger_terms = [np.base_repr(n, 36) for n in range(terms)]
    toxic_texts = [" ".join(rng.permutation(stronger_terms)) for _ in range(rants)]
    toxic_texts += [f"remark {n:05} blorfhead" for n in range(8)]
    examples = list(enumerate(toxic_texts + [f"remark {n:05}" for n in range(300)]))
    labels_df = frame(
        spark, LABEL_SCHEMA, [(i, int(i < len(toxic_texts))) for i, _ in examples]
    )
    rows = [*examples, (1000, "another remark blorfhead"), (1001, "another remark")]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, rows), labels_df
    ).filter("doc_id >= 1000")
    predictions_df = scored_df.selectExpr("doc_id", "score >= 0.7", "size(evidence)")
    assert_rows(predictions_df, [(1000, True, 5), (1001, False, 0)])


@pytest.mark.parametrize(
    "rows", [[(1, "text"), (2, None)], []], ids=["unlabelled", "empty"]
)
def test_score_defaults_to_one_half_without_labelled_examples(spark, rows):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, rows), frame(spark, LABEL_SCHEMA, [])
    )
    assert_rows(scored_df.drop("evidence"), [(doc_id, 0.5) for doc_id, _ in rows])
