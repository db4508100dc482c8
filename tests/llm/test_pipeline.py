"""Tests for the corpus pipeline stages, individually and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteloom.llm import simhash
from quoteloom.operators.lineage import working_table
from tests.comparison import record_plans, to_tuples
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    generate_lines,
    make_edge_case_documents,
    generate_words,
)
from tests.llm.test_packing import check_packing


def make_labelled_df(spark, rows: list[tuple]):
    metadata_columns = {
        "lang": F.lit("xx"),
        "source": F.lit("test"),
        "n_chars": F.length("text"),
    }
    return make_documents_df(spark, rows).withColumns(metadata_columns)


def run_stages(spark, rows: list[tuple]) -> list[list[tuple]]:
    """Run all stages, validate the packing and return each filter stage's (doc_id, text) rows."""
    docs = make_labelled_df(spark, rows)
    stage_outputs = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        columns = docs.columns
        docs = working_table(stage(spark, docs, "unused"), name)
        assert docs.columns == columns
        assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
        stage_outputs.append(to_tuples(docs.select("doc_id", "text")))
    check_packing(pack(spark, docs, "unused"), stage_outputs[-1])
    return stage_outputs


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark):
    long_text = generate_words(1, 3000)
    passage = generate_words(2, 100)
    texts = {
        1: generate_lines(3, 8),
        2: "404 ---",
        3: generate_lines(3, 8),
        4: long_text,
        5: f"{long_text} thanks",
    }
    texts |= {
        6: f"{generate_words(6, 300)}[{passage}]",
        7: f"({passage}){generate_words(7, 300)}",
    }
    lang_filtered, line_deduped, doc_deduped, substring_deduped = map(
        dict, run_stages(spark, texts.items())
    )
    assert lang_filtered == {i: texts[i] for i in (1, 3, 4, 5, 6, 7)}
    assert line_deduped == {i: texts[i] for i in (1, 4, 5, 6, 7)}
    assert doc_deduped == {i: texts[i] for i in (1, 4, 6, 7)}
    assert substring_deduped == {i: texts[i].replace(passage, "") for i in (1, 4, 6, 7)}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_filter_stage_handles_edge_cases(spark, name):
    docs = make_labelled_df(spark, make_edge_case_documents())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert filtered_df.columns == docs.columns
    assert (4, "One") in [row[:2] for row in to_tuples(filtered_df)]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    make_labelled_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_keeps_most_documents(spark, small_data):
    pieces_df = corpus_pipeline.run(spark, small_data)
    assert 160 < pieces_df.select("doc_id").distinct().count() < 200
    assert pieces_df.filter(
        "length(ids) <> 4 * length OR crc32(ids) <> ids_crc32"
    ).isEmpty()


def test_near_deduplication_uses_sort_merge_join_on_lsh_keys(spark, monkeypatch):
    plans = record_plans(monkeypatch, simhash, "close_pairs")
    long_text = generate_words(1, 3000)
    docs = make_labelled_df(
        spark,
        [(doc_id, f"{long_text} {generate_words(doc_id, 5)}") for doc_id in range(9)],
    )
    corpus_pipeline.deduplicate_documents(spark, docs, "unused")
    (plan,) = plans
    assert plan.partition("Join")[0].endswith("SortMerge")


def test_duplicate_passage_of_short_words_is_kept_only_in_first_document(spark):
    passage = " ".join(f"a{n}" for n in range(60))
    short_passage = " ".join(f"b{n}" for n in range(49))
    assert len(passage.encode()) < 400
    shared_texts = {
        1: passage,
        2: passage,
        3: passage,
        4: short_passage,
        5: short_passage,
    }
    texts = {
        i: f"{generate_words(i, 80)} <{i} {shared_text} {i}>"
        for i, shared_text in shared_texts.items()
    }
    deduped_df = corpus_pipeline.deduplicate_strings(
        spark, make_labelled_df(spark, texts.items()), "unused"
    )
    expected = texts | {i: texts[i].replace(f"{passage} ", "") for i in (2, 3)}
    actual_df = deduped_df.select("doc_id", "text", "n_chars")
    assert_rows(actual_df, [(i, text, len(text)) for i, text in expected.items()])
