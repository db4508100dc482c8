"""Tests for content-defined line chunking and chunk deduplication."""

import re

import pytest
from pyspark.sql import functions as F

from quoteloom.llm import jobs, line_dedup
from quoteloom.operators import lineage
from tests.comparison import final_plan, to_tuples
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    generate_lines,
    make_edge_case_documents,
    read_table_rows,
)

COLUMNS = ("doc_id", "n_lines", "n_removed", "text")


def test_job_matches_reference_without_python_udfs(spark, medium_data):
    result_df = jobs.repeated_line_chunks(spark, medium_data)
    expected = plain.deduplicate_line_chunks(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_rows(result_df.select(*COLUMNS), expected)
    for df in (result_df, line_dedup.line_chunks(jobs.read_table(spark, medium_data))):
        assert not re.search("Python|Arrow|Pandas", final_plan(df))


@pytest.mark.parametrize("min_lines", [2, 4])
@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, rows, min_lines):
    deduped_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines
    )
    assert_rows(
        deduped_df.select(*COLUMNS), plain.deduplicate_line_chunks(rows, min_lines)
    )


def test_deduplicates_blocks_at_any_offset_but_keeps_single_lines(spark):
    block = generate_lines(1, 40)
    single_line = generate_lines(2, 1)
    rows = [
        (n, f"{generate_lines(10 + n, n + 1)}\n{block}\n{generate_lines(30 + n, 2)}")
        for n in range(8)
    ]
    rows += [
        (
            n,
            f"{generate_lines(10 + n, 1)}\n{single_line}\n\n{generate_lines(30 + n, 1)}",
        )
        for n in range(8, 16)
    ]
    deduped_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, [*rows, (99, f"{block}\n{block}")])
    )
    removed_counts = dict(to_tuples(deduped_df.select("doc_id", "n_removed")))
    assert all(30 <= removed_counts.pop(n) <= 40 for n in range(1, 8))
    assert removed_counts.pop(99) >= 60
    assert set(removed_counts.values()) == {0}


def test_deduplicates_long_run_of_identical_lines(spark):
    rows = [
        (count, "\n".join([f"line {count}"] * count)) for count in (17, 18, 33, 3200)
    ]
    deduped_df = line_dedup.remove_repeated_chunks(make_documents_df(spark, rows))
    assert_rows(deduped_df.select(*COLUMNS), plain.deduplicate_line_chunks(rows))
    assert_rows(
        deduped_df.select("doc_id", "n_removed"),
        [(17, 12), (18, 16), (33, 28), (3200, 3198)],
    )


@pytest.mark.parametrize(("min_lines", "period"), [(2, 1), (4, 1), (4, 2)])
def test_short_embedded_run_keeps_one_chunk_and_boundary_lines(
    spark, min_lines, period
):
    runs = {
        count: [generate_lines(count, period)] * count
        for count in range(4 * min_lines - 1, 50)
    }
    rows = [
        (
            count,
            "\n".join(
                [
                    generate_lines(100 + count, 1 + count % 5),
                    *run,
                    generate_lines(200 + count, 3),
                ]
            ),
        )
        for count, run in runs.items()
    ]
    deduped_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines
    )
    assert_rows(
        deduped_df.select(*COLUMNS), plain.deduplicate_line_chunks(rows, min_lines)
    )
    for count, _, n_removed, text in to_tuples(deduped_df.select(*COLUMNS)):
        assert min_lines <= count * period - n_removed < 4 * min_lines - 1
        assert set(text.split("\n")) == set(dict(rows)[count].split("\n"))


@pytest.mark.parametrize("gap", ["\n\n", "\r\n\r\n", "\n \t\n\n"])
def test_deduplicates_paragraphs_separated_by_blank_lines(spark, gap):
    block = generate_lines(1, 40)
    single_spaced = {
        1: block,
        2: block,
        3: f"{generate_lines(2, 3)}\n{block}\n{generate_lines(3, 2)}",
    }
    single_spaced[4] = "\n".join(["again"] * 20)
    rows = [(n, text.replace("\n", gap)) for n, text in single_spaced.items()]
    rows.append((5, "\n\n" + block.replace("\n", gap) + "\n\n"))
    deduped_df = line_dedup.remove_repeated_chunks(make_documents_df(spark, rows))
    text_by_id = dict(to_tuples(deduped_df.select("doc_id", "text")))
    assert (text_by_id[1], text_by_id[2], text_by_id[5]) == (
        block.replace("\n", gap),
        "",
        "",
    )
    assert sum(line in text_by_id[3] for line in block.split("\n")) <= 10
    assert text_by_id[3].startswith(generate_lines(2, 3).replace("\n", gap))
    assert text_by_id[3].endswith(generate_lines(3, 2).replace("\n", gap))
    assert 2 <= text_by_id[4].count("again") <= 4
    assert_rows(deduped_df.select(*COLUMNS), plain.deduplicate_line_chunks(rows))


def test_hash_collisions_cause_no_false_positives_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    def make_colliding_chunks(*args, original_line_chunks=line_dedup.line_chunks):
        return original_line_chunks(*args).withColumn("hash", F.col("hash") % 2)

    monkeypatch.setattr(line_dedup, "line_chunks", make_colliding_chunks)
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, make_edge_case_documents())
    )
    assert_rows(
        deduped_df.select(*COLUMNS),
        plain.deduplicate_line_chunks(make_edge_case_documents()),
    )
