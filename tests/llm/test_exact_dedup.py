"""Tests for streaming exact deduplication, including restarts, replays and hash collisions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import jobs
from quoteloom.llm.exact_dedup import StreamingDeduplicator
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    read_table_rows,
)
from tests.rows import make_arrow_table
from tests.test_streaming import delete_last_commits


def test_job_matches_reference(spark, medium_data):
    expected = plain.exact_duplicates(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_rows(jobs.exact_duplicates(spark, medium_data), expected)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases(spark, tmp_path, rows):
    data_dir = str(tmp_path / "a 100% odd name")
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows(jobs.exact_duplicates(spark, data_dir), plain.exact_duplicates(rows))


def test_rocksdb_state_survives_restarts_and_replays(spark, tmp_path):
    source = tmp_path / "source"
    store = tmp_path / "store"
    source.mkdir()
    for batch_id, rows in enumerate(
        [[(5, "a b"), (6, "c")], [(1, "ab"), (7, "a  b"), (8, "d")]]
    ):
        pq.write_table(
            make_arrow_table(DOCUMENT_SCHEMA, rows), source / f"{batch_id}.parquet"
        )
        stream = StreamingDeduplicator(spark, str(source), str(store)).catch_up()
        delete_last_commits(store)
    assert_rows(
        stream.decisions().select("doc_id", "first_id", "is_copy"),
        [(5, 5, False), (6, 6, False), (1, 5, True), (7, 5, True), (8, 8, False)],
    )
    deduped_df = stream.groups().filter("kept").select("doc_id", "group_size")
    assert_rows(deduped_df, [(7, 3), (6, 1), (8, 1)])
    assert "RocksDB" in Path(store, "decisions/_checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (3, "a "), (4, " b"), (5, "c"), (6, None)]
    pq.write_table(make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "source.parquet")
    stream = StreamingDeduplicator(
        spark,
        f"{tmp_path}/source.parquet",
        f"{tmp_path}/store",
        digest=lambda _: F.lit(b"same"),
    )
    expected = [row[:-1] for row in plain.exact_duplicates(rows)]
    assert_rows(stream.catch_up().groups().drop("digest"), expected)
