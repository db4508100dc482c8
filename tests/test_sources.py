"""Tests for endpoints, topics, versioned tables, the warehouse and the staging database."""

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from quoteloom.feeds import FEEDS
from quoteloom.plans.wide import build_wide_table
from quoteloom.session import scratch_folder, get_checkpoint_dir
from quoteloom.sources import endpoints, versioned
from quoteloom.sources.layout import PartitionSpec
from quoteloom.sources.topics import FileTopics, from_kafka, open_topics, to_kafka
from quoteloom.sources.versioned import (
    AppendOnlyTable,
    CompactedTable,
    VersionedTable,
    read_current,
)
from quoteloom.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, to_tuples
from tests.rows import time_at, frame, make_message, messages, staging

KEYED_SCHEMA = "key string, n int"


def inject_write_failure(df):
    """Return a DataFrame with the same columns that raises an error when written."""
    return df.union(
        df.repartition(2).withColumn("n", F.raise_error("no space").cast("int"))
    )


def test_fetch_records_failed_requests_and_continues(spark, tmp_path):
    bodies = {"full": '{"data":["€"]}\r\n', "empty": ""}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    urls = {name: (tmp_path / name).as_uri() for name in (*bodies, "missing")}
    requests_df = frame(
        spark, "name string, url string", [*urls.items(), ("junk", "?"), ("null", None)]
    )
    responses_df = endpoints.fetch(requests_df).select(
        "name", "status", "body", F.length("error") > 0
    )
    assert_same_rows(
        responses_df,
        [(name, 200, body, None) for name, body in bodies.items()]
        + [(name, None, None, True) for name in ("missing", "junk", "null")],
    )


def test_request_preserves_http_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, None)

    monkeypatch.setattr(endpoints, "urlopen", raise_http_error)
    response = endpoints.request("https://feeds.example/rates", timeout=1)
    assert response == {"status": 429, "error": "HTTP Error 429: slow down"}


def test_kafka_topics_subscribe_by_name(spark):
    kafka = open_topics(spark, "kafka://one:1,two:2", {"maxOffsetsPerTrigger": "9"})
    assert kafka.reader_options(FEEDS, "latest") == {
        "kafka.bootstrap.servers": "one:1,two:2",
        "maxOffsetsPerTrigger": "9",
        "subscribe": "assets,rates,exchanges,markets",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    assert isinstance(open_topics(spark, "some/folder"), FileTopics)


def test_kafka_round_trip_preserves_sequence_number_and_poll_time(spark):
    messages_df = messages(
        spark,
        [
            make_message("rates", "{}", polled_at=time_at(microseconds=n))
            for n in (1, 2)
        ],
    )
    broker_metadata = {
        "partition": F.lit(3),
        "offset": F.lit(2**40),
        "timestamp": F.lit(time_at(days=1)),
    }
    kafka_df = to_kafka(messages_df).withColumns(broker_metadata)
    assert_same_rows(from_kafka(kafka_df), messages_df)
    headerless_df = kafka_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert to_tuples(from_kafka(headerless_df))[0] == (
        2**56 + 3,
        time_at(days=1),
        b"{}",
        "rates",
    )


def test_replace_overwrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEYED_SCHEMA, PartitionSpec("part", F.col("key"))
    )
    assert table.read().collect() == []
    first_version_dir = table.replace(
        frame(spark, KEYED_SCHEMA, [("a", 1), ("b", 1), (None, 1)])
    )
    table.replace(frame(spark, KEYED_SCHEMA, [("b", 2), (None, 2)]))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), (None, 2)])
    assert_same_rows(
        table.read(touched_by=frame(spark, KEYED_SCHEMA, [("b", 0), ("c", 0)])),
        [("b", 2)],
    )
    assert_same_rows(read_current(spark, table.path), table.read())
    assert table.superseded() == []
    table.replace(frame(spark, KEYED_SCHEMA, [("a", 3)]))
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        Path(first_version_dir).name
    ]


def test_append_is_atomic_and_skips_replayed_batches(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEYED_SCHEMA)
    df = frame(spark, KEYED_SCHEMA, [("a", 1)])
    table.append(df, 0)
    with pytest.raises(Exception, match="no space"):
        table.append(inject_write_failure(df), 1)
    assert table.read().count() == 1
    table.append(df, 1)
    table.append(df, 1)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(df, 0)


def test_cleanup_removes_only_old_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "_KEPT_FOR_READERS", 1)
    df = frame(spark, KEYED_SCHEMA, [("a", 1)])
    previous_run_dir = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA).replace(df)
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA)
    version_dirs = [previous_run_dir, *(table.replace(df) for _ in range(4))]
    assert [Path(version_dir).exists() for version_dir in version_dirs] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_recently_superseded_version_is_retained_for_readers(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEYED_SCHEMA, PartitionSpec("part", F.col("key"))
    )
    versions = [
        Path(table.replace(frame(spark, KEYED_SCHEMA, [(key, 1)]))).name
        for key in "abba"
    ]
    assert [
        Path(version_dir).name for version_dir in table.superseded(writes_ago=1)
    ] == versions[1:2]


def test_small_writes_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_KEPT_FOR_READERS", 1)
    monkeypatch.setattr(versioned, "_FOLDED_AT_ONCE", 3)
    table = CompactedTable(spark, str(tmp_path), KEYED_SCHEMA)
    for batch_id in sorted([*range(13), 8]):
        table.append(frame(spark, KEYED_SCHEMA, [("a", batch_id)]), batch_id)
    assert_same_rows(table.read(), [("a", batch_id) for batch_id in range(13)])
    assert len(list(tmp_path.iterdir())) == 3


def test_metadata_from_failed_write_is_not_visible(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEYED_SCHEMA)
    df = frame(spark, KEYED_SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="no space"):
        table.append(inject_write_failure(df), origin=spark.range(5))
    table.append(df, origin=spark.range(1))
    assert to_tuples(table.read()) == [("a", 1)]
    assert to_tuples(table.notes("origin", "id bigint")) == [(0,)]


def test_repeated_rebuilds_retain_two_versions(spark, tmp_path):
    warehouse = Warehouse(spark, "rebuilt_often", str(tmp_path))
    for n in range(4):
        assert to_tuples(
            warehouse.replace("mart", frame(spark, KEYED_SCHEMA, [("a", n)]))
        ) == [("a", n)]
    assert len(list(tmp_path.glob("mart/builds/v*"))) == 2


def test_failed_loads_and_rebuilds_raise_and_leave_tables_unchanged(spark):
    warehouse = Warehouse.scratch(spark)
    df = frame(spark, KEYED_SCHEMA, [("a", 1)])
    warehouse.append_files("log", warehouse.export("log", df))
    warehouse.replace("mart", df)
    for table_name, write in (("log", warehouse.export), ("mart", warehouse.replace)):
        with pytest.raises(Exception, match="no space"):
            write(table_name, inject_write_failure(df))
        with pytest.raises(ValueError, match="columns"):
            write(table_name, df.drop("n"))
        assert to_tuples(warehouse.table(table_name)) == [("a", 1)]


def test_warehouse_recovers_tables_missing_from_catalog(spark, tmp_path):
    location = str(tmp_path / "it's a warehouse")
    for n, namespace in enumerate(["first_session", "second_session"]):
        warehouse = Warehouse(spark, namespace, location)
        df = frame(spark, KEYED_SCHEMA, [("a", n)])
        warehouse.append_files("log", warehouse.export("log", df))
        warehouse.replace("mart", df)
    reader = Warehouse(spark, "third_session", location)
    assert_same_rows(reader.table("log"), [("a", 0), ("a", 1)])
    assert_same_rows(reader.table("mart"), [("a", 1)])
    assert spark.sql("SELECT sum(n) FROM third_session.log").first()[0] == 1
    with pytest.raises(ValueError, match="not a valid"):
        reader.table("../log")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    paths = {scratch_folder(spark, "trial") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(get_checkpoint_dir(spark)) for path in paths)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
