"""Tests that streaming results are consistent across batch boundaries, restarts and replays."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quoteloom.feeds import FEEDS, MARKETS
from quoteloom.sources.tables import (
    RESPONSES_TABLE,
    read_staging,
    stream_responses,
    stream_staged,
)
from quoteloom.sources.topics import MESSAGES_TABLE, FileTopics
from quoteloom.sql import load_definition
from quoteloom.streaming import (
    alerts,
    conversion,
    current,
    enrich,
    frequent,
    jobs,
    monitor,
    producer,
    quarantine,
    sessions,
    stages,
    windows,
)
from quoteloom.streaming.sinks import append_to, checkpoint_path, await_queries
from tests.comparison import assert_matches_sql, assert_same_rows, query, to_tuples
from tests.rows import (
    make_arrow_table,
    time_at,
    frame,
    markets,
    make_message,
    messages,
    number_rows,
    make_quote,
)


def write_incrementally(
    table: pa.Table, table_dir: Path, num_files: int = 3
) -> Iterator[None]:
    """Sort ``table`` by its first column and write it to ``table_dir``, yielding after each file."""
    table, rows_per_file = table.sort_by(table.column_names[0]), -(
        -len(table) // num_files
    )
    table_dir.mkdir(parents=True)
    for index in range(num_files):
        pq.write_table(
            table.slice(index * rows_per_file, rows_per_file),
            table_dir / f"{index}.parquet",
        )
        yield


def replay_table(source_dir: str, name: str, target_dir: Path) -> Iterator[None]:
    return write_incrementally(
        pq.read_table(f"{source_dir}/{name}.parquet"), target_dir / f"{name}.parquet"
    )


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch is written."""
    commit_dirs = list(output_dir.rglob("_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / filename).unlink(missing_ok=True)


STAGED_MARKETS_JOBS = {
    "stream_candles": windows.live_candles,
    "stream_exchange_sessions": sessions.exchange_sessions,
}


def as_json(rows: list[tuple]) -> dict:
    parsed = {row[:-1]: json.loads(row[-1]) for row in rows}
    assert len(parsed) == len(rows)
    return parsed


@pytest.mark.parametrize("job", [jobs.publish_snapshots, stages.unnested_responses])
def test_messages_match_response_elements(spark, varied_data, job):
    expected = query(varied_data, load_definition("unnested_responses"))
    assert as_json(to_tuples(job(spark, varied_data))) == as_json(expected)


def test_producer_resumes_and_logs_skipped_polls(spark, awkward_data, tmp_path, caplog):
    topics = FileTopics(spark, str(tmp_path))
    for _ in replay_table(awkward_data, RESPONSES_TABLE, tmp_path):
        responses_df = stream_responses(spark, str(tmp_path))
        producer.publish_responses(responses_df, topics, checkpoint_path(topics.path))
        delete_last_commits(tmp_path)
    published_df = topics.read("response_id bigint, element_index int")
    rows = to_tuples(
        published_df.select("response_id", "element_index", "topic", "value")
    )
    assert as_json(rows) == as_json(
        query(awkward_data, load_definition("unnested_responses"))
    )
    assert published_df.select("seq").distinct().count() == len(rows)
    assert re.search(
        r"skipped [1-9]\d* failed, .* [1-9]\d* empty .* https://feeds", caplog.text
    )


def test_each_poll_fetches_all_endpoints_with_new_response_ids(spark, tmp_path):
    rates_file = tmp_path / "rates"
    endpoints = [
        ("rates", rates_file.as_uri()),
        ("assets", (tmp_path / "missing").as_uri()),
    ]
    for body in ("first", "second"):
        rates_file.write_text(body)
        responses_df = producer.poll_endpoints(spark, endpoints, str(tmp_path)).finish()
    assert_same_rows(
        responses_df.select("response_id", "feed", "status", "body"),
        [
            (0, "rates", 200, "first"),
            (1, "assets", None, None),
            (2, "rates", 200, "second"),
            (3, "assets", None, None),
        ],
    )


def test_query_failure_stops_other_queries(spark, small_data, tmp_path):
    stream_df = FileTopics(spark, small_data).stream()
    failing_sink = append_to(
        stream_df.filter(F.raise_error("broken").isNull()), str(tmp_path / "broken")
    )
    healthy_sink = append_to(stream_df, str(tmp_path / "healthy"), every="1 second")
    with pytest.raises(StreamingQueryException, match="broken"):
        await_queries(*failing_sink.queries, *healthy_sink.queries)
    assert not spark.streams.active


def test_each_message_is_staged_or_quarantined_with_raw_payload(
    spark, awkward_data, tmp_path
):
    topics = FileTopics(spark, str(tmp_path))
    output_dir = str(tmp_path / "output")
    for _ in replay_table(awkward_data, MESSAGES_TABLE, tmp_path):
        quarantined_df = quarantine.stage_or_quarantine(topics, output_dir).finish()
        delete_last_commits(tmp_path)
    reasons_df = quarantined_df.select("seq", "topic", "reason")
    assert_matches_sql(reasons_df, awkward_data, load_definition("quarantine_messages"))
    payloads_by_seq = {
        row.seq: row.value for row in topics.read().collect() if row.topic in FEEDS
    }
    assert all(
        payloads_by_seq[row.seq] == row.value for row in quarantined_df.collect()
    )
    output_dfs = [quarantined_df, *read_staging(spark, output_dir)]
    assert sorted(
        seq for df in output_dfs for (seq,) in to_tuples(df.select("seq"))
    ) == sorted(payloads_by_seq)


def test_enrichment_resumes_without_duplicates(spark, awkward_data, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    staging_tables = read_staging(spark, awkward_data)
    for _ in replay_table(awkward_data, MESSAGES_TABLE, tmp_path):
        enriched_df = enrich.enrich_live_quotes(
            topics, staging_tables, str(tmp_path / "output")
        ).finish()
    assert_matches_sql(
        enriched_df, awkward_data, load_definition("stream_enrich_markets")
    )


def test_late_rate_updates_only_matching_quote_across_hour_boundary(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    output_dir = str(tmp_path / "output")
    poll_times = [
        time_at(minutes=65),
        time_at(minutes=65, milliseconds=1),
        time_at(hours=9),
    ]
    topics.publish(
        messages(
            spark,
            [make_message("markets", make_quote(3.0), polled_at=t) for t in poll_times],
        )
    )
    files_before = (
        conversion.convert_live_quotes(topics, output_dir).finish().inputFiles()
    )
    late_rate = make_message(
        "rates", {"id": "q", "rateUsd": 2}, polled_at=time_at(minutes=55)
    )
    topics.publish(messages(spark, [late_rate], first=9))
    converted_df = conversion.convert_live_quotes(topics, output_dir).finish()
    assert_same_rows(
        converted_df.select("seq", "rate_seq", "price_usd"),
        [(1, 9, 6.0), (2, None, None), (3, None, None)],
    )
    assert len(set(files_before) & set(converted_df.inputFiles())) == 1


def test_alerts_for_high_volume_asset_match_sequential_scan(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    prices, expected = [100.0], [(0, None)]
    anchor_price = prices[0]
    for seq in range(1, 20_000):
        prices.append(prices[-1] * (1 + (hash((seq, 1)) % 1001 - 500) / 100_000))
        if not 0.98 * anchor_price < prices[-1] < 1.02 * anchor_price:
            expected.append((seq, anchor_price))
            anchor_price = prices[-1]
    schema = "seq bigint, id string, polled_at timestamp, priceUsd double"
    prices_df = frame(
        spark,
        schema,
        [(seq, "a", time_at(), price) for seq, price in enumerate(prices)][::-1],
    )
    anchors_df = alerts.compute_anchor_chain(
        prices_df, prices_df.limit(0), up=1.02, down=0.98, stretch_rows=5000
    )
    assert len(expected) > 1
    assert sorted(to_tuples(anchors_df.select("seq", "anchor_price"))) == expected


def test_only_chunks_with_alerts_are_scanned(spark, monkeypatch):
    scanned_row_count = spark.sparkContext.accumulator(0)
    original_scan = alerts._walk

    def scan_and_count(batches, **kwargs):
        return original_scan(
            (scanned_row_count.add(len(batch)) or batch for batch in batches), **kwargs
        )

    monkeypatch.setattr(alerts, "_walk", scan_and_count)
    price = 100 + F.col("id") / 40_000 + F.when(F.col("id") >= 25_000, 2).otherwise(0)
    prices_df = spark.range(40_000).select("id", F.lit("a"), F.lit(time_at()), price)
    prices_df = prices_df.toDF("seq", "id", "polled_at", "priceUsd")
    anchors_df = alerts.compute_anchor_chain(
        prices_df, prices_df.limit(0), up=1.02, down=0.98, stretch_rows=1000
    )
    assert sorted(to_tuples(anchors_df.select("seq", "anchor_price"))) == [
        (0, None),
        (25_000, 100.0),
    ]
    assert scanned_row_count.value == 1000


def test_batch_updating_all_keys_preserves_existing_files(spark, tmp_path):
    data_dir = str(tmp_path)
    topics = FileTopics(spark, str(tmp_path))
    files_per_batch = []
    for day in range(2):
        quotes = [
            make_quote(day + 1, exchangeId=f"x{n}", updated=time_at(days=day))
            for n in range(50)
        ]
        topics.publish(
            messages(
                spark, [make_message("markets", quote) for quote in quotes], 100 * day
            )
        )
        markets(spark, quotes).write.parquet(
            f"{data_dir}/staged_markets.parquet", mode="append"
        )
        staged_df = stream_staged(spark, data_dir, MARKETS)
        latest_df = current.current_markets(topics, f"{data_dir}/current").finish()
        sessions_df = sessions.exchange_sessions(
            staged_df, f"{data_dir}/sessions"
        ).finish()
        files_per_batch.append({*latest_df.inputFiles(), *sessions_df.inputFiles()})
    assert files_per_batch[0] < files_per_batch[1]
    assert (to_tuples(latest_df.select("priceUsd")), sessions_df.count()) == (
        [(2.0,)] * 50,
        100,
    )


def test_frequent_pairs_stay_within_error_bounds_when_sketch_overflows(spark, tmp_path):
    min_share, max_error = 0.05, 0.02
    base_ids = [f"rare{n % 700}" if n % 4 else f"common{n % 12}" for n in range(2700)]
    base_ids += ["late"] * 150 + [f"last{n}" for n in range(150)]
    table = make_arrow_table(
        MARKETS.staged_schema,
        number_rows(make_quote(baseId=b) for b in [None, *base_ids]),
    )
    for _ in write_incrementally(table, tmp_path / "staged_markets.parquet"):
        stream_df = stream_staged(spark, str(tmp_path), MARKETS)
        sink = frequent.frequent_pairs(
            stream_df, str(tmp_path / "output"), share=min_share, error=max_error
        )
        result_rows = sink.finish().collect()
        delete_last_commits(tmp_path)
    exact_counts = Counter(base_ids)
    assert {row.baseId for row in result_rows} == {
        "common0",
        "common4",
        "common8",
        "late",
    }
    assert {row.total_rows for row in result_rows} == {len(base_ids)}
    assert all(
        0 < exact_counts[row.baseId] - row.estimated_rows <= max_error * len(base_ids)
        for row in result_rows
    )
