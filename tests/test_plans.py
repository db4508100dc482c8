"""Tests for the wide table, the star schema and table maintenance."""

import json
import math
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from quoteloom.catalog import JOBS
from quoteloom.feeds import ASSETS, MARKETS
from quoteloom.operators import lineage
from quoteloom.plans import flow, incremental, jobs, stages, star, upkeep
from quoteloom.plans.archive import ArchivedStagingTables
from quoteloom.plans.dimensions import CurrentAssetsTable, asset_history
from quoteloom.plans.wide import preview, build_wide_table
from quoteloom.sources.tables import (
    RESPONSES_TABLE,
    read_staging,
    stream_responses,
    table_path,
)
from quoteloom.sources.versioned import VersionedTable
from quoteloom.sources.warehouse import Warehouse
from quoteloom.sql import load_definition
from tests.comparison import assert_matches_sql, assert_same_rows, final_plan, to_tuples
from tests.rows import (
    START_TIME,
    time_at,
    markets,
    make_message,
    messages,
    millis,
    make_quote,
    responses,
    make_staged_df,
    staging,
)


@pytest.fixture
def six_combinations(spark):
    """Stage one quote, two asset versions and three rate versions, plus redundant and unmatched rows."""
    return staging(
        spark,
        assets=[{"id": "a", "rank": n % 2, "maxSupply": float(n)} for n in range(4)]
        + [{}],
        rates=[
            {"id": "q", "rateUsd": rate}
            for rate in (1.0, math.nan, math.nan, None, None)
        ],
        exchanges=[{"exchangeId": "x", "updated": time_at(days=n)} for n in range(2)]
        + [{"exchangeId": "x", "name": "never heard from"}],
        markets=[
            make_quote(),
            make_quote(priceUsd=9.0),
            make_quote(baseId=None),
            make_quote(exchangeId="X"),
        ],
    )


def test_wide_table_has_one_row_per_distinct_version_combination(six_combinations):
    assert_same_rows(
        build_wide_table(six_combinations).select("asset_rank", "rateUsd"),
        [(rank, rate) for rank in (0, 1) for rate in (1.0, math.nan, None)],
    )


def test_wide_table_has_no_shuffle_or_aggregation_after_joins(spark, small_data):
    plan = final_plan(build_wide_table(read_staging(spark, small_data)))
    post_join_plan = plan.partition("Join")[0]
    assert "Exchange " not in post_join_plan and "Aggregate" not in post_join_plan
    assert "polled_at" not in plan and "maxSupply" not in plan


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    ("quotes", "versions"), [(3000, 1), (60, 100)], ids=["quoted", "volatile"]
)
def test_skewed_asset_is_spread_across_partitions(
    spark, configure, no_broadcasts, quotes, versions
):
    configure({"spark.sql.adaptive.enabled": "false"})
    other_ids = [str(n) for n in range(100)]
    tables = staging(
        spark,
        assets=[
            {"id": asset_id, "rank": n}
            for n, asset_id in enumerate(other_ids + ["hot"] * versions)
        ],
        rates=[{"id": "q"}],
        exchanges=[{"exchangeId": "x", "updated": START_TIME}],
        markets=[
            make_quote(n, baseId=asset_id)
            for n, asset_id in enumerate(other_ids * 30 + ["hot"] * quotes)
        ],
    )
    partition_sizes = [
        row[1]
        for row in build_wide_table(tables)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 + quotes * versions
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("name", ["wide_rows", "incremental_fact_merge"])
def test_salted_joins_match_reference_sql(spark, awkward_data, no_broadcasts, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), awkward_data, load_definition(name)
    )


def test_capped_extracts_and_previews_are_subsets_of_wide_table(spark, small_data):
    all_rows = set(map(repr, to_tuples(stages.wide_rows(spark, small_data))))
    for df, expected_count in (
        (jobs.row_cap(spark, small_data, limit=1234), 1234),
        (stages.preview_wide_rows(spark, small_data), 5),
    ):
        actual_rows = list(map(repr, to_tuples(df)))
        assert (
            len(actual_rows)
            == len(all_rows.intersection(actual_rows))
            == expected_count
        )


def test_preview_skips_unmatched_quotes(spark, six_combinations):
    quotes_df = markets(spark, [make_quote(baseId="unknown")] * 20_000 + [make_quote()])
    assert (
        preview(build_wide_table(six_combinations._replace(markets=quotes_df))).count()
        == 5
    )


def test_second_refresh_doubles_wide_table_and_preserves_mart_counts(
    spark, six_combinations
):
    warehouse = Warehouse.scratch(spark)
    # The two asset versions differ only in rank, which is in the dimension but not the fact table.
    mart_counts = {
        "dim_assets": 2,
        "dim_rates": 1,
        "dim_exchanges": 1,
        "fact_markets": 3,
    }
    for wide_count in (6, 12):
        star.refresh(six_combinations, warehouse)
        assert dict(to_tuples(star.row_counts(warehouse))) == {
            "wide": wide_count,
            **mart_counts,
        }


def test_refresh_aborts_on_load_failure(spark, six_combinations):
    warehouse = Warehouse.scratch(spark)
    unreadable_df = six_combinations.markets.filter(
        F.raise_error("unreadable file").isNull()
    )
    with pytest.raises(Exception, match="unreadable file"):
        star.refresh(six_combinations._replace(markets=unreadable_df), warehouse)
    assert not spark.catalog.databaseExists(warehouse.namespace)


def test_refresh_retries_once_and_resumes_without_reloading(
    spark, six_combinations, monkeypatch, capsys
):
    warehouse = Warehouse.scratch(spark)
    pending_failures = ["dim_rates", "dim_assets", "dim_assets"]

    def build_with_failures(mart, wide_df, original_build=star.Mart.build):
        if mart.name not in pending_failures:
            return original_build(mart, wide_df)
        pending_failures.remove(mart.name)
        return original_build(mart, wide_df).filter(F.raise_error("no space").isNull())

    monkeypatch.setattr(star.Mart, "build", build_with_failures)
    with pytest.raises(star.RefreshFailed, match="dim_assets") as exc_info:
        star.refresh(six_combinations, warehouse)
    assert "asset_symbol" in capsys.readouterr().out
    assert to_tuples(star.build_run_report(warehouse, exc_info.value.steps)) == [
        ("wide", 1, "built", 6),
        ("dim_assets", 2, "failed", None),
        ("dim_rates", 2, "built", 1),
        ("dim_exchanges", 1, "built", 1),
        ("fact_markets", 0, "blocked", None),
    ]
    restarted = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert to_tuples(
        star.build_run_report(restarted, star.refresh(six_combinations, restarted))
    ) == [
        ("wide", 0, "kept", 6),
        ("dim_assets", 1, "built", 2),
        ("dim_rates", 0, "kept", 1),
        ("dim_exchanges", 0, "kept", 1),
        ("fact_markets", 1, "built", 3),
    ]


def test_mart_rebuild_is_cancelled_on_timeout(spark, monkeypatch):
    slow_df = spark.range(10**15).filter(F.xxhash64("id") == 0)
    monkeypatch.setattr(
        star, "rebuild", lambda target, mart, _: target.replace(mart.name, slow_df)
    )
    warehouse = Warehouse.scratch(spark)
    start_time = time.monotonic()
    assert star.rebuild_with_retry(warehouse, star.DIM_RATES, time_limit=1) == (
        "dim_rates",
        2,
        "failed",
    )
    assert time.monotonic() - start_time < 60
    assert not warehouse.is_built("dim_rates")


def test_flow_processes_only_new_responses(spark, tmp_path):
    def ingest_responses(first_id: int, **records_by_feed: dict) -> None:
        response_rows = [
            {"feed": feed, "body": json.dumps({"data": [record]}, default=millis)}
            for feed, record in records_by_feed.items()
        ]
        responses(spark, response_rows, first_id).write.parquet(
            table_path(data_dir, RESPONSES_TABLE), mode="append"
        )
        flow.catch_up(stream_responses(spark, data_dir), data_dir, warehouse)

    data_dir = str(tmp_path)
    warehouse = Warehouse.scratch(spark)
    ingest_responses(1, assets={"id": "a"}, rates={"id": "q"}, markets=make_quote(1.0))
    assert warehouse.table("fact_markets").count() == 0
    ingest_responses(
        9, exchanges={"exchangeId": "x", "updated": START_TIME}, markets=make_quote(2.0)
    )
    assert read_staging(spark, data_dir).markets.count() == 2
    assert_same_rows(
        warehouse.table("fact_markets").select("price_quote"), [(1.0,), (2.0,)]
    )


def test_incremental_load_resumes_without_rewriting_existing_files(
    spark, small_data, tmp_path
):
    tables = read_staging(spark, small_data)
    path = str(tmp_path)
    partial_tables = tables.transform(
        lambda df: df.filter(F.col("polled_at") < time_at(days=3, hours=5))
    )
    initial_files = (
        incremental.load_fact_incrementally(partial_tables, path, date(2024, 12, 28))
        .read()
        .inputFiles()
    )
    all_files = incremental.load_fact_incrementally(tables, path).read().inputFiles()
    fact_df = incremental.load_fact_incrementally(tables, path).read()
    assert set() < set(initial_files) < set(all_files) == set(fact_df.inputFiles())
    assert_matches_sql(fact_df, small_data, load_definition("incremental_fact_merge"))


def test_incremental_load_merges_late_rows_without_reprocessing_old_rows(
    spark, tmp_path, monkeypatch
):
    dimension_rows = {
        "assets": [{"id": "a"}],
        "exchanges": [{"exchangeId": "x", "updated": START_TIME}],
    }
    quotes, rates = [make_quote(1.0)], [{"id": "q", "rateUsd": 1.0}]

    def load_and_collect() -> list[tuple]:
        tables = staging(spark, markets=quotes, rates=rates, **dimension_rows)
        fact_df = incremental.load_fact_incrementally(tables, str(tmp_path)).read()
        return sorted(
            to_tuples(fact_df.select("rates_usd", "price_quote", F.day("load_day")))
        )

    assert load_and_collect() == [(1.0, 1.0, 26)]
    quotes += [
        make_quote(2.0),
        *(make_quote(price, polled_at=time_at(days=1)) for price in (1.0, 2.0, 3.0)),
    ]
    expected_two_days = [(1.0, 1.0, 26), (1.0, 2.0, 27), (1.0, 3.0, 27)]
    assert load_and_collect() == expected_two_days
    rates.append({"id": "q", "rateUsd": 9.0, "seq": 0})
    expected_final = expected_two_days + [(9.0, price, 27) for price in (1.0, 2.0, 3.0)]
    assert load_and_collect() == expected_final
    monkeypatch.delattr(incremental, "_dated")
    assert load_and_collect() == expected_final


def test_archiving_retains_latest_version_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    polls = [
        (1, "q", 0),
        (2, "q", 1),
        (2, "q", 1),
        (3, "q", 0),
        (4, None, 1),
        (5, "q", 3),
    ]
    rates = [
        {"seq": seq, "id": rate_id, "polled_at": time_at(days=day)}
        for seq, rate_id, day in polls
    ]
    tables = ArchivedStagingTables(spark, str(tmp_path))
    tables.start_from(staging(spark, rates=rates, markets=[make_quote()]))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        tables.archive_before(time_at(days=1))
    tables.archive_before(time_at(days=2))
    assert_same_rows(
        tables.whereabouts().drop("polled_at"),
        [("staged_rates", seq, "archive", 1) for seq in (1, 3, 4)]
        + [("staged_rates", 2, "staging", 2), ("staged_rates", 5, "staging", 1)]
        + [("staged_markets", 1, "archive", 1)],
    )
    assert len(list(tmp_path.glob("*/staging/v*"))) == 4


def test_asset_history_creates_new_version_when_attributes_revert(spark):
    polls = [(0, "old"), (1, "old"), (2, "overruled"), (2, None), (5, None), (9, "old")]
    assets = [
        {"id": "a", "polled_at": time_at(days=day), "name": name} for day, name in polls
    ]
    assets_df = make_staged_df(spark, ASSETS, assets)
    assert_same_rows(
        asset_history(assets_df).select(
            "version", "name", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, "old", time_at(), time_at(days=2), False),
            (2, None, time_at(days=2), time_at(days=9), False),
            (3, "old", time_at(days=9), None, True),
        ],
    )


def test_asset_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    def make_asset_message(asset_id: str, name: str, hour: int) -> dict:
        return make_message(
            "assets", {"id": asset_id, "name": name}, polled_at=time_at(hours=hour)
        )

    early_df = messages(
        spark,
        [
            make_asset_message("tied", "message", 0),
            make_asset_message("new", "first", 1),
        ],
    )
    late_df = messages(
        spark,
        [
            make_asset_message("stale", "message", -1),
            make_asset_message("new", "second", 1),
        ],
        first=5,
    )
    table = CurrentAssetsTable(spark, str(tmp_path))
    staged_assets = [
        {"id": asset_id, "name": "staged", "seq": 99}
        for asset_id in ("tied", "stale", None)
    ]
    table.merge_staged(make_staged_df(spark, ASSETS, staged_assets))
    for batch_df in (late_df, early_df, early_df):
        table.merge_messages(batch_df)
    assert_same_rows(
        table.read().select("id", "name", "outcome"),
        [
            ("tied", "message", "updated"),
            ("stale", "staged", "kept"),
            ("new", "second", "inserted"),
        ],
    )


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    target = upkeep.open_daily_quotes_table(spark, str(tmp_path))
    timestamps = [None, time_at(days=5), time_at(days=6), time_at(days=7)]
    target.replace(
        markets(spark, [make_quote(1.0, updated=t) for t in timestamps]).select(
            *MARKETS.columns
        )
    )
    files_before = set(target.read().inputFiles())
    backfill_messages = [
        make_message("markets", make_quote(2.0, updated=time_at(days=day)))
        for day in (5, 6, 6)
    ]
    upkeep.backfill(target, messages(spark, backfill_messages), 2025)
    assert_same_rows(
        target.read().select("updated", "priceUsd"),
        [
            (None, 1.0),
            (time_at(days=5), 1.0),
            (time_at(days=6), 2.0),
            (time_at(days=6), 2.0),
            (time_at(days=7), 1.0),
        ],
    )
    assert len(files_before & set(target.read().inputFiles())) == 3
