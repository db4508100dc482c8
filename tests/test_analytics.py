"""Tests for market metric edge cases missing from the shared data, and approximation error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quoteloom.analytics import estimates, jobs, listings, prices, returns, series
from quoteloom.feeds import ASSETS, MARKETS, RATES
from quoteloom.operators import lineage
from quoteloom.sources.tables import read_staged
from quoteloom.sql import load_definition
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    query,
    to_tuples,
)
from tests.rows import time_at, markets, make_quote


def test_tick_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(jobs.market_candles(spark, small_data))
    assert "GreaterThan(priceUsd,0.0)" in plan
    assert "baseSymbol" not in plan
    assert "ReusedExchange" in plan


def test_rolling_vwap_has_inclusive_bounds_and_evicts_large_volume_without_precision_loss(
    spark,
):
    quotes = [
        make_quote(1e9, volumeUsd24Hr=1e18, updated=time_at(hours=5)),
        make_quote(2.0, updated=time_at(hours=29)),
        make_quote(4.0, updated=time_at(hours=29, seconds=1), exchangeId="y"),
    ]
    vwap_df = prices.compute_rolling_vwap(markets(spark, quotes)).orderBy("updated")
    assert to_tuples(vwap_df.select("ticks", "vwap")) == [(1, 1e9), (2, 1e9), (2, 3.0)]


def test_ema_includes_decayed_prices_from_earlier_days(spark):
    ticks = [(0, 1e30), (23.5, 1.0), (24, 2.0), (80, 1.0), (80.25, 3.0), (9000, 5.0)]
    expected = [ticks[0][1]]
    for (prev_hour, _), (hour, price) in zip(ticks, ticks[1:]):
        decay = 0.5 ** (hour - prev_hour)
        expected.append(decay * expected[-1] + (1 - decay) * price)
    quotes_df = markets(
        spark, [make_quote(price, updated=time_at(hours=hour)) for hour, price in ticks]
    )
    ema_rows = series.smoothed_prices(quotes_df).orderBy("updated").collect()
    assert [row.smoothed for row in ema_rows] == pytest.approx(expected, rel=1e-12)


def test_forward_fill_stops_after_one_day_or_at_last_tick(spark):
    quotes = [
        make_quote(1.0),
        make_quote(2.0, updated=time_at(hours=30.5)),
        make_quote(3.0, updated=time_at(hours=32.5)),
    ]
    filled_df = series.forward_fill_hourly(
        markets(spark, [*quotes, make_quote(baseId="b", updated=time_at(minutes=5))])
    )
    expected = [(time_at(hours=hour), 1.0) for hour in range(25)]
    expected += [(time_at(hours=31), 2.0), (time_at(hours=32), 2.0)]
    assert_same_rows(filled_df.select("grid_time", "priceUsd"), expected)


def test_fiat_prices_match_sql_when_rates_are_not_broadcast(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", -1)
    assets_df, rates_df = (
        read_staged(spark, small_data, feed) for feed in (ASSETS, RATES)
    )
    fiat_prices_df = prices.convert_prices_to_fiat(assets_df, rates_df)
    assert_matches_sql(
        fiat_prices_df, small_data, load_definition("asset_prices_in_fiat")
    )


def test_pegged_asset_has_zero_beta_and_null_correlation(spark):
    benchmark = [1.0, 2.0, 1.5, 3.0, 2.0, 2.5, 4.0, 3.0, 5.0]
    squared = [price * price for price in benchmark]
    prices_by_asset = {
        "a": benchmark,
        "squared": squared,
        "pegged": [1.0] * 9,
        "new": benchmark[1:],
    }
    quotes = [
        make_quote(price, baseId=asset, updated=time_at(hours=4 * period))
        for asset, asset_prices in prices_by_asset.items()
        for period, price in enumerate(asset_prices)
    ]
    assert_same_rows(
        returns.compute_betas(markets(spark, quotes)),
        [("squared", "a", 8, 2.0, 1.0), ("pegged", "a", 8, 0.0, None)],
    )


def test_listings_are_compared_across_days_without_polls(spark):
    listed_days = {"steady": (0, 1, 5, 6), "flapping": (0, 5), "late": (6,)}
    quotes = [
        make_quote(baseId=base, polled_at=time_at(days=d))
        for base, days in listed_days.items()
        for d in days
    ]
    changes_df = listings.detect_listing_changes(markets(spark, quotes))
    assert_same_rows(
        changes_df.select("baseId", F.day("previous_day"), F.day("day"), "event"),
        [
            ("flapping", 26, 27, "gone"),
            ("flapping", 27, 31, "returned"),
            ("flapping", 31, 1, "gone"),
            ("late", 31, 1, "new"),
        ],
    )


def test_finds_exchanges_with_similar_listings(spark, medium_data):
    similar_df = jobs.similar_exchanges(spark, medium_data)
    assert not similar_df.isEmpty()
    assert_matches_sql(similar_df, medium_data, load_definition("similar_exchanges"))


def test_active_market_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    ids_by_hour = {
        0: range(50_000),
        23: range(40_000, 70_000),
        24: range(69_997, 70_000),
    }
    first_df, second_df, third_df = (
        spark.range(ids.start, ids.stop).withColumn(
            "polled_at", F.lit(time_at(hours=hour))
        )
        for hour, ids in ids_by_hour.items()
    )
    key_columns = {
        "exchangeId": F.lit("x"),
        "baseId": F.col("id").cast("string"),
        "quoteId": F.lit("q"),
    }
    quotes_df = first_df.union(second_df).union(third_df).withColumns(key_columns)
    hourly_rows = sorted(to_tuples(estimates.estimate_active_markets(quotes_df)))
    assert [row[:2] for row in hourly_rows] == [
        (time_at(hours=h), len(ids)) for h, ids in ids_by_hour.items()
    ]
    assert [row[2] for row in hourly_rows] == pytest.approx(
        [50_000, 30_000, 3], rel=0.03
    )
    assert [row[3] for row in hourly_rows] == pytest.approx(
        [50_000, 70_000, 30_000], rel=0.03
    )
    shuffled_rows = sorted(
        to_tuples(
            estimates.estimate_active_markets(quotes_df.union(quotes_df).repartition(3))
        )
    )
    assert [row[2:] for row in shuffled_rows] == [row[2:] for row in hourly_rows]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, varied_data):
    delays_by_exchange = dict(
        query(
            varied_data,
            """SELECT exchangeId, list_sort(list(floor(epoch(polled_at)) - floor(epoch(updated))))
               FROM staged_markets WHERE exchangeId IS NOT NULL AND updated IS NOT NULL
               GROUP BY 1""",
        )
    )
    quantile_rows = jobs.approx_delay_quantiles(spark, varied_data).collect()
    assert sorted(row.exchangeId for row in quantile_rows) == sorted(delays_by_exchange)
    for row in quantile_rows:
        delays = delays_by_exchange[row.exchangeId]
        assert (row.quotes, row.max_delay) == (len(delays), delays[-1])
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert value in delays
            assert bisect_left(delays, value) <= (quantile + 0.005) * len(delays) + 1
            assert bisect_right(delays, value) >= (quantile - 0.005) * len(delays) - 1


def test_stratified_sample_is_uniform_deterministic_and_weighted_to_population(
    spark, varied_data
):
    seqs_by_exchange = dict(
        query(
            varied_data,
            """SELECT exchangeId, list_sort(list(DISTINCT seq))
               FROM staged_markets WHERE exchangeId IS NOT NULL GROUP BY 1""",
        )
    )
    sample_df = jobs.sample_quotes_per_exchange(spark, varied_data)
    samples_by_exchange = defaultdict(list)
    for row in sample_df.collect():
        samples_by_exchange[row.exchangeId].append(row)
    in_lower_half = []
    for exchange, seqs in seqs_by_exchange.items():
        rows, sample_size = samples_by_exchange[exchange], min(len(seqs), 100)
        assert sorted(row.draw for row in rows) == list(range(1, sample_size + 1))
        assert len({row.seq for row in rows}.intersection(seqs)) == sample_size
        assert sum(row.weight for row in rows) == pytest.approx(len(seqs))
        in_lower_half += [row.seq < seqs[len(seqs) // 2] for row in rows]
    tolerance = 2 / math.sqrt(len(in_lower_half))
    assert sum(in_lower_half) / len(in_lower_half) == pytest.approx(0.5, abs=tolerance)
    repartitioned_df = read_staged(spark, varied_data, MARKETS).repartition(5)
    assert_same_rows(estimates.sample_per_exchange(repartitioned_df), sample_df)
