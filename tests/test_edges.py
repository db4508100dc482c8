"""Edge-case tests for metrics and reports, using small inputs with hand-computed results."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from quoteloom.catalog import JOBS
from quoteloom.feeds import FEEDS
from quoteloom.operators.envelopes import parse_envelopes, explode_records
from quoteloom.operators.records import to_staging_rows
from quoteloom.plans.wide import build_wide_table
from quoteloom.quality.layers import LayerMismatchError, reconcile
from quoteloom.sources.tables import Staging
from tests.awkward import SCHEMAS
from tests.comparison import assert_same_rows, to_tuples
from tests.rows import (
    START_TIME,
    make_arrow_table,
    time_at,
    make_message,
    millis,
    number_rows,
    make_quote,
    responses,
)

FIRST_DAY, SECOND_DAY, THIRD_DAY = (date(2024, 12, day) for day in (26, 27, 28))

# Sorted by Unicode code point; sorting by UTF-16 code unit gives the opposite order.
EARLIER_ID, LATER_ID = "～", "\U0001f600"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name against a data directory containing only the given rows."""

    def run_job(job_name: str, **rows_by_table: list[dict]):
        for table, schema in SCHEMAS.items():
            rows = number_rows(rows_by_table.get(table.removeprefix("staged_"), []))
            pq.write_table(
                make_arrow_table(schema, rows), tmp_path / f"{table}.parquet"
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_daily_closes(prices_by_asset: dict[str, list[float | None]]) -> list[dict]:
    """Build one quote per asset per day."""
    return [
        make_quote(price, baseId=asset, updated=time_at(days=day))
        for asset, daily_prices in prices_by_asset.items()
        for day, price in enumerate(daily_prices)
    ]


def test_top_movers_break_ties_by_code_point_and_require_previous_day_close(run):
    prices = {
        LATER_ID: [1, 2],
        EARLIER_ID: [4, 8],
        "flat": [3, 3],
        "gap": [1, 0, 9],
        "a": [4, 1],
    }
    markets = [
        *make_daily_closes(prices),
        make_quote(3, exchangeId="y", updated=time_at(days=1)),
    ]
    assert_same_rows(
        run("top_movers", markets=markets),
        [
            (SECOND_DAY, "gainer", 1, EARLIER_ID, 8.0, 4.0, 100.0),
            (SECOND_DAY, "gainer", 2, LATER_ID, 2.0, 1.0, 100.0),
            (SECOND_DAY, "loser", 1, "a", 2.0, 4.0, -50.0),
        ],
    )


def test_spread_breaks_low_and_high_ties_by_smallest_exchange_id(run):
    prices = {"b": 4, "B": 4, LATER_ID: 5, EARLIER_ID: 5}
    markets = [
        make_quote(p, exchangeId=exchange, updated=time_at(seconds=3599))
        for exchange, p in prices.items()
    ]
    markets += [
        make_quote(1, exchangeId="b"),
        make_quote(9, exchangeId="b", updated=time_at(hours=1)),
    ]
    expected = [("a", "q", START_TIME, 4, "B", 4.0, EARLIER_ID, 5.0, 25.0)]
    assert_same_rows(run("cross_exchange_spreads", markets=markets), expected)


def test_price_change_lookback_includes_tick_exactly_24h_earlier(run):
    ticks = {0: 2, 86_399: 5, 86_400: 3, 900_000: 6}
    markets = [
        make_quote(price, updated=time_at(seconds=second))
        for second, price in ticks.items()
    ]
    assert_same_rows(
        run("price_change_24h", markets=markets).select("priceUsd", "change_percent"),
        [(2.0, None), (5.0, None), (3.0, 50.0), (6.0, 100.0)],
    )


def test_risk_metrics_reset_at_midnight(run):
    ticks = {0: 2, 1: 4, 23: 1, 24: 1, 25: 2, 48: 7}
    markets = [
        make_quote(price, updated=time_at(hours=hour)) for hour, price in ticks.items()
    ]
    assert_same_rows(
        run("market_risk", markets=markets).select(
            "day", "ticks", "volatility", "max_drawdown"
        ),
        [
            (FIRST_DAY, 3, math.sqrt(5) * math.log(2), 0.75),
            (SECOND_DAY, 2, math.log(2), 0.0),
        ],
    )


def test_rollup_uses_latest_valid_volume_per_market_including_zero(run):
    markets = [make_quote(volumeUsd24Hr=volume) for volume in (9, 4, -1)]
    markets.append(make_quote(quoteId="unrated", volumeUsd24Hr=0))
    rates = [{"id": "q", "type": "crypto"}, {"id": "q", "type": "fiat"}]
    assert_same_rows(
        run("volume_rollup", markets=markets, rates=rates).drop("day"),
        [
            ("detail", "x", "fiat", 1, 1, 4.0),
            ("detail", "x", "unknown", 1, 1, 0.0),
            ("exchange", "x", None, 2, 1, 4.0),
            ("quote_type", None, "fiat", 1, 1, 4.0),
            ("quote_type", None, "unknown", 1, 1, 0.0),
            ("total", None, None, 2, 1, 4.0),
        ],
    )


def test_correlation_requires_eight_overlapping_returns(run):
    prices = [1, 2, 8, 4, 3, 9, 5, 7, 6]
    series = {
        LATER_ID: prices,
        EARLIER_ID: [1 / price for price in prices],
        "short": prices[1:],
    }
    markets = [
        make_quote(price, baseId=asset, updated=time_at(hours=4 * period))
        for asset, asset_prices in series.items()
        for period, price in enumerate(asset_prices)
    ]
    expected = [(EARLIER_ID, LATER_ID, 8, -1.0)]
    assert_same_rows(run("top_asset_correlations", markets=markets), expected)


def test_market_cap_uses_latest_valid_row_and_ties_share_rank(run):
    asset_rows = [
        ("a", 9, 9),
        ("a", 2, 2),
        ("a", math.nan, 1),
        ("b", 4, 1),
        ("c", 1, 2),
        (None, 5, 5),
    ]
    assets = [
        {"id": asset_id, "supply": supply, "priceUsd": price}
        for asset_id, supply, price in asset_rows
    ]
    assert_same_rows(
        run("market_cap_ranks", assets=assets).select(
            "id", "cap_rank", "dominance_percent"
        ),
        [("a", 1, 40.0), ("b", 1, 40.0), ("c", 3, 20.0)],
    )


def test_weighted_price_counts_each_market_once_and_stays_within_price_range(run):
    markets = [
        make_quote(9),
        make_quote(1, updated=time_at(minutes=1)),
        make_quote(5, exchangeId="y", volumeUsd24Hr=3),
    ]
    markets.append(make_quote(0.1, baseId="b", volumeUsd24Hr=3))
    assert sorted(to_tuples(run("asset_weighted_price", markets=markets))) == [
        ("a", START_TIME, 2, 4.0, 4.0),
        ("b", START_TIME, 1, 3.0, 0.1),
    ]


def test_ema_of_constant_price_is_exact(run):
    markets = [
        make_quote(0.1, updated=time_at(seconds=997 * step)) for step in range(300)
    ]
    assert set(
        to_tuples(run("smoothed_prices", markets=markets).select("smoothed"))
    ) == {(0.1,)}


def test_fanout_report_counts_total_and_distinct_rows_separately(run):
    report_df = run(
        "join_fanout_report",
        markets=[
            make_quote(),
            make_quote(),
            make_quote(2),
            make_quote(quoteId="unrated"),
        ],
        assets=[{"id": "a", "maxSupply": 1}, {"id": "a", "maxSupply": 2}],
        rates=[{"id": "q", "rateUsd": rate} for rate in (math.nan, math.nan, None)],
        exchanges=[
            {"exchangeId": "x", "updated": START_TIME},
            {"exchangeId": "x", "name": "silent"},
        ],
    )
    assert to_tuples(report_df) == [("a", 3, 18, 4)]


def test_market_exactly_one_hour_old_is_not_stale(run):
    markets = [
        make_quote(baseId="on time", polled_at=time_at(seconds=3600.9)),
        make_quote(baseId="stale", polled_at=time_at(seconds=3601), updated=None),
        make_quote(baseId="stale"),
        make_quote(baseId="never", updated=None),
    ]
    stale_df = run("stale_markets", markets=markets).select("baseId", "age_seconds")
    assert_same_rows(stale_df, [("stale", 3601), ("never", None)])


def test_symbol_collisions_across_feeds_are_case_insensitive(run):
    collisions_df = run(
        "symbol_collisions",
        assets=[
            {"id": LATER_ID, "symbol": " abc "},
            {"id": "tabbed", "symbol": "\tABC"},
        ],
        rates=[
            {"id": EARLIER_ID, "symbol": "ABC"},
            {"symbol": "ABC"},
            {"id": "b", "symbol": " "},
        ],
        markets=[make_quote(quoteSymbol="Abc", baseSymbol="")],
    )
    assert to_tuples(collisions_df) == [("ABC", 3, ["q", EARLIER_ID, LATER_ID])]


def test_message_is_late_only_when_out_of_order_within_its_topic(run):
    polls = [
        ("rates", 60),
        ("assets", 900),
        ("rates", 60),
        ("rates", 15),
        ("rates", 3600),
    ]
    messages = [
        make_message(topic, "{}", polled_at=time_at(seconds=second))
        for topic, second in polls
    ]
    assert_same_rows(
        run("message_lateness", topic_messages=messages),
        [
            ("rates", START_TIME, 3, 1, 45.0),
            ("rates", time_at(hours=1), 1, 0, 0.0),
            ("assets", START_TIME, 1, 0, 0.0),
        ],
    )


def test_venue_concentration_excludes_zero_volume_exchanges(run):
    volumes = [("x", "q", 1), ("x", "r", 2), ("y", "q", 1), ("idle", "q", 0)]
    markets = [
        make_quote(exchangeId=exchange, quoteId=quote_id, volumeUsd24Hr=v)
        for exchange, quote_id, v in volumes
    ]
    concentration_df = run("venue_concentration", markets=markets)
    assert_same_rows(
        concentration_df.select("exchanges", "effective_exchanges"), [(2, 1.6)]
    )


def test_index_weights_use_data_known_before_midnight(run):
    supplies = [("a", 0, 1), ("b", 0, 1), ("a", 24, 3), ("newcomer", 48, 99)]
    assets = [
        {"id": asset_id, "polled_at": time_at(hours=h), "supply": s}
        for asset_id, h, s in supplies
    ]
    markets = make_daily_closes({"a": [1, 2, 1], "b": [3, 2], "newcomer": [1, 1, 1]})
    assert_same_rows(
        run("market_index", markets=markets, assets=assets),
        [
            (SECOND_DAY, "a", 0.25, 2.0, 1000.0),
            (SECOND_DAY, "b", 0.75, 2 / 3, 1000.0),
            (THIRD_DAY, "a", 0.75, 0.5, 625.0),
            (THIRD_DAY, "b", 0.25, 1.0, 625.0),
        ],
    )


def test_id_repair_requires_unambiguous_match(run):
    known_assets = [("coin", "CN"), ("Twin", "TW"), ("twin", "TW"), ("émile", "")]
    expected = {
        ("twin", None): ("twin", "exact"),
        (" COIN ", None): ("coin", "folded"),
        ("TWIN", None): ("TWIN", "unresolved"),
        ("ÉMILE", None): ("ÉMILE", "unresolved"),
        ("other", "CN"): ("other", "unresolved"),
        (None, "cn "): ("coin", "symbol"),
        (None, "TW"): (None, "unresolved"),
        (None, " "): (None, "unresolved"),
    }
    repaired_df = run(
        "repair_market_ids",
        assets=[
            {"id": asset_id, "symbol": symbol} for asset_id, symbol in known_assets
        ],
        markets=[
            make_quote(baseId=base_id, baseSymbol=symbol)
            for base_id, symbol in expected
        ],
    )
    assert to_tuples(repaired_df.orderBy("seq").select("baseId", "base_rule")) == list(
        expected.values()
    )


@pytest.mark.parametrize("fault", ["lost message", "repeated row", "lost wide row"])
def test_reconcile_raises_on_layer_mismatch(spark, fault):
    records = zip(
        FEEDS,
        [
            {"id": "a"},
            {"id": "q"},
            {"exchangeId": "x", "updated": START_TIME},
            make_quote(),
        ],
    )
    bodies = {
        feed: json.dumps({"data": [record]}, default=millis) for feed, record in records
    }
    responses_df = responses(
        spark, [{"feed": feed, "body": body} for feed, body in bodies.items()]
    )
    messages_df = spark.createDataFrame(
        explode_records(parse_envelopes(responses_df)).toArrow()
    )
    staging = Staging(*(to_staging_rows(messages_df, feed) for feed in FEEDS.values()))
    wide_df = build_wide_table(staging)
    duplicated_rates_df = staging.rates.union(staging.rates)
    layers_by_fault = {
        "lost message": (messages_df.filter("topic <> 'rates'"), staging, wide_df),
        "repeated row": (
            messages_df,
            staging._replace(rates=duplicated_rates_df),
            wide_df,
        ),
        "lost wide row": (messages_df, staging, wide_df.filter("priceQuote > 1")),
    }
    with pytest.raises(LayerMismatchError, match="records of 1 responses"):
        reconcile(responses_df, *layers_by_fault[fault])
