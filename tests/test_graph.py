"""Tests for graph jobs on long chains, hubs and random graphs, using reference algorithms."""

import math
import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest
from quoteloom.graph import arbitrage, components, triangles
from quoteloom.operators import lineage
from quoteloom.sql import load_definition
from tests.comparison import assert_same_rows, query
from tests.rows import START_TIME, markets, make_quote


@pytest.fixture(scope="module")
def chain() -> list[str]:
    return [f"token{number:03}" for number in random.Random(3).sample(range(300), 300)]


@pytest.fixture
def passes(monkeypatch) -> list[str]:
    """Record the scratch folder of each intermediate table, one per iteration."""
    folders = []
    original_scratch_folder = lineage.scratch_folder

    def record_scratch_folder(*args) -> str:
        folders.append(original_scratch_folder(*args))
        return folders[-1]

    monkeypatch.setattr(lineage, "scratch_folder", record_scratch_folder)
    return folders


def test_long_chain_is_one_connected_component(spark, chain):
    edges = [*pairwise(chain), ("island", "isle"), ("alone", "alone"), ("orphan", None)]
    markets_df = markets(
        spark,
        [make_quote(baseId=base_id, quoteId=quote_id) for base_id, quote_id in edges],
    )
    expected = [(token, "token000", 300) for token in chain]
    expected += [("island", "island", 2), ("isle", "island", 2)]
    assert_same_rows(components.find_trading_components(markets_df), expected)


def test_triangle_search_avoids_join_explosion_on_hub_vertex(spark):
    hub_edges = [
        edge for n in range(20_000) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    markets_df = markets(
        spark,
        [
            make_quote(2.0, baseId=b, quoteId=q)
            for b, q in [*hub_edges, ("in7", "out9")]
        ],
    )
    assert_same_rows(
        triangles.find_triangles(markets_df),
        [("x", START_TIME, "in7", "hub", "out9", 2.0, 4.0, 2.0)],
    )


def check_cycles(cycles_df, prices: list[tuple]) -> None:
    """Validate cycles against Floyd-Warshall over (exchange, base, quote, hour, price) rows."""
    rate_graphs = defaultdict(lambda: defaultdict(float))
    for exchange, base_id, quote_id, hour, price in prices:
        if base_id != quote_id:
            rates = rate_graphs[exchange, hour]
            rates[base_id, quote_id] = max(rates[base_id, quote_id], 0.999 * price)
            rates[quote_id, base_id] = max(rates[quote_id, base_id], 0.999 / price)

    def has_profitable_cycle(rates) -> bool:
        best_rates = defaultdict(float, rates)
        currencies = {source for source, _ in rates}
        for via in currencies:
            for source in [c for c in currencies if best_rates[c, via]]:
                for target in currencies:
                    cross_rate = best_rates[source, via] * best_rates[via, target]
                    best_rates[source, target] = max(
                        best_rates[source, target], cross_rate
                    )
                if best_rates[source, source] > 1:
                    return True
        return False

    cycles = cycles_df.toArrow().to_pylist()
    profitable_keys = sorted(
        key for key, rates in rate_graphs.items() if has_profitable_cycle(rates)
    )
    assert profitable_keys
    assert (
        sorted((cycle["exchangeId"], cycle["hour_start"]) for cycle in cycles)
        == profitable_keys
    )
    for cycle in cycles:
        route, rates = (
            cycle["route"],
            rate_graphs[cycle["exchangeId"], cycle["hour_start"]],
        )
        assert route[0] == route[-1] and len(set(route)) == len(route) - 1
        assert (
            1
            < cycle["gain"]
            == pytest.approx(math.prod(rates[edge] for edge in pairwise(route)))
        )


def test_finds_long_marginal_and_overlapping_cycles(spark, awkward_data):
    def make_cycle(exchange: str, length: int, gain: float) -> list[tuple]:
        last_price = gain / 0.999**length / 2 ** (length - 1)
        prices = [2.0] * (length - 1) + [last_price]
        return [
            (exchange, f"c{n}", f"c{(n + 1) % length}", START_TIME, p)
            for n, p in enumerate(prices)
        ]

    prices = query(awkward_data, load_definition("hourly_quote_prices"))
    prices += (
        make_cycle("long", 7, 1.000001)
        + make_cycle("fees win", 7, 0.999999)
        + make_cycle("short", 2, 1.01)
    )
    rng = random.Random(4)
    for graph_id in range(120):
        pairs = sorted(
            {tuple(rng.sample("abcdefghijkl", 2)) for _ in range(8 + graph_id % 20)}
        )
        prices += [
            (f"tangle{graph_id}", *pair, START_TIME, rng.uniform(0.9982, 1.0018))
            for pair in pairs
        ]
    rows = [
        make_quote(p, exchangeId=e, baseId=b, quoteId=q, updated=t)
        for e, b, q, t, p in prices
    ]
    check_cycles(arbitrage.find_arbitrage_cycles(markets(spark, rows)), prices)


def test_long_cycle_is_found_in_few_iterations(spark, chain, passes):
    rows = [
        make_quote(1.0, baseId=base_id, quoteId=quote_id)
        for base_id, quote_id in pairwise(chain)
    ]
    rows.append(make_quote(2.0, baseId=chain[199], quoteId=chain[0]))
    (cycle,) = arbitrage.find_arbitrage_cycles(markets(spark, rows)).collect()
    start = chain.index(cycle.route[0])
    assert cycle.route == chain[start:200] + chain[: start + 1]
    assert cycle.gain == pytest.approx(2 * 0.999**200)
    assert len(passes) < 30
