"""Definitions of the provider's four feeds, used for parsing, casting, staging and quality reports."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's topic name, staging schema and record key.
    ``time_field`` is set for feeds whose records carry an event time from the provider.
    """

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...]
    time_field: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def staged_table(self) -> str:
        return f"staged_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def staged_schema(self) -> str:
        return f"seq bigint, polled_at timestamp, {self.schema}"


# Field names and order match the provider's payload; the types are those used in staging.
ASSETS = Feed(
    name="assets",
    fields={
        "id": "string",
        "rank": "int",
        "symbol": "string",
        "name": "string",
        "supply": "double",
        "maxSupply": "double",
        "marketCapUsd": "double",
        "volumeUsd24Hr": "double",
        "priceUsd": "double",
        "changePercent24Hr": "double",
        "vwap24Hr": "double",
        "explorer": "string",
    },
    key=("id",),
)
RATES = Feed(
    name="rates",
    fields={
        "id": "string",
        "symbol": "string",
        "currencySymbol": "string",
        "type": "string",
        "rateUsd": "double",
    },
    key=("id",),
)
EXCHANGES = Feed(
    name="exchanges",
    fields={
        "exchangeId": "string",
        "name": "string",
        "rank": "int",
        "percentTotalVolume": "double",
        "volumeUsd": "double",
        "tradingPairs": "int",
        "socket": "boolean",
        "exchangeUrl": "string",
        "updated": "timestamp",
    },
    key=("exchangeId",),
    time_field="updated",
)
MARKETS = Feed(
    name="markets",
    fields={
        "exchangeId": "string",
        "rank": "int",
        "baseSymbol": "string",
        "baseId": "string",
        "quoteSymbol": "string",
        "quoteId": "string",
        "priceQuote": "double",
        "priceUsd": "double",
        "volumeUsd24Hr": "double",
        "percentExchangeVolume": "double",
        "tradesCount24Hr": "int",
        "updated": "timestamp",
    },
    key=("exchangeId", "baseId", "quoteId"),
    time_field="updated",
)

FEEDS = {feed.name: feed for feed in (ASSETS, RATES, EXCHANGES, MARKETS)}

# Key columns for a market, and for a trading pair across exchanges.
MARKET_KEY = MARKETS.key
PAIR_KEY = ("baseId", "quoteId")

# Staged rows are ordered by poll time, then by publish sequence number.
POLL_ORDER = ("polled_at", "seq")

# Exchange and market records are staged only if they were updated in this UTC year, unless the
# caller overrides it.
DEFAULT_YEAR = 2024
