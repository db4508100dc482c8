"""Generate a small edge-case dataset with key collisions, ties, duplicates and missing values.

All data is synthetic, including the malformed payloads. Values are sampled from short lists
so that duplicate keys, equal prices and timestamps on window boundaries are common.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quoteloom.feeds import FEEDS, Feed
from quoteloom.sources.tables import RESPONSE_SCHEMA, RESPONSES_TABLE
from quoteloom.sources.topics import MESSAGE_SCHEMA, MESSAGES_TABLE
from tests.rows import make_arrow_table, time_at, make_message, millis

SCHEMAS = {
    RESPONSES_TABLE: RESPONSE_SCHEMA,
    MESSAGES_TABLE: MESSAGE_SCHEMA,
    **{feed.staged_table: feed.staged_schema for feed in FEEDS.values()},
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_CURRENCIES = ["a", "a", "a", "b", "b", "c", "A", "a ", "", "～", "\U0001f4b0"]
_EXCHANGES = ["x", "x", "x", "y", "y", "z", "X", ""]
_TEXTS = ["one", "One", " one ", "", "é\t\"'", "two"]
_DOUBLES = [1.0, 1.0, 1.25, 0.8, 1.02, 2.0, 3.5, 1e-7, 1.5e12]
_BAD_DOUBLES = [0.0, -1.0, math.nan, math.inf, -math.inf]
_MALFORMED_VALUES = [
    "",
    "n/a",
    "1,234.50",
    "1e3",
    " 7 ",
    "-1.9",
    "3000000000",
    "YES",
    " f ",
    {"k": [1]},
    True,
]
_BOUNDARY_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    datetime(2024, 11, 3, 4, 0, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
]


class _EdgeCaseGenerator(random.Random):
    def moment(self) -> datetime:
        seconds = self.choice([0, 0, 1, 300, 600, 601, 1800, 3599])
        return time_at(hours=self.choice([0, 1, *range(0, 124, 4)]), seconds=seconds)

    def poll_time(self) -> datetime:
        return self.moment() + timedelta(milliseconds=self.choice([0, 0, 1, 999]))

    def value(self, name: str, data_type: str):
        if self.random() < 0.04:
            return None
        if data_type == "double":
            return self.choice(_BAD_DOUBLES if self.random() < 0.1 else _DOUBLES)
        if data_type == "timestamp":
            return (
                self.choice(_BOUNDARY_TIMESTAMPS)
                if self.random() < 0.08
                else self.moment()
            )
        values_by_name = {
            **dict.fromkeys(("id", "baseId", "quoteId"), _CURRENCIES),
            "exchangeId": _EXCHANGES,
            "type": ["crypto", "crypto", "Fiat", "fiat"],
        }
        values_by_type = {
            "string": _TEXTS,
            "int": [1, 2, 0, -3, 2**31 - 1],
            "boolean": [True, False],
        }
        return self.choice(values_by_name.get(name) or values_by_type[data_type])

    def record(self, feed: Feed) -> dict:
        return {
            name: self.value(name, data_type) for name, data_type in feed.fields.items()
        }

    def wire_record(self, feed: Feed) -> dict:
        payload = {}
        for name, value in self.record(feed).items():
            if isinstance(value, datetime):
                value = millis(value) + self.choice([0, 999])
            elif isinstance(value, float) and (
                not math.isfinite(value) or self.random() < 0.8
            ):
                value = json.dumps(value)
            random_draw = self.random()
            if random_draw < 0.03:
                payload[name.upper()] = value
            elif random_draw < 0.97:
                payload[name] = (
                    self.choice(_MALFORMED_VALUES) if random_draw < 0.08 else value
                )
        return payload

    def spoiled(self, text: str) -> str | None:
        malformed = [None, "", " ", "null", "{}", "<html>"]
        malformed += [text[:-1], f"[{text}]", f"{text} x", text * 2]
        return self.choice(malformed) if self.random() < 0.12 else text

    def staged_rows(self, feed: Feed, count: int) -> list[dict]:
        records = [self.record(feed) for _ in range(count)]
        records += self.choices(records, k=count // 5)
        if feed.name == "markets":
            records += self.chain("c", "linked", 9) + self.chain("island", "apart", 6)
        rows = []
        for seq, record in enumerate(records, start=-5):
            delay = timedelta(seconds=self.choice([-2, 0.5, 600, 600.001, 3600, 3601]))
            use_event_time = (
                record.get("updated") and record["updated"] not in _BOUNDARY_TIMESTAMPS
            )
            polled_at = (
                record["updated"] + delay if use_event_time else self.poll_time()
            )
            rows.append({"seq": seq * 10**15, "polled_at": polled_at, **record})
        return rows + self.choices(rows, k=count // 10)

    def chain(self, root_id: str, prefix: str, length: int) -> list[dict]:
        ids = [
            root_id,
            *(f"{prefix}{number}" for number in self.sample(range(99), length)),
        ]
        common_fields = {"exchangeId": "z", "priceQuote": 2.0, "updated": time_at()}
        return [
            {**common_fields, "baseId": base, "quoteId": quote}
            for quote, base in zip(ids, ids[1:])
        ]

    def messages(self, count: int) -> list[dict]:
        topics = self.choices(list(FEEDS), [3, 3, 1, 5], k=count)
        topic_payloads = [
            (t, self.spoiled(json.dumps(self.wire_record(FEEDS[t])))) for t in topics
        ]
        topic_payloads += [
            *self.choices(topic_payloads, k=count // 5),
            ("Markets", "{}"),
            ("markets_test", None),
        ]
        return [
            make_message(
                topic,
                text,
                seq=7 * seq - 30,
                polled_at=self.poll_time() + timedelta(days=1),
            )
            for seq, (topic, text) in enumerate(topic_payloads)
        ]

    def responses(self, count: int) -> list[dict]:
        rows = []
        for response_id, feed in enumerate(self.choices(list(FEEDS), k=count)):
            records = [
                self.wire_record(FEEDS[feed])
                for _ in range(8 if feed == "markets" else 2)
            ]
            data = self.choice(
                [records] * 8 + [[None, 5, *records], [], None, {"k": 1}, "[1]"]
            )
            rows.append(
                {
                    "response_id": response_id,
                    "feed": feed,
                    "url": f"https://feeds.example/{feed}?page={self.choice('112')}",
                    "polled_at": time_at(
                        minutes=self.choice([0, 0, 59, 60, 61, 300, 3000])
                    ),
                    "status": self.choice([200] * 6 + [399, 400, 503, None]),
                    "body": self.spoiled(json.dumps({"data": data})),
                }
            )
        return rows


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write each table as a folder of two Parquet files, with rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {"assets": 25, "rates": 10, "exchanges": 10, "markets": 1200}
    tables = {
        RESPONSES_TABLE: generator.responses(70),
        MESSAGES_TABLE: generator.messages(900),
        **{
            f.staged_table: generator.staged_rows(f, row_counts[f.name])
            for f in FEEDS.values()
        },
    }
    for name, rows in tables.items():
        generator.shuffle(rows)
        path = folder / f"{name}.parquet"
        path.mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows[part::2]),
                path / f"part-{part}.parquet",
            )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)
