"""Tests for parsing and type casting. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quoteloom.feeds import ASSETS, EXCHANGES, FEEDS, MARKETS, RATES
from quoteloom.functions import times
from quoteloom.functions.casts import cast_to_type
from quoteloom.operators.envelopes import parse_envelopes, explode_records
from quoteloom.operators.records import encode, to_staging_rows
from quoteloom.sources.tables import read_staged
from quoteloom.streaming import stages
from tests.comparison import assert_same_rows, to_tuples
from tests.rows import frame, make_message, messages, responses


def utc(*components: int) -> datetime:
    return datetime(*components, tzinfo=UTC)


CAST_CASES = {
    "int": {
        " 7 ": 7,
        "1.9": 1,
        "-1.9": -1,
        ".5": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "1e3": None,
        "1.5e3": None,
        "1.2.3": None,
        "7.": 7,
        ".": None,
        "-.": None,
    },
    "double": {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "NaN": math.nan,
        "Infinity": math.inf,
        "-Infinity": -math.inf,
        "1,234.50": None,
        "12d": None,
        "5F": None,
        "1e3f": None,
        "0x1p3": None,
    },
    "boolean": {
        "TRUE": True,
        " y ": True,
        "1": True,
        "No": False,
        "f": False,
        "maybe": None,
    },
    "timestamp": {
        "1704067199999": utc(2023, 12, 31, 23, 59, 59),
        " 1704067200999 ": utc(2024, 1, 1),
        "1735689600": utc(1970, 1, 21, 2, 8, 9),
        "253402300799999": utc(9999, 12, 31, 23, 59, 59),
        "253402300800000": None,
        "-62135596801000": None,
        "1735689600000000000": None,
        "1e300": None,
        "NaN": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CAST_CASES)
def test_string_casts_are_lenient_regardless_of_ansi_mode(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {**CAST_CASES[kind], "": None, "n/a": None, None: None}
    input_df = frame(spark, "text string", [(text,) for text in cases])
    assert_same_rows(
        input_df.select("text", cast_to_type(F.col("text"), kind)), list(cases.items())
    )


@pytest.mark.parametrize(
    "time", [utc(2024, 3, 10, 2, 30), utc(2024, 11, 3, 4), utc(1969, 12, 31, 23)]
)
def test_calendar_fields_use_utc_across_dst_transitions(spark, time):
    calendar_df = frame(
        spark, "t timestamp", [(time.replace(microsecond=999_999),)]
    ).select(
        times.format_utc_timestamp("t"),
        times.format_utc_hour("t"),
        times.utc_day("t"),
        times.utc_year("t"),
    )
    day = date(time.year, time.month, time.day)
    assert to_tuples(calendar_df) == [
        (f"{time:%Y-%m-%d %H:%M:%S}", f"{time:%Y-%m-%dT%H}", day, time.year)
    ]


def test_payload_other_than_single_json_object_yields_null_row(spark):
    valid_json = '{"id":"a","rateUsd":"1"}'
    malformed = [
        None,
        "",
        "null",
        "junk",
        valid_json[:-1],
        '{"id":"a",',
        f"[{valid_json}]",
        "{'id':'a'}",
    ]
    trailing_content = [
        valid_json + suffix
        for suffix in (" x", valid_json, f",{valid_json}", "]", "}", '],"timestamp":1}')
    ]
    injections = [
        valid_json + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ",{}]} junk", ",{}")
    ]
    invalid_numbers = [
        f'{{"id":"a","rateUsd":{n}}}' for n in ("NaN", "01.5", "1.", ".5", "1.5.2", "-")
    ]
    malformed += [*injections, *invalid_numbers, '{"id":"a",1.5:2}', '"text"', "1.5"]
    payloads = [
        *malformed,
        *trailing_content,
        '{"id":"a","type":"\t,"symbol":"b"}',
        b"\xff\xfe",
    ]
    staged_df = to_staging_rows(
        messages(spark, [make_message("rates", payload) for payload in payloads]), RATES
    )
    assert to_tuples(staged_df.select(*RATES.columns)) == [(None,) * 5] * len(payloads)


def test_field_names_are_case_sensitive_and_strings_are_preserved(spark):
    payload = (
        r' {"ID":"x","symbol":" € ","currencySymbol":{"k":1},"type":true,"rateUsd":2} '
    )
    messages_df = messages(
        spark, [make_message("rates", payload), make_message("Rates", payload)]
    )
    staged_df = to_staging_rows(messages_df, RATES)
    assert to_tuples(staged_df.select(*RATES.columns)) == [
        (None, " € ", '{"k":1}', "true", 2.0)
    ]


def test_quoted_and_unquoted_numbers_parse_identically(spark):
    cases = {"12": 12, "-1.9": -1, "12345678.5": 12345678, "0.00001": 0, "1e3": None}
    payloads = [
        f'{{"id":"{n}","rank": {literal}}}' for n in cases for literal in (n, f'"{n}"')
    ]
    staged_df = to_staging_rows(
        messages(spark, [make_message("assets", payload) for payload in payloads]),
        ASSETS,
    )
    assert_same_rows(staged_df.select("id", "rank"), 2 * list(cases.items()))


def test_numeric_literals_are_preserved_in_string_fields(spark):
    literals = ["1.50", "1e3", "12345678.5", "-0", "1E400", '{"k":[1.50,"2.50",-0.0]}']
    payloads = [
        f'{{"name":"say \\"1.0\\", [\\\\","id":{literal}}}' for literal in literals
    ]
    staged_df = to_staging_rows(
        messages(spark, [make_message("assets", payload) for payload in payloads]),
        ASSETS,
    )
    assert_same_rows(
        staged_df.select("id", "name"),
        [(literal, 'say "1.0", [\\') for literal in literals],
    )


def test_numeric_literals_are_preserved_from_response_to_staging(spark):
    body = (
        '{"data":[{"id":1.50,"rank":12345678.5,"supply":1e400},{"id":1e3,"rank":1e3}]}'
    )
    published_df = explode_records(
        parse_envelopes(responses(spark, [{"feed": "assets", "body": body}]))
    )
    staged_df = to_staging_rows(published_df, ASSETS).select("id", "rank", "supply")
    assert_same_rows(staged_df, [("1.50", 12345678, math.inf), ("1e3", None, None)])


@pytest.mark.parametrize(
    ("year", "kept"), [(2024, [2, 3]), (2025, [4]), (None, [1, 2, 3, 4, 5])]
)
def test_year_filter_uses_utc_boundaries(spark, year, kept):
    boundary_millis = [1704067199999, 1704067200000, 1735689599999, 1735689600000, None]
    messages_df = messages(
        spark, [make_message("exchanges", {"updated": ms}) for ms in boundary_millis]
    )
    assert (
        sorted(
            row.seq for row in to_staging_rows(messages_df, EXCHANGES, year).collect()
        )
        == kept
    )


def test_filters_on_typed_fields_do_not_reparse_json(spark, small_data):
    filtered_df = stages.typed_markets(spark, small_data).filter(
        "priceUsd > 0 AND baseId IS NOT NULL"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


@pytest.mark.parametrize("name", FEEDS)
def test_encoding_round_trip_preserves_values(spark, awkward_data, name):
    staged_df = read_staged(spark, awkward_data, FEEDS[name])
    decoded_df = to_staging_rows(encode(staged_df, FEEDS[name]), FEEDS[name])
    assert sorted(map(repr, to_tuples(decoded_df))) == sorted(
        map(repr, to_tuples(staged_df))
    )


def test_replayed_markets_include_null_fields(spark, awkward_data):
    replayed_rows = stages.replay_markets(spark, awkward_data).collect()
    assert len(replayed_rows) == read_staged(spark, awkward_data, MARKETS).count()
    assert {(row.topic, *json.loads(row.value)) for row in replayed_rows} == {
        ("markets", *MARKETS.columns)
    }


def test_intermediate_stages_match_typed_output(spark, awkward_data):
    rates_df = stages.typed_rates(spark, awkward_data)
    quotes_df = stages.typed_markets(spark, awkward_data)
    parsed_df = stages.parsed_messages(spark, awkward_data).filter("topic = 'rates'")
    assert_same_rows(parsed_df.select("seq", "record.id"), rates_df.select("seq", "id"))
    doubles_df = stages.double_fields(spark, awkward_data).filter("topic = 'rates'")
    assert_same_rows(
        doubles_df.select("seq", "value"), rates_df.select("seq", "rateUsd")
    )
    untyped_df = stages.untyped_markets(spark, awkward_data).join(
        quotes_df, "seq", "semi"
    )
    assert_same_rows(
        untyped_df.select("seq", "baseId"), quotes_df.select("seq", "baseId")
    )


def test_array_elements_are_published_as_equivalent_json(spark):
    arrays = [
        [{"a": None, "b": {"c": [1.5, "é\n"]}}, None, {}],
        ["text", 5, True, [1], None, ""],
        ['{"id":"looks like a record"}'],
    ]
    responses_df = responses(
        spark, [{"body": json.dumps({"data": data})} for data in arrays]
    )
    published_rows = (
        explode_records(parse_envelopes(responses_df)).orderBy("seq").collect()
    )
    assert [json.loads(row.value) for row in published_rows] == [
        x for data in arrays for x in data
    ]
    assert [row.element_index for row in published_rows] == [
        0,
        1,
        2,
        0,
        1,
        2,
        3,
        4,
        5,
        0,
    ]


def test_publishing_preserves_numeric_precision_and_quoting(spark):
    elements = [
        '{"supply":19804168.000000000123456}',
        "1e400",
        '"x"',
        '{"a":1,"a":2}',
        '"[1.0]"',
    ]
    elements += [
        '[ "a" , [ "" , 0.10 ] ]',
        '{ "k" : [ "v" ] , "n" : -1.0E-2 }',
        r'"\"\\"',
    ]
    elements.append(json.dumps({"long": '\\"' * 50_000, "many": [0.5] * 20_000}))
    body = f'{{"data":[{",".join(elements)}]}}'
    published_rows = (
        explode_records(parse_envelopes(responses(spark, [{"body": body}])))
        .orderBy("seq")
        .collect()
    )
    lossless_options = {"parse_float": Decimal, "object_pairs_hook": list}
    assert [json.loads(row.value, **lossless_options) for row in published_rows] == [
        json.loads(element, **lossless_options) for element in elements
    ]


def test_responses_are_classified_by_first_matching_outcome(spark):
    valid_body = '{"data":[{"id":"a","id":"b"},7]}'
    cases = [
        (None, valid_body, "failed"),
        (400, valid_body, "failed"),
        (399, valid_body, "delivered"),
        *(
            (200, body, "unreadable")
            for body in (None, "", "[]", valid_body[:-1], valid_body + "x")
        ),
        *(
            (200, f'{{"data":{data}}}', "empty")
            for data in ("null", "[]", "{}", '"[1]"', "3")
        ),
        (200, '{"Data":[1]}', "empty"),
    ]
    parsed_df = parse_envelopes(
        responses(spark, [{"status": s, "body": b} for s, b, _ in cases])
    )
    assert [row.outcome for row in parsed_df.orderBy("response_id").collect()] == [
        c[2] for c in cases
    ]
    assert [row.response_id for row in explode_records(parsed_df).collect()] == [3, 3]
