"""Tests for data quality report edge cases and staging profile accuracy."""

import pytest

from quoteloom.feeds import FEEDS
from quoteloom.quality import jobs, polls, quotes
from quoteloom.quality.messages import field_quality
from tests.comparison import assert_same_rows, query, to_tuples
from tests.rows import time_at, markets, make_message, messages, make_quote, responses


def test_outage_spans_polling_gaps_until_next_success(spark):
    poll_history = [(0, 500), (0, 200), (0, None), (5, 400), (90, 399), (91, 503)]
    responses_df = responses(
        spark, [{"polled_at": time_at(hours=h), "status": s} for h, s in poll_history]
    )
    assert_same_rows(
        polls.endpoint_outages(responses_df).drop("url"),
        [
            (1, time_at(), time_at(), 1, time_at()),
            (3, time_at(), time_at(hours=5), 2, time_at(hours=90)),
            (6, time_at(hours=91), time_at(hours=91), 1, None),
        ],
    )


def test_field_quality_reports_all_fields_even_for_empty_feeds(spark):
    records = [
        {},
        {"rateUsd": None},
        {"rateUsd": "n/a"},
        {"rateUsd": ""},
        {"rateUsd": "NaN"},
        "[]",
    ]
    report = to_tuples(
        field_quality(messages(spark, [make_message("rates", r) for r in records]))
    )
    assert len(report) == 38
    assert ("rates", "rateUsd", 5, 1, 1, 2) in report
    assert ("assets", "id", 0, 0, 0, 0) in report


def test_outliers_require_out_of_bounds_price_and_minimum_group_size(spark):
    prices_by_asset = {"a": [0.79, 0.8, 1.0, 1.25, 1.26], "thin": [1.0, 1.0, 1.0, 50.0]}
    rows = [
        make_quote(price, baseId=asset_id, updated=time_at(minutes=minute))
        for asset_id, prices in prices_by_asset.items()
        for minute, price in enumerate(prices)
    ]
    outliers_df = quotes.price_outliers(markets(spark, rows))
    assert_same_rows(outliers_df.select("ratio"), [(0.79,), (1.26,)])


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_profile_is_exact_except_for_approximate_distinct_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profile = {
        row[:2]: row[2:] for row in to_tuples(jobs.staging_profile(spark, data_dir))
    }
    assert len(profile) == 38
    for feed in FEEDS.values():
        for column, data_type in feed.fields.items():
            numeric_expr = (
                f"{column}::DOUBLE"
                if data_type in ("int", "double")
                else "NULL::DOUBLE"
            )
            ((*expected_stats, exact_distinct),) = query(
                data_dir,
                f"""SELECT count(*), count(*) - count({column}), count(*) FILTER (NOT isfinite(x)),
                           min(x) FILTER (isfinite(x)), max(x) FILTER (isfinite(x)),
                           count(DISTINCT {column})
                    FROM (SELECT *, {numeric_expr} AS x FROM {feed.staged_table})""",
            )
            *actual_stats, approx_distinct = profile[feed.staged_table, column]
            assert actual_stats == expected_stats
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.03, abs=1)
