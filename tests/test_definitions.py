"""Jobs that can be expressed in SQL must match their SQL definitions exactly."""

import pytest

from quoteloom.catalog import JOBS
from quoteloom.sql import load_definition, has_definition

SQL_DEFINITION_BY_JOB = {
    **{name: name for name in JOBS if has_definition(name)},
    "extract_wide": "wide_rows",
    "load_wide": "stored_wide_rows",
    "exported_wide_rows": "stored_wide_rows",
}

# This job's messages match its definition as parsed JSON, not as text; see the producer tests.
del SQL_DEFINITION_BY_JOB["unnested_responses"]

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# This job is a cross join by definition, and it checks the size of one side before broadcasting.
ALLOWED_SLOW_OPERATORS = {"asset_prices_in_fiat": {"BroadcastNestedLoopJoin"}}


@pytest.mark.parametrize(
    "name",
    [
        "responses_to_star_schema",
        "row_cap",
        "archive_staging",
        "reconcile_layers",
        "market_index",
        "incremental_fact_merge",
        "asof_fact_markets",
        "backfill_markets_year",
        "jdbc_append_sink",
        "stream_price_alerts",
        "frequent_pairs",
        "impute_trade_counts",
        "forecast_price_range",
        "cluster_markets",
        "suspicious_volume_scores",
    ],
)
def test_jobs_that_compute_input_statistics_handle_empty_input(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []
