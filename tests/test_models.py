"""Tests for the models on held-out data, synthetic patterns and degenerate input."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.feeds import EXCHANGES, MARKETS
from quoteloom.models import inflated_volume, jobs, price_range, segments, trade_counts
from quoteloom.models.regression import fit_least_squares
from quoteloom.sources.tables import read_staged
from quoteloom.sql import load_definition
from tests.comparison import assert_same_rows, query, to_tuples
from tests.rows import time_at, frame, markets, make_quote, make_staged_df


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = frame(spark, "x double, y double", [(x / 7, 3 - 2 * x / 7) for x in range(50)])
    prediction = fit_least_squares(
        df, F.col("y"), [F.col("x"), F.col("x") * 2, F.lit(0.1)]
    )
    assert df.agg(F.max(F.abs(prediction - F.col("y")))).first()[0] < 1e-9


def test_imputed_counts_beat_linear_baseline_on_held_out_rows(spark, medium_data):
    valid_volume_sql = (
        "FROM staged_markets WHERE isfinite(volumeUsd24Hr) AND volumeUsd24Hr > 0"
    )
    log_volume = dict(
        query(medium_data, f"SELECT seq, ln(volumeUsd24Hr) {valid_volume_sql}")
    )
    imputed_pdf = jobs.impute_trade_counts(spark, medium_data).toArrow().to_pandas()
    assert sorted(imputed_pdf.seq) == sorted(log_volume)
    assert (
        np.isfinite(imputed_pdf.predicted).all() and (imputed_pdf.predicted >= 0).all()
    )
    assert ((imputed_pdf.split == "missing") == ~(imputed_pdf.reported >= 0)).all()
    train, test = (
        imputed_pdf[imputed_pdf.split == split] for split in ("train", "test")
    )
    coefficients = np.polyfit(train.seq.map(log_volume), np.log1p(train.reported), 1)
    baseline_rmse = rmse(
        np.polyval(coefficients, test.seq.map(log_volume)) - np.log1p(test.reported)
    )
    assert rmse(np.log1p(test.predicted) - np.log1p(test.reported)) < baseline_rmse


def test_held_out_counts_do_not_leak_into_predictions(spark, awkward_data):
    markets_df = read_staged(spark, awkward_data, MARKETS)
    altered_count = F.when(F.col("polled_at") >= time_at(days=4), 7).otherwise(
        F.col("tradesCount24Hr")
    )
    original_df, altered_df = (
        trade_counts.impute_trade_counts(df).select("seq", "predicted")
        for df in (markets_df, markets_df.withColumn("tradesCount24Hr", altered_count))
    )
    assert_same_rows(original_df, altered_df)


@pytest.mark.parametrize(("known", "expected"), [(None, None), (9, 9.0)])
def test_imputation_requires_at_least_one_training_example(spark, known, expected):
    unseen_quote = make_quote(exchangeId=None, volumeUsd24Hr=1e300)
    imputed_df = trade_counts.impute_trade_counts(
        markets(spark, [make_quote(tradesCount24Hr=known), unseen_quote])
    )
    assert_same_rows(imputed_df.select("predicted"), [(expected,)] * 2)


def test_range_forecasts_cover_test_set_and_are_on_par_with_linear_baseline(
    spark, medium_data
):
    examples = query(
        medium_data,
        f"""WITH days AS (
                SELECT exchangeId, baseId, quoteId, updated::DATE AS day,
                       ln(max(priceUsd) / min(priceUsd)) AS spread
                FROM ({load_definition("usd_ticks")}) GROUP BY ALL HAVING count(*) >= 5
            )
            SELECT exchangeId, baseId, quoteId, days.day, earlier.spread, days.spread
            FROM days JOIN days earlier USING (exchangeId, baseId, quoteId)
            WHERE earlier.day = days.day - 1""",
    )
    test_rows = [row for row in examples if row[3] >= date(2024, 12, 30)]
    train = np.log(
        np.array([row[4:] for row in examples if row not in test_rows]) + 0.001
    )
    forecasts = to_tuples(jobs.forecast_price_range(spark, medium_data))
    assert_same_rows([row[:-1] for row in forecasts], test_rows)
    previous, actual, predicted = np.log(
        np.array([row[4:] for row in forecasts]) + 0.001
    ).T
    baseline_rmse = rmse(np.polyval(np.polyfit(*train.T, 1), previous) - actual)
    assert rmse(predicted - actual) <= 1.05 * baseline_rmse


def test_target_day_prices_do_not_leak_into_forecasts(spark, medium_data):
    markets_df = read_staged(spark, medium_data, MARKETS)
    altered_price = F.col("priceUsd") ** F.when(
        F.col("updated") >= time_at(days=4), 3
    ).otherwise(1)
    original_df, altered_df = (
        price_range.forecast_ranges(df).drop("actual_range")
        for df in (markets_df, markets_df.withColumn("priceUsd", altered_price))
    )
    assert_same_rows(original_df, altered_df)


@pytest.mark.parametrize(
    "volumes", [[5], [1, 2, 3], [1, 1.001, 1.1, 3, 1e4, 1e40]], ids=len
)
def test_few_distinct_points_each_get_their_own_cluster(spark, volumes):
    repeated_volumes = volumes + volumes[:1] * 50
    markets_df = markets(
        spark,
        [
            make_quote(baseId=f"{n}", volumeUsd24Hr=v)
            for n, v in enumerate(repeated_volumes)
        ],
    )
    clusters_df = segments.segment_markets(markets_df).select("cluster").distinct()
    assert sorted(to_tuples(clusters_df)) == [
        (cluster_id,) for cluster_id in range(len(volumes))
    ]


def test_segmentation_handles_extreme_values(spark):
    extreme_quotes = [
        make_quote(price, volumeUsd24Hr=1.7e308, updated=time_at(seconds=second))
        for second, price in enumerate([5e-324, 1.7e308])
    ]
    rows = to_tuples(
        segments.segment_markets(
            markets(spark, [*extreme_quotes, make_quote(baseId="b")])
        )
    )
    assert len(rows) == 2 and np.isfinite([row[3:] for row in rows]).all()


def test_flags_inflated_volume_but_not_legitimate_large_exchanges(spark):
    rng, rows = random.Random(4), []
    inflation_factors = {
        **{f"honest{n}": 1 for n in range(30)},
        "giant": 1,
        "washed": 40,
        "silent": 1,
    }
    for exchange, factor in inflation_factors.items():
        for market in range(12):
            trade_count = round(rng.lognormvariate(12 if exchange == "giant" else 7, 1))
            volume = trade_count * 200 * factor * rng.lognormvariate(0, 0.3)
            reported_count = None if exchange == "silent" else trade_count
            fields = {"volumeUsd24Hr": volume, "tradesCount24Hr": reported_count}
            rows.append(make_quote(exchangeId=exchange, baseId=f"{market}", **fields))
    exchanges_df = make_staged_df(
        spark, EXCHANGES, [{"exchangeId": "washed", "volumeUsd": 5.0}]
    )
    scores = inflated_volume.score_volume_inflation(
        markets(spark, rows), exchanges_df
    ).collect()
    scores_by_exchange = {row.exchangeId: row for row in scores}
    assert len(scores) == len(inflation_factors)
    assert [row.exchangeId for row in scores if row.suspicious] == ["washed"]
    assert scores_by_exchange["washed"].inflation == pytest.approx(40, rel=0.25)
    assert scores_by_exchange["washed"].reported_volume_usd == 5.0
    assert scores_by_exchange["silent"].evidence == "prices"
