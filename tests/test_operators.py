"""Tests for operators against pure-Python references, and for their query plans under skew."""

import random
import re
import statistics
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.operators import lineage
from quoteloom.operators.asof import join_asof, join_asof_with_tolerance
from quoteloom.operators.cap import cap_rows
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
    sum_following,
    sum_preceding,
)
from quoteloom.operators.ranking import top_per_group, with_rank_and_share
from quoteloom.operators.similarity import find_similar_sets
from tests.comparison import (
    FORCE_SKEW_JOIN_SETTINGS,
    assert_same_rows,
    final_plan,
    to_tuples,
)
from tests.rows import time_at, frame


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 9)),
        min_size=12,
    ),
    block_length=st.integers(1, 6),
)
def test_window_columns_are_independent_of_block_length(spark, rows, block_length):
    indexed_rows = [
        (key, position, value) for position, (key, value) in enumerate(rows)
    ]
    value_col = F.col("value")
    result_df = with_window_columns(
        frame(spark, "key string, place int, value int", indexed_rows),
        keys=["key"],
        order=["place"],
        block=F.floor(F.col("place") / block_length),
        last=previous_non_null(value_col),
        next=next_non_null(value_col),
        before=sum_preceding(value_col),
        after=sum_following(value_col),
    )
    expected = []
    for key, position, value in indexed_rows:
        preceding, following = (
            [v for k, v in window if k == key and v is not None]
            for window in (rows[:position][::-1], rows[position + 1 :])
        )
        nearest = [window[0] if window else None for window in (preceding, following)]
        totals = [sum(window) if window else None for window in (preceding, following)]
        expected.append((key, position, value, *nearest, *totals))
    assert_same_rows(result_df, expected)


def _make_asof_join_inputs(spark, step: int):
    """Generate versions and events on the same time grid so that many timestamps tie."""
    rng = random.Random(step)
    versions, events = (
        [
            (rng.choice(ids), time_at(seconds=step * rng.randrange(400)), seq)
            for seq in range(500)
        ]
        for ids in (["a"] * 30 + ["rare", None], ["a", "rare", "unknown", None])
    )
    schema = "id string, polled_at timestamp, seq bigint"
    history_df = frame(spark, schema, versions).withColumn("version", F.col("seq"))
    return versions, events, history_df, frame(spark, schema, events)


def _latest_version_as_of(versions, key, as_of, max_age=10**9):
    key_versions = [version for version in versions if key and version[0] == key]
    candidates = [
        version
        for version in key_versions
        if 0 <= (as_of - version[1]).total_seconds() <= max_age
    ]
    return max(candidates)[2] if candidates else None


@pytest.mark.parametrize("step", [5, 120, 21_600], ids=["seconds", "minutes", "hours"])
def test_asof_join_matches_latest_version_at_any_polling_interval(spark, step):
    versions, events, history_df, events_df = _make_asof_join_inputs(spark, step)
    expected = [
        (*event, _latest_version_as_of(versions, *event[:2])) for event in events
    ]
    assert_same_rows(
        join_asof(events_df.union(events_df), {"id": history_df}, "left"), expected
    )


def test_asof_join_tolerance_is_inclusive(spark):
    versions, events, history_df, events_df = _make_asof_join_inputs(spark, 300)
    expected = [
        (*event, _latest_version_as_of(versions, *event[:2], max_age=600))
        for event in events
    ]
    assert_same_rows(
        join_asof_with_tolerance(events_df, "id", history_df, 600), expected
    )


def test_asof_join_broadcasts_small_history_alongside_large_history(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 10_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = spark.range(2000).select(
        F.col("id").alias("seq"), F.lit(time_at()).alias("polled_at")
    )
    join_keys = {
        "asset": F.col("seq").cast("string"),
        "currency": (F.col("seq") % 3).cast("string"),
    }
    histories = {
        key: events_df.withColumns({"id": expr, f"{key}_name": expr})
        for key, expr in join_keys.items()
    }
    joined_df = join_asof(events_df.withColumns(join_keys), histories)
    join_strategies = re.findall(r"(\w+Join) \[.*\], \[_of#", final_plan(joined_df))
    assert sorted(join_strategies) == ["BroadcastHashJoin", "SortMergeJoin"]
    assert (
        joined_df.filter("asset = asset_name AND currency = currency_name").count()
        == 2000
    )


def test_asof_join_with_tolerance_splits_skewed_key(spark, configure, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_key = F.when(F.col("id") % 4 > 0, F.col("id") % 500).otherwise(-1)
    df = (
        spark.range(8000)
        .select(skewed_key, F.lit(time_at()), "id")
        .toDF("id", "polled_at", "seq")
    )
    joined_df = join_asof_with_tolerance(
        df, "id", df.withColumn("version", F.col("seq")), 600
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("version")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 8000
    assert max(size for _, size in partition_sizes) < 1200


def test_ties_get_equal_rank_and_zero_total_gives_null_share(spark):
    amounts = {
        "mixed": [0.0, 0.0, 1e-300, 1.0, 1.0, 1.001, 1.002, 7.0, 1e18],
        "idle": [0.0, 0.0],
    }
    df = frame(
        spark, "g string, x double", [(g, x) for g, xs in amounts.items() for x in xs]
    )
    expected = [
        (
            g,
            x,
            1 + sum(other > x for other in xs),
            100 * x / sum(xs) if sum(xs) else None,
        )
        for g, xs in amounts.items()
        for x in xs
    ]
    assert_same_rows(with_rank_and_share(df, ["g"], "x", "rank", "share"), expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 2)
    top_df = top_per_group(df, ["g"], [F.desc("id")], 1, "place")
    assert sorted(to_tuples(top_df)) == [(998, 0, 1), (999, 1, 1)]
    assert "Partial" in final_plan(top_df)


@pytest.mark.parametrize("limit", [0, 1, 777, 5000, 6000])
def test_row_cap_is_exact_and_independent_of_partitioning(spark, limit):
    df = spark.range(5000).withColumn("lump", F.col("id") % 50)
    capped_rows = to_tuples(cap_rows(df, limit, ["lump"]))
    assert len(capped_rows) == len(set(capped_rows)) == min(limit, 5000)
    assert set(capped_rows) == set(
        to_tuples(cap_rows(df.repartition(3), limit, ["lump"]))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    sets = list(
        map(set, [range(10), range(7), range(10), range(30), range(9, 30), (1, 2)])
    )
    for _ in range(60):
        sets.append(
            {x for x in rng.choice(sets) if rng.random() < 0.9} | {rng.randrange(40)}
        )
    df = frame(
        spark, "s int, item int", [(s, x) for s, xs in enumerate(sets) for x in xs] * 2
    )
    expected = [
        (a, b, len(xs), len(ys), len(xs & ys), len(xs & ys) / len(xs | ys))
        for (a, xs), (b, ys) in combinations(enumerate(sets), 2)
        if min(len(xs), len(ys)) >= 3 and len(xs & ys) / len(xs | ys) >= threshold
    ]
    assert expected
    assert_same_rows(
        find_similar_sets(df, "s", ["item"], threshold, min_size=3), expected
    )


def test_lookup_join_on_group_aggregates_splits_skewed_key(spark, configure):
    configure(
        {
            **FORCE_SKEW_JOIN_SETTINGS,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    df = spark.range(0, 30_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df)
    assert joined_df.filter("key IS NULL AND count = 10000").count() == 10_000


def test_checkpoint_gets_broadcast_hint_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 1000)
    small_checkpoint, large_checkpoint = (
        lineage.checkpoint(
            spark.range(10).withColumn("text", F.lit("x" * n)), top=F.max("id")
        )
        for n in (1, 200)
    )
    assert (small_checkpoint.rows, small_checkpoint.figures["top"]) == (10, 9)
    assert small_checkpoint.join_side is not small_checkpoint.frame
    assert large_checkpoint.join_side is large_checkpoint.frame
