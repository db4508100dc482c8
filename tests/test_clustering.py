"""Tests that rows stay clustered by market from staging through to the fact table."""

from itertools import groupby
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteloom.operators import lineage
from quoteloom.operators.clustering import distinct_by_key_hash
from quoteloom.plans import star
from quoteloom.plans.wide import build_wide_table
from quoteloom.quality.marts import star_schema_audit
from quoteloom.session import configured
from quoteloom.sources.warehouse import Warehouse
from tests.comparison import final_plan, to_tuples
from tests.rows import START_TIME, time_at, frame, markets, make_quote, staging

MARKETS, QUOTES, VERSIONS = 20, 50, 3
FACT_ROWS = MARKETS * QUOTES * VERSIONS


@pytest.fixture
def polled(spark):
    """Staging tables with markets interleaved in polling order and several versions per asset."""
    base_ids = [f"asset{i}" for i in range(MARKETS)]
    return staging(
        spark,
        assets=[
            {"id": base_id, "supply": float(n)}
            for base_id in base_ids
            for n in range(VERSIONS)
        ],
        rates=[{"id": "q"}],
        exchanges=[{"exchangeId": "x", "updated": START_TIME}],
        markets=[
            make_quote(n, baseId=b, updated=time_at(minutes=n))
            for n in range(QUOTES)
            for b in base_ids
        ],
    )


def open_parquet_files(df) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(urlparse(uri).path) for uri in df.inputFiles()]


def assert_clustered(table_df, column: str, *source_dfs) -> None:
    """Assert each market's rows are contiguous, allowing for table and source file boundaries."""
    file_count = sum(len(df.inputFiles()) for df in (table_df, *source_dfs))
    ids_per_file = [
        file.read([column])[column].to_pylist() for file in open_parquet_files(table_df)
    ]
    assert sum(len(list(groupby(ids))) for ids in ids_per_file) < MARKETS + file_count


def test_clustering_is_preserved_across_two_refreshes(spark, polled):
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        star.refresh(polled, warehouse)
    assert warehouse.table("wide").count() == 2 * FACT_ROWS
    assert warehouse.table("fact_markets").count() == FACT_ROWS
    assert_clustered(
        warehouse.table("fact_markets"), "base_id", warehouse.table("wide")
    )


def test_single_market_fact_has_bounded_partition_sizes(spark, polled, monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", 100)
    quotes_df = markets(
        spark, [make_quote(n, baseId="asset0", updated=None) for n in range(1000)]
    )
    fact_df = star.FACT_MARKETS.build(
        build_wide_table(polled._replace(markets=quotes_df))
    )
    partition_sizes = [
        size for _, size in fact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * VERSIONS
    assert max(partition_sizes) < 200


def test_single_quote_fanout_is_spread_across_partitions(spark, polled, monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", 100)
    versions = [{"id": "asset0", "supply": float(n)} for n in range(1000)]
    assets_df = staging(spark, assets=versions).assets
    single_quote_staging = polled._replace(
        assets=assets_df, markets=markets(spark, [make_quote(1, baseId="asset0")])
    )
    fact_df = star.FACT_MARKETS.build(build_wide_table(single_quote_staging))
    partition_sizes = [
        size for _, size in fact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) < 200


def test_keys_split_across_partitions_are_deduplicated_in_one_shuffle(spark):
    values = [None, float("nan"), 0.0, -0.0, *map(float, range(1, 30))]
    rows = [(key, value) for key in (None, "a") for value in values] * 2 + [
        ("rare", 1.0)
    ]
    deduplicated_df = distinct_by_key_hash(
        frame(spark, "key string, value double", rows), ["key"], 10
    )
    assert deduplicated_df.count() == 2 * (len(values) - 1) + 1
    assert final_plan(deduplicated_df).count("ShuffleQueryStage") == 1


def test_large_dimension_is_joined_before_fanout(polled, configure, monkeypatch):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 1000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    downstream_plan, sort_merge_join, _ = final_plan(
        build_wide_table(polled)
    ).partition("SortMergeJoin")
    assert sort_merge_join and downstream_plan.count("BroadcastHashJoin") == 2


def test_audited_fact_is_deduplicated_and_clustered(spark, polled):
    warehouse = Warehouse.scratch(spark)
    reranked_df = polled.assets.withColumn("rank", F.lit(1))
    star.refresh(polled._replace(assets=polled.assets.union(reranked_df)), warehouse)
    assets_audit_df = star_schema_audit(warehouse).filter("dimension = 'dim_assets'")
    assert to_tuples(assets_audit_df) == [
        ("dim_assets", FACT_ROWS, 0, MARKETS, 2 * FACT_ROWS)
    ]
    assert_clustered(
        warehouse.table("fact_markets"), "base_id", warehouse.table("wide")
    )


def test_resumed_refresh_preserves_clustering_and_spark_conf(spark, polled):
    warehouse = Warehouse.scratch(spark)
    original_conf = spark.conf.getAll
    star.load(polled, warehouse)
    assert star.refresh(polled, warehouse)[0] == ("wide", 0, "kept")
    assert_clustered(
        warehouse.table("fact_markets"), "base_id", warehouse.table("wide")
    )
    assert spark.conf.getAll == original_conf


def test_export_is_clustered_by_market(spark, polled):
    exported_df = spark.read.parquet(star.export(polled, Warehouse.scratch(spark)))
    assert exported_df.count() == FACT_ROWS
    assert_clustered(exported_df, "asset_id")


def test_highly_compressible_data_is_split_into_row_groups(spark):
    df = spark.range(1_200_000, numPartitions=1).select(F.lit(0).alias("zero"))
    (file,) = open_parquet_files(
        spark.read.parquet(Warehouse.scratch(spark).export("zeros", df))
    )
    assert file.num_row_groups == 3


def test_fact_reads_highly_compressed_file_in_bounded_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    total_rows = 4 * star.ROWS_PER_TASK
    df = spark.range(total_rows, numPartitions=1).select(
        (F.col("id") % 1000).alias("version")
    )
    warehouse.append_files("wide", warehouse.export("wide", df))
    wide_df = warehouse.table("wide")
    with configured(spark, star.FACT_MARKETS.settings(wide_df)):
        partition_sizes = [
            size
            for _, size in wide_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == total_rows
    assert max(partition_sizes) <= star.ROWS_PER_TASK


def test_export_file_count_is_multiple_of_core_count(spark, polled, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("quoteloom.plans.wide.QUOTES_PER_TASK", 20)
    quotes_df = markets(
        spark, [make_quote(n, baseId="asset0") for n in range(20 * cores + 1)]
    )
    export_dir = star.export(
        polled._replace(markets=quotes_df), Warehouse.scratch(spark)
    )
    assert len(spark.read.parquet(export_dir).inputFiles()) == 2 * cores


@pytest.fixture
def large_assets(configure, monkeypatch):
    """Lower the broadcast threshold so that only the assets dimension exceeds it."""
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", 1000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_large_dimension_join_has_bounded_partition_sizes(
    spark, polled, large_assets, monkeypatch
):
    monkeypatch.setattr("quoteloom.plans.wide.QUOTES_PER_TASK", 100)
    base_ids = [f"asset{i}" for i in range(1000)]
    large_staging = polled._replace(
        assets=staging(spark, assets=[{"id": base_id} for base_id in base_ids]).assets,
        markets=markets(
            spark,
            [make_quote(n, baseId=base_id) for n in range(3) for base_id in base_ids],
        ),
    )
    files = open_parquet_files(
        spark.read.parquet(star.export(large_staging, Warehouse.scratch(spark)))
    )
    row_counts = [file.metadata.num_rows for file in files]
    assert sum(row_counts) == 3000
    assert max(row_counts) < 200


def test_quote_deduplication_and_large_dimension_join_share_one_shuffle(
    spark, polled, large_assets
):
    prices = [None, float("nan"), 0.0, -0.0, *map(float, range(1, 30))]
    quotes = [
        {**make_quote(baseId="asset0"), "priceQuote": price} for price in prices * 2
    ]
    wide_df = build_wide_table(polled._replace(markets=markets(spark, quotes)))
    assert wide_df.count() == (len(prices) - 1) * VERSIONS
    # One shuffle for the quotes and one for the assets.
    assert final_plan(wide_df).count("ShuffleQueryStage") == 2
