"""Deduplicate market quotes into staging, since every poll resends them."""

from posixpath import basename

from pyspark.sql import DataFrame

from quoteloom.feeds import DEFAULT_YEAR, MARKETS
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import cached
from quoteloom.operators.records import to_staging_rows
from quoteloom.sources import files
from quoteloom.sources.layout import partition_by_hour
from quoteloom.sources.topics import Topics
from quoteloom.streaming.sinks import StreamHandle, checkpoint_path, for_each_batch


def stage_unseen_quotes(
    topics: Topics, path: str, every: str | None = None, year: int | None = DEFAULT_YEAR
) -> StreamHandle[DataFrame]:
    """Append the quotes that are not yet in the table, comparing all twelve typed columns.

    A duplicate may arrive at any time, so streaming deduplication would have to keep a copy of the
    whole table as state. Duplicates share the same ``updated`` value, so the table is partitioned
    by that hour and each batch is anti-joined against only the partitions it has quotes for. The
    anti-join also makes batch replays idempotent, so the table is plain partitioned Parquet.
    """
    quotes = to_staging_rows(topics.stream([MARKETS.name]), MARKETS, year).select(
        *MARKETS.columns
    )
    spark = quotes.sparkSession
    partition_spec = partition_by_hour("updated")

    def list_partitions() -> list[str]:
        return files.glob_paths(spark, f"{path}/{partition_spec.name}=*")

    def read_partitions(folders: list[str]) -> DataFrame:
        return spark.read.schema(MARKETS.schema).parquet(*folders)

    def append(df: DataFrame) -> None:
        partition_spec.writer(df).mode("append").parquet(path)

    def append_new_quotes(batch_df: DataFrame, _batch_id: int) -> None:
        partitions = list_partitions()
        if not partitions:
            append(batch_df.distinct())
            return
        with cached(batch_df.distinct()) as incoming:
            affected_partitions = set(partition_spec.folders(incoming))
            existing = read_partitions(
                [
                    folder
                    for folder in partitions
                    if basename(folder) in affected_partitions
                ]
            )
            append(join_lookup(incoming, existing, MARKETS.columns, "anti"))

    query = for_each_batch(quotes, append_new_quotes, checkpoint_path(path), every)
    return StreamHandle([query], lambda: read_partitions(list_partitions()))
