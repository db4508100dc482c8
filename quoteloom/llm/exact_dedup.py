"""Exact deduplication of a growing document directory using stateful streaming.

Texts are duplicates if they are identical after removing ASCII whitespace. One stream reads each
new file once and logs every row's digest and locator (file and row number). A second tracks the id
and locator of the first document seen for each digest. This state is stored in RocksDB, contains no
text and never expires. A row that matches an existing digest is fetched by its locator and compared
with the original byte for byte, so a hash collision cannot merge different texts.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.columns import WHITESPACE_CHARS, text
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint, drop_working_tables, working_table
from quoteloom.session import configured
from quoteloom.sources.tables import stream_parquet
from quoteloom.sources.versioned import AppendOnlyTable
from quoteloom.streaming.sinks import append_to, checkpoint_path, start, await_queries

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Disable preallocation, which reserves megabytes of disk even for empty partitions.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_DECISION_SCHEMA = (
    f"doc_id bigint, locator {_LOCATOR_TYPE}, code_points int, digest binary, "
    "first_id bigint, is_copy boolean, variant string"
)


def _normalised_text() -> Column:
    normalised = text()
    for char in WHITESPACE_CHARS:
        normalised = F.replace(normalised, F.lit(char))
    return normalised


def _locator() -> Column:
    metadata = F.col("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


def _sha256(normalised: Column) -> Column:
    return F.unhex(F.sha2(normalised, 256))


class StreamingDeduplicator:
    """Incrementally deduplicates the Parquet files at ``source``, which must not be moved or
    deleted. State and decisions are persisted in the shared directory ``store_path``.

    ``digest`` maps a normalised text to its binary state key. ``source_options`` are passed to
    Spark's file source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store_path: str,
        digest: Callable[[Column], Column] = _sha256,
        **source_options: str,
    ):
        self.spark = spark
        self.source = source
        self.digest = digest
        self.options = source_options
        self.log = f"{store_path}/arrivals"
        self.table = AppendOnlyTable(spark, f"{store_path}/decisions", _DECISION_SCHEMA)

    def catch_up(self) -> "StreamingDeduplicator":
        """Process every row added since the last call, exactly once."""
        incoming_df = stream_parquet(
            self.spark, self.source, _SOURCE_SCHEMA, **self.options
        ).select(
            "doc_id",
            _locator().alias("locator"),
            F.length(text()).alias("code_points"),
            self.digest(_normalised_text()).alias("digest"),
            F.current_timestamp().alias("arrived"),
        )
        await_queries(*append_to(incoming_df, self.log).queries)

        log_df = self.spark.readStream.schema(incoming_df.schema).parquet(self.log)
        sort_key = F.struct(
            "arrived", F.isnull("doc_id").alias("unnamed"), "doc_id", "locator"
        )
        state_df = log_df.groupBy("digest").agg(F.min(sort_key).alias("first"))
        # In update mode, each micro-batch contains its input rows and the state they updated.
        combined_df = log_df.unionByName(state_df, allowMissingColumns=True)
        writer = combined_df.writeStream.outputMode("update").foreachBatch(self._decide)
        with configured(self.spark, _ROCKSDB_STATE_CONFIG):
            query = start(writer, checkpoint_path(self.table.path), every=None)
        await_queries(query)
        return self

    def _fetch(self, locators_df: DataFrame) -> DataFrame:
        """Add the normalised ``content`` for each locator, reading only the referenced files."""
        checkpointed = checkpoint(locators_df)
        file_rows = checkpointed.frame.select("locator.file").distinct().collect()
        paths = [unquote(row.file) for row in file_rows] or [self.source]
        source_df = locators_df.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(*paths)
        texts_df = source_df.select(_locator().alias("locator"), "text")
        texts_df = texts_df.join(checkpointed.join_side, "locator")
        return texts_df.select(
            *locators_df.columns, _normalised_text().alias("content")
        )

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = working_table(batch_df, "arrivals")
        state_df = batch_df.filter(F.col("first").isNotNull()).select("digest", "first")
        incoming_df = join_lookup(
            batch_df.filter(F.col("first").isNull()).drop("first"), state_df, ["digest"]
        )
        incoming_df = incoming_df.withColumn("original", F.col("first.locator"))
        is_candidate = F.col("locator") != F.col("original")
        pair_locators = F.explode(F.array("locator", "original")).alias("locator")
        texts_df = self._fetch(
            incoming_df.filter(is_candidate)
            .select(pair_locators, "original")
            .distinct()
        )
        texts_df = working_table(texts_df, "hit-texts")

        originals_df = texts_df.filter(~is_candidate).select(
            "original", F.col("content").alias("known")
        )
        pairs_df = join_lookup(
            texts_df.filter(is_candidate), originals_df, ["original"]
        )
        collisions_df = pairs_df.filter(F.col("content") != F.col("known")).select(
            "locator", "content"
        )
        decisions_df = incoming_df.join(
            checkpoint(collisions_df).join_side, "locator", "left"
        ).select(
            "doc_id",
            "locator",
            "code_points",
            "digest",
            F.col("first.doc_id").alias("first_id"),
            (is_candidate & F.col("content").isNull()).alias("is_copy"),
            F.col("content").alias("variant"),
        )
        self.table.append(decisions_df, version=batch_id)
        drop_working_tables(batch_df, texts_df)

    def decisions(self) -> DataFrame:
        """Return one immutable row per input row. ``is_copy`` marks duplicates of ``first_id``.

        On a hash collision with that document, the row's normalised text is stored in ``variant``.
        """
        return self.table.read()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Among duplicates, the text with the most code points is kept, with ties broken by smallest
        id, nulls last. Null, empty and whitespace-only texts are treated as equal. Exactly one row
        per group is kept, even when rows are identical.
        """
        decisions_df = self.decisions()
        group_keys = ["digest", "first_id", "variant"]
        sort_key = F.struct(
            -F.col("code_points"), F.isnull("doc_id"), "doc_id", "locator"
        )
        groups_df = decisions_df.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best"), F.count("*").alias("n")
        )
        return join_lookup(decisions_df, groups_df, group_keys).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("n").alias("group_size"),
            (F.col("locator") == F.col("best.locator")).alias("kept"),
            "digest",
        )
