"""Message topics backed by Parquet files or Kafka.

In both backends, a message has ``seq`` (sequence number), ``topic``, ``polled_at`` and ``value``.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quoteloom.sources import files
from quoteloom.sources.tables import stream_parquet, table_path
from quoteloom.sources.versioned import VersionedTable

MESSAGES_TABLE = "topic_messages"

# The topic comes last because Spark puts a partition column there once the first files exist.
MESSAGE_SCHEMA = "seq bigint, polled_at timestamp, value binary, topic string"


class Topics(Protocol):
    def stream(self, names: Iterable[str] | None = None) -> DataFrame:
        """Stream the named topics (all by default) from the earliest message."""

    def stream_from_latest(self, names: Iterable[str], checkpoint: str) -> DataFrame:
        """Stream the topics from their latest offsets at the time ``checkpoint`` was first used."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes each message to its topic."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages, each to its topic."""


@dataclass(frozen=True)
class FileTopics:
    """Topics in a data folder's ``topic_messages`` table. ``options`` configure the file source."""

    spark: SparkSession
    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return table_path(self.folder, MESSAGES_TABLE)

    def read(self, extra_columns: str | None = None) -> DataFrame:
        """Read all published messages, plus any ``extra_columns`` stored by the publisher."""
        schema = (
            f"{MESSAGE_SCHEMA}, {extra_columns}" if extra_columns else MESSAGE_SCHEMA
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def stream(self, names: Iterable[str] | None = None) -> DataFrame:
        messages = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, **self.options)
        return (
            messages if names is None else messages.filter(F.col("topic").isin(*names))
        )

    def stream_from_latest(self, names: Iterable[str], checkpoint: str) -> DataFrame:
        offset_table = VersionedTable(
            self.spark, f"{checkpoint}/backlog_end", "seq bigint"
        )
        if not offset_table.exists():
            offset_table.replace(self.read().agg(F.max("seq").alias("seq")))
        backlog_end = offset_table.read().first()["seq"]
        messages = self.stream(names)
        return (
            messages
            if backlog_end is None
            else messages.filter(F.col("seq") > backlog_end)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )

    def publish(self, messages: DataFrame) -> None:
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is written by a stream, so readers would miss a batch"
            )
        messages.write.mode("append").partitionBy("topic").parquet(self.path)


# Without a seq header, the sequence number is the offset followed by this many partition bits.
_PARTITION_BITS = 16


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records, with sequence number and poll time as headers."""
    header_values = {"seq": F.col("seq"), "polled_at": F.unix_micros("polled_at")}
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return messages.select("topic", "value", F.array(*headers).alias("headers"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers lack the headers and fall back to offset, partition and timestamp.
    """

    def get_header(name: str) -> Column:
        matching_header = F.get(
            F.filter("headers", lambda header: header["key"] == name), 0
        )
        return matching_header["value"].cast("string").try_cast("bigint")

    fallback_seq = F.shiftleft("offset", _PARTITION_BITS).bitwiseOR(F.col("partition"))
    return records.select(
        F.coalesce(get_header("seq"), fallback_seq).alias("seq"),
        F.coalesce(F.timestamp_micros(get_header("polled_at")), "timestamp").alias(
            "polled_at"
        ),
        "value",
        "topic",
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector; delivery is at-least-once."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def reader_options(
        self, names: Iterable[str] | None, starting_offsets: str
    ) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"}
            if names is None
            else {"subscribe": ",".join(names)}
        )
        return {
            **self._connection,
            **subscription,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }

    def stream(self, names: Iterable[str] | None = None) -> DataFrame:
        options = self.reader_options(names, "earliest")
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def stream_from_latest(self, names: Iterable[str], checkpoint: str) -> DataFrame:
        options = self.reader_options(names, "latest")
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages).writeStream.format("kafka").options(**self._connection)
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.save(format="kafka", **self._connection)


def open_topics(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topics:
    """Return ``KafkaTopics`` for ``kafka://host:port[,host:port]``, or ``FileTopics`` for a path."""
    if address.startswith("kafka://"):
        return KafkaTopics(spark, address.removeprefix("kafka://"), options or {})
    return FileTopics(spark, address, options or {})
