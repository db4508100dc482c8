"""Intermediate outputs of the response-to-staging pipeline, for debugging unexpected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.feeds import ASSETS, DEFAULT_YEAR, EXCHANGES, FEEDS, MARKETS, RATES, Feed
from quoteloom.functions.casts import cast_to_type
from quoteloom.functions.times import utc_year
from quoteloom.operators import records
from quoteloom.operators.envelopes import parse_envelopes, explode_records
from quoteloom.operators.stack import union_all
from quoteloom.session import scratch_folder
from quoteloom.sources.tables import read_responses, read_staged
from quoteloom.sources.topics import FileTopics
from quoteloom.streaming.sinks import append_to


def _decode_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    return messages_df.select(*columns, "topic", F.col("value").cast("string"))


def _consume_topics(spark: SparkSession, data: str, names: list[str]) -> DataFrame:
    stream = append_to(
        FileTopics(spark, data).stream(names), scratch_folder(spark, "received")
    )
    return _decode_messages(stream.finish(), "seq", "polled_at")


def _read_typed_rows(spark: SparkSession, data: str, feed: Feed) -> DataFrame:
    return records.to_staging_rows(FileTopics(spark, data).read(), feed, DEFAULT_YEAR)


def _get_field_conversions(spark: SparkSession, data: str, kind: str) -> DataFrame:
    """Return the raw text and cast value of every message field whose staged type is ``kind``."""

    def extract_raw_fields(feed: Feed) -> DataFrame:
        field_structs = [
            F.struct(F.lit(name).alias("field"), F.col("record")[name].alias("text"))
            for name in feed.fields
            if feed.fields[name] == kind
        ]
        parsed_df = records.parse_feed(FileTopics(spark, data).read(), feed)
        return parsed_df.select("seq", "topic", F.inline(F.array(*field_structs)))

    raw_fields_df = union_all(
        extract_raw_fields(feed)
        for feed in FEEDS.values()
        if kind in feed.fields.values()
    )
    return raw_fields_df.withColumn("value", cast_to_type(F.col("text"), kind))


def unnested_responses(spark: SparkSession, data: str) -> DataFrame:
    """Show the messages extracted from the poll responses, without publishing them."""
    messages_df = explode_records(parse_envelopes(read_responses(spark, data)))
    return _decode_messages(messages_df, "response_id", "element_index")


def publish_in_one_batch(spark: SparkSession, data: str) -> DataFrame:
    """Publish stored responses as a batch and count the messages per topic."""
    topics = FileTopics(spark, scratch_folder(spark, "topics"))
    topics.publish(explode_records(parse_envelopes(read_responses(spark, data))))
    return topics.read().groupBy("topic").agg(F.count("*").alias("messages"))


def replay_markets(spark: SparkSession, data: str) -> DataFrame:
    """Serialise the staged markets back into a topic, keeping null fields."""
    topics = FileTopics(spark, scratch_folder(spark, "topics"))
    topics.publish(records.encode(read_staged(spark, data, MARKETS), MARKETS))
    return _decode_messages(topics.read(), "seq")


def markets_topic(spark: SparkSession, data: str) -> DataFrame:
    """Show the messages consumed from the markets topic."""
    return _consume_topics(spark, data, [MARKETS.name])


def feed_topics(spark: SparkSession, data: str) -> DataFrame:
    """Show the messages consumed from all four feed topics."""
    return _consume_topics(spark, data, list(FEEDS))


def decoded_messages(spark: SparkSession, data: str) -> DataFrame:
    """Show every payload as text."""
    return records.decode(FileTopics(spark, data).read()).select("seq", "message")


def parsed_messages(spark: SparkSession, data: str) -> DataFrame:
    """Show each message parsed with all feeds' fields, or null if it is not one JSON object."""
    fields = sorted({name for feed in FEEDS.values() for name in feed.fields})
    decoded_df = records.decode(FileTopics(spark, data).read())
    return records.parse_records(decoded_df, fields).select("seq", "topic", "record")


def untyped_markets(spark: SparkSession, data: str) -> DataFrame:
    """Show the markets topic flattened into columns, before casting."""
    return records.flatten(
        records.parse_feed(FileTopics(spark, data).read(), MARKETS), MARKETS
    )


def int_fields(spark: SparkSession, data: str) -> DataFrame:
    """Show how every integer field is cast."""
    return _get_field_conversions(spark, data, "int")


def double_fields(spark: SparkSession, data: str) -> DataFrame:
    """Show how every floating-point field is cast."""
    return _get_field_conversions(spark, data, "double")


def boolean_fields(spark: SparkSession, data: str) -> DataFrame:
    """Show how every boolean field is cast."""
    return _get_field_conversions(spark, data, "boolean")


def time_fields(spark: SparkSession, data: str) -> DataFrame:
    """Show how every epoch-millisecond field is cast to a timestamp."""
    return _get_field_conversions(spark, data, "timestamp")


def messages_by_year(spark: SparkSession, data: str) -> DataFrame:
    """Count each topic's messages by UTC year, to see what the year filter would drop."""
    grouped = time_fields(spark, data).groupBy("topic", utc_year("value").alias("year"))
    return grouped.agg(F.count("*").alias("messages"))


def quotes_of_year(
    spark: SparkSession, data: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Apply the consumers' year filter to the staged markets."""
    return records.filter_by_year(read_staged(spark, data, MARKETS), MARKETS, year)


def typed_assets(spark: SparkSession, data: str) -> DataFrame:
    """Show the rows that the assets consumer would stage."""
    return _read_typed_rows(spark, data, ASSETS)


def typed_rates(spark: SparkSession, data: str) -> DataFrame:
    """Show the rows that the rates consumer would stage."""
    return _read_typed_rows(spark, data, RATES)


def typed_exchanges(spark: SparkSession, data: str) -> DataFrame:
    """Show the rows that the exchanges consumer would stage."""
    return _read_typed_rows(spark, data, EXCHANGES)


def typed_markets(spark: SparkSession, data: str) -> DataFrame:
    """Show the rows that the markets consumer would stage."""
    return _read_typed_rows(spark, data, MARKETS)
