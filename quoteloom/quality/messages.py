"""Field quality, schema drift and lateness checks for topic messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import FEEDS
from quoteloom.functions.casts import CASTABLE_TYPES, cast_to_type
from quoteloom.functions.times import HOUR, period_start, seconds_between
from quoteloom.operators.ordered import max_preceding, with_window_columns
from quoteloom.operators.records import decode, parse_records

_MESSAGES_PER_BLOCK = 100_000


def _parse_json_objects(messages: DataFrame) -> DataFrame:
    """Parse feed messages into a ``record`` map of all fields, keeping only valid JSON objects."""
    feed_messages = messages.filter(F.col("topic").isin(*FEEDS))
    return parse_records(decode(feed_messages)).filter(F.col("record").isNotNull())


def _explode_declared_fields() -> Column:
    """Generate one (``field``, ``kind``) row for each field declared for the row's topic."""
    field_types = (
        F.map_from_arrays(F.lit(feed.columns), F.lit(list(feed.fields.values())))
        for feed in FEEDS.values()
    )
    fields_by_topic = F.map_from_arrays(F.lit(list(FEEDS)), F.array(*field_types))
    return F.explode(fields_by_topic[F.col("topic")]).alias("field", "kind")


def _classify_field_issue() -> Column:
    """Return the issue type for a record's ``field``, or null if the value is valid."""
    field = F.col("field")
    missing_reason = F.when(
        F.map_contains_key("record", field), "null_values"
    ).otherwise("absent")
    issue = F.when(F.col("record")[field].isNull(), missing_reason)
    for data_type in CASTABLE_TYPES:
        cast_failed = cast_to_type(F.col("record")[field], data_type).isNull()
        issue = issue.when(
            F.col("kind") == data_type, F.when(cast_failed, "unreadable")
        )
    return issue


def field_quality(messages: DataFrame) -> DataFrame:
    """For each feed field, count the records in which it is absent, is null or fails to cast."""
    issue_types = ("absent", "null_values", "unreadable")
    counts = (
        _parse_json_objects(messages)
        .select("topic", "record", _explode_declared_fields())
        .withColumn("finding", _classify_field_issue())
        .groupBy("topic", "field")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("finding") == issue).alias(issue)
                for issue in issue_types
            ),
        )
    )
    topics = messages.sparkSession.tvf.explode(F.lit(list(FEEDS))).toDF("topic")
    declared_fields = topics.select("topic", _explode_declared_fields()).drop("kind")
    return declared_fields.join(counts, ["topic", "field"], "left").fillna(0)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Return each feed's undeclared top-level fields and when they were first and last seen."""
    observed_fields = _parse_json_objects(messages).select(
        "topic",
        "polled_at",
        F.explode(F.array_distinct(F.map_keys("record"))).alias("field"),
    )
    is_declared = reduce(
        or_,
        (
            (F.col("topic") == topic) & F.col("field").isin(feed.columns)
            for topic, feed in FEEDS.items()
        ),
    )
    return (
        observed_fields.filter(~is_declared)
        .groupBy("topic", "field")
        .agg(
            F.count("*").alias("messages"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Return the late message count and maximum delay in seconds per topic and poll hour.
    A message is late if it arrives after one with a later poll time.

    The maximum delay is the watermark delay needed to treat an hour or day of polls as complete.
    """
    min_seq, max_seq, count = messages.agg(
        F.min("seq"), F.max("seq"), F.count("*")
    ).first()
    block_width = (max_seq - min_seq + 1) / count * _MESSAGES_PER_BLOCK if count else 1
    arrivals = with_window_columns(
        messages.select("topic", "seq", "polled_at"),
        keys=["topic"],
        order=["seq"],
        block=F.floor(F.col("seq") / block_width),
        newest_poll=max_preceding(F.col("polled_at")),
    )
    delay = F.greatest(seconds_between("polled_at", "newest_poll"), F.lit(0.0))
    return arrivals.groupBy(
        "topic", period_start("polled_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(delay > 0).alias("late_messages"),
        F.max(delay).alias("max_delay_seconds"),
    )
