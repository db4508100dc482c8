"""Point-in-time (as-of) joins that match each row to the version of an id current at its poll time.

A history has ``id``, ``polled_at``, ``seq`` and the payload columns. It is converted to validity
intervals within time buckets, then joined to the rows on id and bucket. The join strategy is chosen
per history: a small one is broadcast, and a large one has its skewed (id, bucket) keys salted.
Each row is compared only with the versions in one bucket.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.feeds import POLL_ORDER
from quoteloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from quoteloom.operators.fanout import FanOut
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
)
from quoteloom.operators.stack import union_all

_MAX_POLLS_PER_BUCKET = 200


def _build_versions(history: DataFrame, payload_col: str) -> DataFrame:
    """Return the latest payload per ``_id`` and poll time ``_from`` as the struct ``payload_col``."""
    payload = F.struct(
        *(column for column in history.columns if column not in ("id", *POLL_ORDER))
    )
    return (
        history.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_id"), F.col("polled_at").alias("_from"))
        .agg(F.max_by(payload, "seq").alias(payload_col))
    )


def _bucketed_join_key(key: str, bucket_seconds: int) -> Column:
    return F.struct(
        F.col(key).alias("_id"),
        period_index("polled_at", bucket_seconds).alias("_slot"),
    )


def _measure_fanout(df: DataFrame, join_key: Column, intervals: DataFrame) -> FanOut:
    keyed_df = intervals.withColumn("_of", F.struct("_id", "_slot")).drop(
        "_id", "_slot"
    )
    return FanOut.measure(df.select(join_key.alias("_at")), "_at", keyed_df, "_of")


def _is_valid_at_poll() -> Column:
    polled_at = F.col("polled_at")
    return (polled_at >= F.col("_from")) & (
        F.isnull("_until") | (polled_at < F.col("_until"))
    )


def _choose_bucket_seconds(histories: Iterable[DataFrame]) -> int:
    """Choose the widest bucket (day or hour) within the poll limit, falling back to a minute.

    Wider buckets need fewer intervals; narrower ones mean fewer comparisons per row.
    """
    polls = union_all(history.select("polled_at") for history in histories).distinct()
    candidates = polls.withColumn("seconds", F.explode(F.lit([DAY, HOUR])))
    oversized_buckets = (
        candidates.groupBy("seconds", period_index("polled_at", F.col("seconds")))
        .count()
        .filter(F.col("count") > _MAX_POLLS_PER_BUCKET)
    )
    rejected_widths = oversized_buckets.agg(F.collect_set("seconds")).first()[0]
    return next(
        seconds for seconds in (DAY, HOUR, MINUTE) if seconds not in rejected_widths
    )


def _build_validity_intervals(
    df: DataFrame, histories: Mapping[str, DataFrame], bucket_seconds: int
) -> DataFrame:
    """Build validity intervals per history (``_key``), split at the start of each bucket in ``df``."""
    id_refs = [
        F.struct(F.lit(key).alias("_key"), F.col(key).alias("_id")) for key in histories
    ]
    boundaries = df.select(
        F.inline(F.array(*id_refs)),
        period_start("polled_at", bucket_seconds).alias("_from"),
    )
    timeline = (
        boundaries.filter(F.col("_id").isNotNull())
        .distinct()
        .withColumn("_cut", F.lit(True))
    )
    for key, history in histories.items():
        versions = _build_versions(history, key).withColumns(
            {"_key": F.lit(key), "_cut": F.lit(False)}
        )
        timeline = timeline.unionByName(versions, allowMissingColumns=True)

    payload = F.when(~F.col("_cut"), F.struct(*histories))
    intervals = with_window_columns(
        timeline,
        keys=["_key", "_id"],
        order=["_from", "_cut"],
        block=period_index("_from", DAY),
        _inherited=previous_non_null(payload),
        _until=next_non_null(F.col("_from")),
    ).select(
        "_key",
        "_id",
        "_from",
        "_until",
        F.coalesce(payload, "_inherited").alias("_version"),
    )
    return intervals.filter(F.col("_version").isNotNull())


def join_asof(
    df: DataFrame, histories: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join each row to the latest versions polled at or before its ``polled_at``, with no age limit.

    ``histories`` maps an id column of ``df`` to the history of those ids. With ``how="left"``,
    unmatched rows are kept. Input rows are deduplicated.
    """
    bucket_seconds = _choose_bucket_seconds(histories.values())
    intervals = checkpoint(
        _build_validity_intervals(df, histories, bucket_seconds)
    ).frame
    intervals = intervals.withColumn("_slot", period_index("_from", bucket_seconds))
    joined_df = df.distinct()
    for key in histories:
        key_intervals = intervals.filter(F.col("_key") == key).withColumn(
            "_version", F.col(f"_version.{key}")
        )
        fanout = _measure_fanout(
            df, _bucketed_join_key(key, bucket_seconds), key_intervals.drop("_key")
        )
        matched_df = fanout.join(
            joined_df.withColumn("_at", _bucketed_join_key(key, bucket_seconds)),
            _is_valid_at_poll(),
            how,
        )
        joined_df = matched_df.select(*joined_df.columns, "_version.*")
    return joined_df


def join_asof_with_tolerance(
    df: DataFrame, key: str, history: DataFrame, max_age: int
) -> DataFrame:
    """Left join each row to the latest version polled at most ``max_age`` seconds before it.

    Buckets are ``max_age`` seconds wide, so a version can match only in its own bucket and the next.
    """
    version_bucket = period_index("_from", max_age)
    bucket_window = Window.partitionBy("_id", "_slot").orderBy("_from")
    intervals = (
        _build_versions(history, "_version")
        .withColumn("_slot", F.explode(F.array(version_bucket, version_bucket + 1)))
        .withColumn("_until", F.lead("_from").over(bucket_window))
    )
    join_key = _bucketed_join_key(key, max_age)
    is_fresh = F.col("polled_at") <= add_seconds("_from", max_age)
    fanout = _measure_fanout(df, join_key, intervals)
    matched_df = fanout.join(
        df.withColumn("_at", join_key), _is_valid_at_poll() & is_fresh, "left"
    )
    return matched_df.select(*df.columns, "_version.*")
