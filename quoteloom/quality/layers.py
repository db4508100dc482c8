"""Reconciliation of each response's records across the topics, staging and the wide table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import DEFAULT_YEAR, FEEDS, MARKET_KEY
from quoteloom.operators.envelopes import parse_envelopes, response_id_from_seq
from quoteloom.operators.joins import all_not_null, join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.records import to_staging_rows
from quoteloom.operators.stack import union_with_label, union_all
from quoteloom.plans.star import WIDE_KEY
from quoteloom.plans.wide import JOIN_KEYS, filter_exchanges_with_update_time
from quoteloom.sources.tables import Staging

LAYERS = ("published", "staged", "joined")


class LayerMismatchError(RuntimeError):
    """Raised when a layer unexpectedly drops or duplicates records."""


def _get_joined_seqs(staging: Staging, wide_df: DataFrame) -> DataFrame:
    """Return the ``seq`` of each staged row that contributes to the wide table."""
    market_keys = checkpoint(
        wide_df.select(*WIDE_KEY).distinct().toDF(*MARKET_KEY)
    ).frame
    matched_dfs = [join_lookup(staging.markets, market_keys, MARKET_KEY, "semi")]
    for name, (key, _) in JOIN_KEYS.items():
        feed_key = FEEDS[name].key
        matched_dfs.append(
            join_lookup(
                getattr(staging, name),
                market_keys.select(key).distinct().toDF(*feed_key),
                feed_key,
            )
        )
    return union_all(df.select("seq") for df in matched_dfs)


def _get_joinable_seqs(staging: Staging) -> DataFrame:
    """Return the ``seq`` of each staged quote whose asset, rate and exchange are all staged."""
    quotes = staging.markets.filter(all_not_null(*MARKET_KEY))
    for name, (key, _) in JOIN_KEYS.items():
        dimension_keys = getattr(staging, name).select(*FEEDS[name].key).distinct()
        quotes = join_lookup(quotes, dimension_keys.toDF(key), [key], "semi")
    return quotes.select("seq")


def reconcile(
    responses: DataFrame,
    messages: DataFrame,
    staging: Staging,
    wide_df: DataFrame,
    year: int | None = DEFAULT_YEAR,
) -> DataFrame:
    """Count the records ``received``, ``published``, ``staged`` and ``joined`` for each response,
    using the data stored in each layer.

    Raises ``LayerMismatchError`` unless every record is published exactly once, every message that
    passes the ``year`` check is staged exactly once, and every joinable quote is joined.
    """
    valid_staging = staging._replace(
        exchanges=filter_exchanges_with_update_time(staging.exchanges)
    )
    layers = {
        "published": messages.select("seq"),
        "due": union_all(
            to_staging_rows(messages, feed, year).select("seq")
            for feed in FEEDS.values()
        ),
        "staged": union_all(table.select("seq") for table in staging),
        "joinable": _get_joinable_seqs(valid_staging),
        "joined": _get_joined_seqs(valid_staging, wide_df),
    }
    count_exprs = [F.count_if(F.col("layer") == name).alias(name) for name in layers]
    counts_by_seq = union_with_label("layer", layers).groupBy("seq").agg(*count_exprs)
    counts_by_response = counts_by_seq.groupBy(
        response_id_from_seq("seq").alias("response_id")
    ).agg(
        *(F.sum(name).alias(name) for name in LAYERS),
        F.expr("count_if(published <> 1 OR staged <> due OR joined < joinable)").alias(
            "faults"
        ),
    )
    received_count = F.array_size("records").cast("bigint").alias("received")
    received_df = parse_envelopes(responses).select(
        "response_id", "feed", received_count
    )
    has_mismatch = F.expr("faults > 0 OR received <> published")
    report = checkpoint(
        received_df.join(counts_by_response, "response_id", "full").fillna(0),
        broken=F.count_if(has_mismatch),
        example=F.min(F.when(has_mismatch, F.col("response_id"))),
    )
    if report.figures["broken"]:
        error_template = "records of {broken} responses were lost or repeated, such as those of {example}"
        raise LayerMismatchError(error_template.format_map(report.figures))
    return report.frame.drop("faults")
