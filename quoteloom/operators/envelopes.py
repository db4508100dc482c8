"""Parsing of poll responses, normally ``{"data": [record, ...]}``, into one message per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.json_text import extract_array_field, parse_object

OUTCOMES = ("failed", "unreadable", "empty", "delivered")

# A sequence number is the response id followed by this many bits for the record's position.
_POSITION_BITS = 24


def request_failed() -> Column:
    """Check for a missing response or an error status. The body of a failed request is ignored."""
    return F.col("status").isNull() | (F.col("status") >= 400)


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``records`` and the poll's ``outcome``, one of ``OUTCOMES``."""
    body, records = F.col("body"), F.col("records")
    outcome = (
        F.when(request_failed(), "failed")
        .when(F.size(records) > 0, "delivered")
        .when(parse_object(body, ["data"]).isNull(), "unreadable")
        .otherwise("empty")
    )
    parsed_df = responses.withColumn(
        "records", F.when(~request_failed(), extract_array_field(body, "data"))
    )
    return parsed_df.withColumn("outcome", outcome).drop("body")


def outcome_counts() -> list[Column]:
    """Return aggregates that count polls, polls per outcome and records in parsed envelopes."""
    return [
        F.count("*").alias("polls"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.coalesce(F.sum(F.array_size("records")), F.lit(0)).alias("records"),
    ]


def response_id_from_seq(seq_col: str) -> Column:
    """Extract the response id from a sequence number assigned by ``explode_records``."""
    return F.shiftright(seq_col, _POSITION_BITS)


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one message per record, using the feed name as the topic.

    ``seq`` is derived from the response id and record position, so it is stable across task retries.
    """
    records = F.coalesce("records", F.array())
    exploded_df = envelopes.select(
        "*", F.posexplode(records).alias("element_index", "record")
    )
    return exploded_df.select(
        F.shiftleft("response_id", _POSITION_BITS)
        .bitwiseOR(F.col("element_index"))
        .alias("seq"),
        F.col("feed").alias("topic"),
        "polled_at",
        F.col("record").cast("binary").alias("value"),
        "response_id",
        "element_index",
    )
