"""Load the fact table incrementally by appending daily deltas from staging.

A fact row combines one version each of a market quote, an asset, a rate and an exchange, and belongs
to the day on which the last of the four is first seen. Each daily delta can therefore be derived
from the versions alone, and the stored fact, by far the largest table, is never read or rewritten.

Each write to the fact table records the versions it merged. Any other version is treated as new,
however late it arrives.
"""

from collections import defaultdict
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.feeds import POLL_ORDER
from quoteloom.functions.times import utc_midnight, utc_day
from quoteloom.operators.fanout import FanOut
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.operators.stack import (
    create_small_dataframe,
    union_with_label,
    union_all,
)
from quoteloom.plans.star import FACT_MARKETS
from quoteloom.plans.wide import (
    JOIN_KEYS,
    build_fan_out_joins,
    join_all,
    project,
    alias_columns,
    format_quote_times,
)
from quoteloom.session import run_concurrently
from quoteloom.sources.tables import Staging
from quoteloom.sources.versioned import AppendOnlyTable, VersionedTable

_FACT_INPUT_COLUMNS = {
    *FACT_MARKETS.columns.values(),
    *(key for on in JOIN_KEYS.values() for key in on),
}
_MIN_DATE = date(1600, 1, 1)
_PROGRESS_SCHEMA = "source string, seq bigint, day date, rows bigint"


class _HighWaterMark(NamedTuple):
    """The highest sequence number, latest poll date and number of rows read by completed runs."""

    seq: int = -(2**63)
    day: date = _MIN_DATE
    rows: int = 0


def _polled_on_or_before(day: date) -> Column:
    return F.col("polled_at") < utc_midnight(day + timedelta(days=1))


def _read_new_versions(
    rows: DataFrame, mark: _HighWaterMark, through: date | None
) -> tuple[DataFrame, _HighWaterMark]:
    """Return the unread rows' distinct versions, with their first poll ``day``, and the new high-water mark.

    Sequence numbers increase in arrival order, so the scan can skip rows below the high-water mark.
    If the row count below the mark has nevertheless changed, fall back to a full scan.
    """
    if mark.rows:
        unread_df = rows.filter(
            (F.col("seq") > mark.seq) | ~_polled_on_or_before(mark.day)
        )
        is_mark_valid = rows.count() - unread_df.count() == mark.rows
        rows, mark = (unread_df, mark) if is_mark_valid else (rows, _HighWaterMark())
    if through:
        rows = rows.filter(_polled_on_or_before(through))
    columns = [name for name in rows.columns if name in _FACT_INPUT_COLUMNS]
    versions = rows.groupBy(*columns).agg(
        utc_day(F.min("polled_at")).alias("day"),
        utc_day(F.max("polled_at")).alias("last_day"),
        F.max("seq").alias("seq"),
        F.count("*").alias("rows"),
    )
    checkpointed = checkpoint(
        versions,
        seq=F.greatest(F.max("seq"), F.lit(mark.seq)),
        day=F.greatest(F.max("last_day"), F.lit(mark.day)),
        read=F.coalesce(F.sum("rows"), F.lit(0)) + mark.rows,
    )
    new_mark = _HighWaterMark(
        checkpointed.figures["seq"],
        checkpointed.figures["day"],
        checkpointed.figures["read"],
    )
    return checkpointed.frame.select(*columns, "day"), new_mark


def _dated(
    incoming_df: DataFrame, table: str, fact: AppendOnlyTable, min_load_day: date
) -> DataFrame:
    """Return all versions of a table with their load day: ``_MIN_DATE`` if already merged,
    otherwise the later of their first poll date and ``min_load_day``."""
    schema = incoming_df.drop("day").schema
    merged_df = fact.notes(table, schema)
    if fact.exists():
        incoming_df = checkpoint(
            join_lookup(incoming_df, merged_df, schema.names, "anti")
        ).frame
    new_df = incoming_df.select(
        *schema.names, F.greatest("day", F.lit(min_load_day)).alias(f"{table}_since")
    )
    return new_df.union(merged_df.select("*", F.lit(_MIN_DATE)))


def _get_changed_tables_by_day(
    versions: Mapping[str, DataFrame],
) -> dict[date, list[str]]:
    """Map each day, in order, to the tables with new versions. Collects at most four rows per day."""
    load_days = {
        table: df.select(f"{table}_since").toDF("day") for table, df in versions.items()
    }
    new_df = union_with_label("table", load_days).filter(F.col("day") > _MIN_DATE)
    changed_tables = defaultdict(list)
    for table, day in sorted(new_df.distinct().collect()):
        changed_tables[day].append(table)
    return dict(sorted(changed_tables.items()))


def _select_fact_columns(joined: DataFrame, day: date | None) -> DataFrame:
    return joined.select(
        *alias_columns(FACT_MARKETS.columns), F.lit(day).cast("date").alias("load_day")
    )


def _build_daily_delta(
    day: date,
    changed_tables: list[str],
    quotes: DataFrame,
    dimensions: Mapping[str, FanOut],
) -> DataFrame:
    """Build the fact rows that use a version first seen on ``day`` and none first seen later.

    Each changed table gets one join, which uses its new versions and only the old versions of the
    tables preceding it in ``changed_tables``. The join results are therefore disjoint.
    """

    def build_version_filter(join_index: int, table: str) -> Column:
        load_day = F.col(f"{table}_since")
        if table == changed_tables[join_index]:
            return load_day == day
        return (
            load_day < day if table in changed_tables[:join_index] else load_day <= day
        )

    joins = (
        join_all(
            quotes.filter(build_version_filter(join_index, "markets")),
            [
                fan_out.only(build_version_filter(join_index, table))
                for table, fan_out in dimensions.items()
            ],
        )
        for join_index in range(len(changed_tables))
    )
    return _select_fact_columns(union_all(joins), day)


def load_fact_incrementally(
    staging: Staging, path: str, through: date | None = None
) -> AppendOnlyTable:
    """Append data that is new since the last run, polled up to ``through``, to the fact table at ``path``.

    Each UTC poll date is one atomic write, so an interrupted run can be safely retried.
    Late-arriving rows for a day already merged are loaded with the next day, or with the last
    loaded day if there is no later data yet.
    """
    spark = staging.markets.sparkSession
    inputs = project(format_quote_times(staging), *POLL_ORDER)._asdict()
    dtypes = {name: dtype for df in inputs.values() for name, dtype in df.dtypes}
    schema = ", ".join(
        f"{name} {dtypes[source]}" for name, source in FACT_MARKETS.columns.items()
    )
    fact = AppendOnlyTable(spark, path, f"{schema}, load_day date")
    progress = VersionedTable(spark, f"{path}/_progress", _PROGRESS_SCHEMA)
    previous_marks = dict.fromkeys(inputs, _HighWaterMark())
    previous_marks |= {
        name: _HighWaterMark(*mark) for name, *mark in progress.read().collect()
    }
    last_day = max(mark.day for mark in previous_marks.values())
    through = through and max(through, last_day)

    scans = run_concurrently(
        spark,
        lambda name: _read_new_versions(inputs[name], previous_marks[name], through),
        inputs,
    )
    incoming, marks = (dict(zip(inputs, values)) for values in zip(*scans))
    if marks == previous_marks:
        return fact
    min_load_day = last_day + timedelta(
        days=any(mark.day > last_day for mark in marks.values())
    )
    versions = {
        name: _dated(df, name, fact, min_load_day) for name, df in incoming.items()
    }

    quotes = versions["markets"]
    joins = build_fan_out_joins(quotes, {name: versions[name] for name in JOIN_KEYS})
    dimensions = dict(zip(JOIN_KEYS, joins))
    for day, changed_tables in _get_changed_tables_by_day(versions).items():
        new_versions = {
            name: versions[name].filter(F.col(f"{name}_since") == day)
            for name in changed_tables
        }
        fact.append(
            _build_daily_delta(day, changed_tables, quotes, dimensions), **new_versions
        )
    progress.replace(
        create_small_dataframe(
            spark, [(name, *marks[name]) for name in marks], _PROGRESS_SCHEMA
        )
    )
    return fact
