"""The command line: ``python -m quoteloom <command>``, or the same through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import JOBS, get_job_description
from quoteloom.feeds import DEFAULT_YEAR, FEEDS, MARKETS
from quoteloom.plans import flow, incremental, star, upkeep, wide
from quoteloom.plans.archive import ArchivedStagingTables
from quoteloom.quality import layers
from quoteloom.quality.marts import star_schema_audit
from quoteloom.session import build_session
from quoteloom.sources.jdbc import Database
from quoteloom.sources.tables import (
    Staging,
    read_responses,
    read_staged,
    read_staging,
    stream_responses,
    stream_staged,
)
from quoteloom.sources.topics import FileTopics, Topics, open_topics
from quoteloom.sources.versioned import read_current
from quoteloom.sources.warehouse import Warehouse
from quoteloom.streaming import (
    alerts,
    conversion,
    current,
    dedup,
    enrich,
    frequent,
    ingest,
    monitor,
    producer,
    quarantine,
    sessions,
    windows,
)
from quoteloom.streaming.sinks import await_queries

Arguments = argparse.Namespace

_TOPIC_STREAMS = {
    "alerts": alerts.price_alerts,
    "conversion": conversion.convert_live_quotes,
    "current-markets": current.current_markets,
    "dedup": dedup.stage_unseen_quotes,
    "quarantine": quarantine.stage_or_quarantine,
    "sliding-prices": windows.sliding_prices,
    "tail": monitor.tail,
    "throughput": windows.topic_throughput,
}
_STAGED_MARKET_STREAMS = {
    "candles": windows.live_candles,
    "frequent-pairs": frequent.frequent_pairs,
    "sessions": sessions.exchange_sessions,
}
_YEAR_CHECKED_STREAMS = ("dedup", "quarantine")
_MERGE_ON_READ_READERS = {
    "current-markets": current.read_current_markets,
    "sessions": sessions.read_sessions,
}


def _open_topics(spark: SparkSession, args: Arguments) -> Topics:
    return open_topics(spark, args.topics, dict(args.source_option))


def _open_database(spark: SparkSession, args: Arguments) -> Database | None:
    if not args.staging.startswith("jdbc:"):
        return None
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.staging, properties)


def _load_staging(spark: SparkSession, args: Arguments) -> Staging:
    database = _open_database(spark, args)
    return database.staging() if database else read_staging(spark, args.staging)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.namespace, args.warehouse)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def poll(spark: SparkSession, args: Arguments) -> None:
    """Fetch the endpoints and store their responses."""
    endpoints = [
        (feed, f"{args.api}/{feed}") for feed in FEEDS if args.api
    ] + args.endpoint
    if not endpoints:
        raise SystemExit("name --api or at least one --endpoint")
    producer.poll_endpoints(spark, endpoints, args.responses, args.every).finish()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the records of stored responses to their feeds' topics."""
    responses = stream_responses(spark, args.responses, **dict(args.source_option))
    topics = open_topics(spark, args.topics)
    producer.publish_responses(responses, topics, args.checkpoint, args.every)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Show and keep the raw messages of all four topics."""
    monitor.monitor(_open_topics(spark, args), args.output, args.every).finish()


def consume(spark: SparkSession, args: Arguments) -> None:
    """Type the feeds' messages and append them to staging."""
    topics = _open_topics(spark, args)
    database = _open_database(spark, args)
    if database and not args.checkpoint:
        raise SystemExit("staging in a database needs --checkpoint")
    how = {"every": args.every, "year": args.year, "from_latest": args.from_latest}
    consumers = [
        (
            ingest.stage_feed_in_database(
                topics, FEEDS[n], database, f"{args.checkpoint}/{n}", **how
            )
            if database
            else ingest.stage_feed(topics, FEEDS[n], args.staging, **how)
        )
        for n in args.feed or FEEDS
    ]
    await_queries(*(query for consumer in consumers for query in consumer.queries))


def extract(spark: SparkSession, args: Arguments) -> None:
    """Join staging into the wide table and show five rows."""
    rows = wide.extract(_load_staging(spark, args), args.limit)
    if args.output:
        rows.write.parquet(args.output)


def load(spark: SparkSession, args: Arguments) -> None:
    """Append the wide table to the warehouse."""
    star.load(
        _load_staging(spark, args), _open_warehouse(spark, args), args.table, args.limit
    )


def transform(spark: SparkSession, args: Arguments) -> None:
    """Rebuild marts from the warehouse's wide table."""
    for mart in star.MARTS:
        if not args.mart or mart.name in args.mart:
            step = star.rebuild_with_retry(
                _open_warehouse(spark, args), mart, args.table, args.time_limit
            )
            if step.outcome == "failed":
                raise star.RefreshFailed([step])


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Extract, load and transform, or resume a refresh that did not finish."""
    warehouse = _open_warehouse(spark, args)
    steps = star.refresh(
        _load_staging(spark, args), warehouse, args.limit, args.time_limit
    )
    star.build_run_report(warehouse, steps).show()


def audit(spark: SparkSession, args: Arguments) -> None:
    """Check how the stored fact joins to its dimensions; fail if it names an unknown id."""
    findings = star_schema_audit(_open_warehouse(spark, args)).collect()
    for finding in findings:
        print(finding.asDict())
    if any(finding.orphan_rows for finding in findings):
        raise SystemExit("the fact names ids that a dimension lacks")


def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Take new responses through topics and staging to the star schema."""
    warehouse = _open_warehouse(spark, args)
    flow.catch_up(
        stream_responses(spark, args.responses), args.folder, warehouse, args.year
    )
    star.row_counts(warehouse).show()


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Count each response's records in the layers that catch-up wrote; fail if any are lost."""
    messages = FileTopics(spark, args.folder).read()
    staging = read_staging(spark, args.folder)
    responses = read_responses(spark, args.responses)
    stored = _open_warehouse(spark, args)
    counts = layers.reconcile(
        responses, messages, staging, stored.table(star.WIDE_TABLE), args.year
    )
    _write_or_show(counts, args.output)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Move old rows from a stored copy of staging to its archive."""
    tables = ArchivedStagingTables(spark, args.output)
    if args.start_from:
        tables.start_from(read_staging(spark, args.start_from))
    tables.archive_before(args.cutoff)
    for folder in tables.superseded():
        print(f"no longer used: {folder}")


def merge_fact(spark: SparkSession, args: Arguments) -> None:
    """Add to a stored fact table what staging has gained since the last merge."""
    incremental.load_fact_incrementally(
        _load_staging(spark, args), args.output, args.through
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Store the staged markets by day, without repeats."""
    upkeep.compact(_load_staging(spark, args).markets, args.output)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Restage one year of the markets topic in a table laid out by day."""
    target = upkeep.open_daily_quotes_table(spark, args.output)
    if args.start_from and not target.exists():
        target.replace(
            read_staged(spark, args.start_from, MARKETS).select(*MARKETS.columns)
        )
    upkeep.backfill(target, FileTopics(spark, args.topics).read(), args.year)


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep one live table up to date."""
    options = dict(args.source_option)
    if args.table in _STAGED_MARKET_STREAMS:
        markets = stream_staged(spark, args.source, MARKETS, **options)
        running = _STAGED_MARKET_STREAMS[args.table](markets, args.output, args.every)
    else:
        topics = open_topics(spark, args.source, options)
        year = {"year": args.year} if args.table in _YEAR_CHECKED_STREAMS else {}
        running = _TOPIC_STREAMS[args.table](topics, args.output, args.every, **year)
    running.finish().show(truncate=40)


def label(spark: SparkSession, args: Arguments) -> None:
    """Label live quotes with the names held in staging."""
    topics = _open_topics(spark, args)
    staging = _load_staging(spark, args)
    enrich.enrich_live_quotes(
        topics, staging, args.output, args.every, args.year
    ).finish()


def show(spark: SparkSession, args: Arguments) -> None:
    """Show, or export as plain Parquet, the current rows of a versioned table."""
    _write_or_show(
        _MERGE_ON_READ_READERS.get(args.kind, read_current)(spark, args.path),
        args.output,
    )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run one job over a data folder; see the jobs command."""
    _write_or_show(JOBS[args.job](spark, args.data), args.output)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _year(text: str) -> int | None:
    return None if text == "any" else int(text)


def _seconds(text: str) -> float | None:
    return None if text == "none" else float(text)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


_KEY_VALUE_OPTION = {"type": _assignment, "action": "append", "default": []}
_OPTIONS = {
    "api": {"help": "base URL under which each feed has an endpoint of its own name"},
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "cutoff": {"type": _utc_time, "help": "UTC day or time before which rows are old"},
    "data": {"help": "data folder"},
    "endpoint": {
        **_KEY_VALUE_OPTION,
        "metavar": "FEED=URL",
        "help": "one endpoint; may be repeated",
    },
    "feed": {"choices": list(FEEDS), "action": "append", "help": "default: all four"},
    "folder": {"help": "data folder for the topics and staging"},
    "from-latest": {
        "action": "store_true",
        "help": "skip the backlog at the first start",
    },
    "jdbc-properties": {
        "type": Path,
        "help": "JSON file with the user, password and options",
    },
    "kind": {
        "choices": list(_MERGE_ON_READ_READERS),
        "help": "needed for these live tables",
    },
    "limit": {"type": int, "help": "keep at most this many wide rows; default: all"},
    "mart": {
        "choices": [m.name for m in star.MARTS],
        "action": "append",
        "help": "default: all",
    },
    "namespace": {
        "default": "markets",
        "help": "warehouse namespace (default: %(default)s)",
    },
    "output": {"help": "folder to write to"},
    "responses": {"help": "data folder of the poll responses"},
    "source": {"help": "data folder or, for tables fed by topics, kafka://HOST:PORT"},
    "source-option": {
        **_KEY_VALUE_OPTION,
        "metavar": "NAME=VALUE",
        "help": "e.g. maxFilesPerTrigger=9",
    },
    "staging": {"help": "data folder or JDBC URL of the staging tables"},
    "start-from": {"help": "data folder whose staged rows fill the table if it is new"},
    "table": {
        "default": star.WIDE_TABLE,
        "help": "name of the wide table (default: %(default)s)",
    },
    "through": {"type": date.fromisoformat, "help": "last UTC day of polls to merge"},
    "time-limit": {
        "type": _seconds,
        "default": star.MART_TIMEOUT_SECONDS,
        "help": "seconds for one attempt at a mart, or 'none' (default: %(default)s)",
    },
    "topics": {"help": "data folder or kafka://HOST:PORT"},
    "warehouse": {"help": "folder of the warehouse"},
    "year": {
        "type": _year,
        "default": DEFAULT_YEAR,
        "help": "or 'any' (default: %(default)s)",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom")
    parser.add_argument("--master", help="Spark master; default: as submitted")
    parser.add_argument(
        "--conf", **_KEY_VALUE_OPTION, metavar="NAME=VALUE", help="a Spark setting"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that the run command knows.")

    def add(
        action: Callable, required: str, optional: str = "", every: str | None = None
    ):
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in required.split():
            command.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            command.add_argument(f"--{option}", **_OPTIONS[option])
        if every:
            command.add_argument("--every", default=every, help="default: %(default)s")
            once = {"dest": "every", "action": "store_const", "const": None}
            command.add_argument(
                "--once", **once, help="process what has arrived and end"
            )
        return command

    polls = producer.POLL_INTERVAL
    batches = ingest.INGEST_INTERVAL
    add(poll, "responses", "api endpoint", polls)
    add(publish, "responses topics checkpoint", "source-option", polls)
    add(watch, "topics output", "source-option", monitor.MONITOR_INTERVAL)
    consumer_options = "feed year from-latest checkpoint jdbc-properties source-option"
    add(consume, "topics staging", consumer_options, batches)
    add(extract, "staging", "limit output jdbc-properties")
    add(load, "staging warehouse", "namespace table limit jdbc-properties")
    add(transform, "warehouse", "namespace table mart time-limit")
    add(refresh, "staging warehouse", "namespace limit time-limit jdbc-properties")
    add(audit, "warehouse", "namespace")
    add(catch_up, "responses folder warehouse", "namespace year")
    add(reconcile, "responses folder warehouse", "namespace year output")
    add(archive, "output cutoff", "start-from")
    add(merge_fact, "staging output", "through jdbc-properties")
    add(compact, "staging output", "jdbc-properties")
    add(backfill, "topics output year", "start-from")
    add(label, "topics staging output", "year jdbc-properties source-option", batches)
    tables = sorted({*_TOPIC_STREAMS, *_STAGED_MARKET_STREAMS})
    add(live, "source output", "year source-option", batches).add_argument(
        "table", choices=tables
    )
    add(show, "", "kind output").add_argument("path", help="folder of the table")
    add(run, "data", "output").add_argument("job", choices=sorted(JOBS), metavar="job")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{get_job_description(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    args.action(spark, args)
