"""End-to-end tests of the CLI commands in operational order, using synthetic feed responses."""

import json
import shlex

import pytest

from quoteloom.catalog import JOBS
from quoteloom.cli import main
from tests.comparison import to_tuples
from tests.rows import START_TIME, millis, make_quote


def run_cli(command: str) -> None:
    main(shlex.split(command))


def test_pipeline_runs_from_api_to_marts(spark, tmp_path, capsys):
    record_by_feed = {
        "assets": {"id": "a", "name": "Asset"},
        "rates": {"id": "q"},
        "exchanges": {"exchangeId": "x", "updated": START_TIME},
        "markets": make_quote(2.5),
    }
    for feed, record in record_by_feed.items():
        (tmp_path / feed).write_text(json.dumps({"data": [record]}, default=millis))
    data_dir = tmp_path / "data"
    warehouse_args = f"--warehouse {tmp_path}/warehouse --namespace from_cli"
    run_cli(f"poll --api {tmp_path.as_uri()} --responses {data_dir} --once")
    run_cli(
        f"publish --responses {data_dir} --topics {data_dir} --checkpoint {tmp_path}/progress --once"
    )
    run_cli(f"watch --topics {data_dir} --output {tmp_path}/seen --once")
    assert '{"id":"q"}' in capsys.readouterr().out
    run_cli(f"consume --topics {data_dir} --staging {data_dir} --year any --once")
    run_cli(f"extract --staging {data_dir}")
    assert "Asset" in capsys.readouterr().out
    run_cli(f"load --staging {data_dir} {warehouse_args} --limit 10")
    run_cli(f"transform {warehouse_args} --mart fact_markets")
    fact_df = spark.sql("SELECT price_quote, updated FROM from_cli.fact_markets")
    assert to_tuples(fact_df) == [(2.5, "2024-12-26 00:00:00")]
    run_cli(f"refresh --staging {data_dir} {warehouse_args}")
    assert spark.table("from_cli.wide").count() == 2
    run_cli(f"audit {warehouse_args}")


def test_audit_fails_on_stale_dimension(spark, empty_data, small_data, tmp_path):
    warehouse_args = f"--warehouse {tmp_path} --namespace audited"
    run_cli(f"refresh --staging {empty_data} {warehouse_args}")
    run_cli(f"load --staging {small_data} {warehouse_args}")
    run_cli(f"transform {warehouse_args} --mart fact_markets")
    with pytest.raises(SystemExit, match="dimension lacks"):
        run_cli(f"audit {warehouse_args}")


def test_backfill_populates_new_table(spark, small_data, tmp_path):
    run_cli(f"backfill --topics {small_data} --output {tmp_path}/quotes --year 2024")
    run_cli(f"show {tmp_path}/quotes --output {tmp_path}/plain")
    backfilled_df = spark.read.parquet(f"{tmp_path}/plain")
    assert backfilled_df.count() == JOBS["typed_markets"](spark, small_data).count()


@pytest.mark.parametrize(
    ("table", "column"), [("dedup", "priceQuote"), ("sessions", "quotes")]
)
def test_live_prints_table_on_completion(
    spark, small_data, tmp_path, capsys, table, column
):
    run_cli(f"live {table} --source {small_data} --output {tmp_path} --once")
    assert column in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    run_cli("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    run_cli(f"run poll_health --data {small_data} --output {tmp_path}/report")
    assert "delivered" in spark.read.parquet(f"{tmp_path}/report").columns
