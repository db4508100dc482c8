"""CLI tests for the corpus jobs that have a SQL definition."""

import pytest

from quoteloom.llm.__main__ import JOBS, main
from quoteloom.sql import load_definition, has_definition
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(spark, small_data, tmp_path, name):
    main([name, "--data", small_data, "--output", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), small_data, load_definition(name)
    )


def test_help_describes_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert sum(job.__doc__ in help_text for job in JOBS.values()) == 10
