"""Helpers for comparing Spark results with DuckDB queries over the same data folder."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "api_responses",
    "topic_messages",
    "staged_assets",
    "staged_rates",
    "staged_exchanges",
    "staged_markets",
    "documents",
    "embeddings",
)

# Disable broadcast joins and lower the skew thresholds so tiny inputs are planned like large ones.
FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with the folder's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return to_tuples(connection.sql(sql).to_arrow_table())


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that tiny float differences cannot reorder rows."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _base_type(field: pa.Field) -> str:
    return str(field.type).partition("[")[0].partition("<")[0]


def _sort_table(connection: duckdb.DuckDBPyConnection, table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    return connection.from_arrow(table).order(order_by).to_arrow_table()


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the SQL result."""
    with connect(folder) as connection:
        tables = actual.toArrow(), connection.sql(sql).to_arrow_table()
        schema, expected_schema = (
            [(f.name, _base_type(f)) for f in table.schema] for table in tables
        )
        assert (
            schema == expected_schema
        ), f"columns differ: {set(schema) ^ set(expected_schema) or 'in order'}"
        result, expected = (_sort_table(connection, table) for table in tables)
    assert len(result) == len(
        expected
    ), f"got {len(result)} rows, expected {len(expected)}"
    for name, data_type in schema:
        actual_col, expected_col = result[name], expected[name]
        if data_type == "double":
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                row
                for row in range(len(actual_col))
                if actual_col[row] != expected_col[row]
            )
            raise AssertionError(
                f"got {to_tuples(result)[row]}, expected {to_tuples(expected)[row]}"
            )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def record_plans(monkeypatch, module, function_name: str) -> list[str]:
    """Patch a module's function and return a list that collects each result's final plan."""
    plans = []
    original = getattr(module, function_name)

    def record_plan(*args, **kwargs) -> DataFrame:
        result_df = original(*args, **kwargs)
        plans.append(final_plan(result_df))
        return result_df

    monkeypatch.setattr(module, function_name, record_plan)
    return plans
