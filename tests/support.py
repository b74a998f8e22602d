"""Test helpers for comparing results and reading job output."""

import csv
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from starlode import statements
from starlode.sources.schemas import RAW_TABLES


def run_job_sql(job_name, data_dir):
    """Run a job's SQL in DuckDB against a directory of Parquet tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(statements.load(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df_or_rows):
    return (
        df_or_rows if isinstance(df_or_rows, list) else df_or_rows.toArrow().to_pylist()
    )


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _contains_float(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return _normalize_timestamp(left) == _normalize_timestamp(right)


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance as summation order can vary."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    non_float_columns = [
        column
        for column in actual[0]
        if not any(_contains_float(row[column]) for row in actual)
    ]

    def sort_key(row):
        return [repr(_normalize_timestamp(row[column])) for column in non_float_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _is_close(actual_row[column], expected_row[column]) for column in actual_row
        ), f"{actual_row} != {expected_row}"


def read_csv(output_dir):
    rows = []
    for part_path in sorted(Path(output_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_lines(output_dir):
    part_paths = sorted(Path(output_dir).rglob("part-*"))
    return [
        json.loads(line)
        for part_path in part_paths
        for line in part_path.read_bytes().splitlines()
    ]


def measure_shuffle_bytes(spark, action):
    """Run an action and return the total shuffle bytes written while it runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
