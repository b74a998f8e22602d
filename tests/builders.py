"""Test data builders. All ids, names and text in the tests are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starlode.functions.hours import WEEKDAYS
from starlode.session import create_small_dataframe
from starlode.sources.schemas import COMPLIMENTS, RAW_TABLES


def make_business(business_id, **overrides):
    return {
        "business_id": business_id,
        "name": "Corner Place",
        "city": "Reno",
        "state": "NV",
        "stars": 4.0,
        "review_count": 3,
        "is_open": 1,
        "attributes": "{}",
        "categories": "Bars, Food",
        "hours": dict.fromkeys(WEEKDAYS, "9:0-17:0"),
    } | overrides


def make_user(user_id, **overrides):
    counters = dict.fromkeys(
        ("review_count", "useful", "funny", "cool", "fans", *COMPLIMENTS), 1
    )
    profile = {
        "name": "Sam",
        "member_since": "2018-01-01 00:00:00",
        "elite": "",
        "friends": "",
    }
    return {"user_id": user_id, "average_stars": 3.7} | counters | profile | overrides


def make_review(review_id, user_id="u", business_id="b", **overrides):
    ids = {"review_id": review_id, "user_id": user_id, "business_id": business_id}
    votes = {"stars": 4.0, "useful": 0, "funny": 0, "cool": 0}
    return (
        ids | votes | {"text": "good soup", "date": "2020-01-01 12:00:00"} | overrides
    )


def make_tip(user_id="u", business_id="b", **overrides):
    defaults = {"text": "try it", "date": "2020-01-01 12:00:00", "compliment_count": 0}
    return {"user_id": user_id, "business_id": business_id} | defaults | overrides


def make_export_line(line_id, line, entity="reviews", day=1):
    return {
        "line_id": line_id,
        "entity": entity,
        "exported_at": datetime(2023, 1, day, tzinfo=UTC),
        "line": line,
    }


def append_parquet_file(data_dir, table, rows):
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLES[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write the raw tables to a data directory and return its path. Unspecified tables are empty."""
    for table in RAW_TABLES:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def point_id(index):
    return f"p{index:05}"


def make_points_df(spark, matrix):
    rows = [
        (point_id(index), vector)
        for index, vector in enumerate(matrix.astype(float).tolist())
    ]
    return create_small_dataframe(spark, rows, "id string, vector array<double>")
