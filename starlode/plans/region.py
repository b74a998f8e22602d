"""Extract a regional subset of the full dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.session import run_concurrently, create_small_dataframe
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import (
    output_folder,
    run_stage,
    write_json_lines,
    write_report,
)

# The default region: all of STATE, plus every city whose name contains CITY.
STATE = "IL"
CITY = "chicago"

_RECORD_IDS = {
    "businesses": "business_id",
    "reviews": "review_id",
    "reviewers": "user_id",
    "checkins": "business_id",
    "tips": "business_id",
}


def filter_businesses_by_region(
    businesses: DataFrame, state: str = STATE, city: str = CITY
) -> DataFrame:
    """Return businesses that are in ``state`` or whose city name contains ``city`` (case-insensitive)."""
    escaped_city = city.replace(r"\E", r"\E\\E\Q")
    return businesses.filter(
        (F.col("state") == state) | F.col("city").rlike(rf"(?iu)\Q{escaped_city}\E")
    )


def _row_counts(source: Dataset, extract: Dataset) -> DataFrame:
    def count_rows(entity: str) -> tuple:
        df = extract[entity]
        count_exprs = (
            f"count(DISTINCT {key})" if key in df.columns else "NULL"
            for key in ("business_id", "user_id")
        )
        return (
            entity,
            source[entity].count(),
            *df.selectExpr("count(*)", *count_exprs).first(),
        )

    schema = "entity string, rows_read bigint, rows_kept bigint, businesses bigint, users bigint"
    return create_small_dataframe(
        source.spark, run_concurrently(source.spark, count_rows, _RECORD_IDS), schema
    )


def region_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state: str = STATE,
    city: str = CITY,
) -> DataFrame:
    """Save a region's businesses with their reviews, reviewers, check-ins and tips as JSON Lines.

    Rows are written unchanged. A rerun reuses a completed businesses output for the same region and
    overwrites the other four outputs. Returns the number of rows written per entity and ID.
    """
    folder = output_folder(spark, output_dir, data_dir)
    source = Dataset(spark, data_dir)
    extract = Dataset(spark, folder)

    path = f"{folder}/businesses.jsonl"
    businesses = filter_businesses_by_region(source["businesses"], state, city)
    settings = {"source": source.folder, "state": state, "city": city}
    run_stage(spark, path, settings, lambda: write_json_lines(businesses, path))
    business_ids = extract["businesses"].select("business_id")

    def save_entity(entity: str, ids: DataFrame) -> None:
        df = source[entity]
        write_json_lines(
            lookup_join(df, ids, ids.columns, "semi").select(df.columns),
            f"{folder}/{entity}.jsonl",
        )
        if entity == "reviews":
            save_entity("reviewers", extract["reviews"].select("user_id").distinct())

    run_concurrently(
        spark,
        lambda entity: save_entity(entity, business_ids),
        ["reviews", "checkins", "tips"],
    )
    write_report(_row_counts(source, extract), folder, "region_rows")
    id_dfs = (
        extract[e].selectExpr(f"'{e}' AS entity", f"{key} AS record_id")
        for e, key in _RECORD_IDS.items()
    )
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("entity", "record_id")
        .agg(F.expr("count(*) AS row_count"))
    )
