"""Refresh the saved review feature table from the nightly exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlode.functions.labels import MIN_USEFUL
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.features import save_review_features
from starlode.session import scratch_folder
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report, write_table
from starlode.streaming.extracts import stream_review_upsert

_TOLERANCE = 1e-9


def _diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each review in either table with its ``change`` type and new values, or its old values if removed."""
    is_changed = " OR ".join(
        (
            f"abs(old.{name} - new.{name}) > {_TOLERANCE}"
            if dtype == "double"
            else f"old.{name} <> new.{name}"
        )
        for name, dtype in new_df.drop("review_id").dtypes
    )
    value_columns = ", ".join(new_df.drop("review_id").columns)
    old_df = old_df.selectExpr("review_id", f"struct({value_columns}) AS old")
    joined_df = old_df.join(
        new_df.selectExpr("review_id", f"struct({value_columns}) AS new"),
        "review_id",
        "full",
    )
    change = f"CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN {is_changed} THEN 'changed' END"
    diff_df = joined_df.selectExpr(
        "review_id",
        f"coalesce({change}, 'same') AS change",
        "coalesce(new, old) AS kept",
    )
    return diff_df.select("review_id", "change", "kept.*")


def review_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_dir: str | None = None,
    export_dir: str | None = None,
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
) -> DataFrame:
    """Upsert the nightly exports, rebuild the review features and return a diff against the old feature table.

    The old table is read from ``feature_dir`` and never modified, so an interrupted run leaves it usable; by default
    it is built from the raw tables. A full rebuild is needed because one new review can affect its author's other rows
    and the top categories. The output directory stores the new table and its vocabulary, the quarantined lines and
    the merged reviews, so later runs merge only newly arrived files. Reports row counts by change type.
    """
    folder = output_folder(spark, output_dir, data_dir)
    if feature_dir:
        folder = output_folder(spark, folder, feature_dir)
        old_df = Dataset(spark, feature_dir)["review_features"]
    else:
        old_df = save_review_features(
            Dataset(spark, data_dir), f"{folder}/before", top_categories, min_useful
        )
    merged_df = stream_review_upsert(
        spark, data_dir, folder, export_dir=export_dir
    ).drop("line_id")
    reviews = write_table(merged_df, scratch_folder(spark, "merged"), "reviews")
    new_df = save_review_features(
        Dataset(spark, data_dir, {"reviews": reviews}),
        folder,
        top_categories,
        min_useful,
    )
    changes = write_table(_diff_features(old_df, new_df), folder, "feature_changes")
    write_report(
        changes.groupBy("change").count().orderBy("change"), folder, "feature_changes"
    )
    return changes
