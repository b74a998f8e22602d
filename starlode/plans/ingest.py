"""Ingest the nightly JSON Lines exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.session import run_concurrently, materialize
from starlode.sources.dataset import Dataset
from starlode.sources.export_lines import STATUS_OK, parse_lines, record_instant
from starlode.sources.schemas import ENTITIES, REVIEWS
from starlode.sources.sinks import output_folder, write_report, write_table


def dump_load_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export lines into five typed tables and return the validation status of every line.

    Rejected lines are written to ``quarantine.parquet`` with their status, so the loaded and rejected counts
    sum to the input count. Duplicate lines and multiple versions of a record are retained.
    """
    folder = output_folder(spark, output_dir, data_dir)
    lines = Dataset(spark, data_dir)["dump_lines"]
    is_valid = F.col("status") == STATUS_OK

    def load_entity(entity: str) -> DataFrame:
        parsed_df = parse_lines(lines.filter(F.col("entity") == entity), entity)
        validated_df = materialize(
            parsed_df.drop("written").withColumn(
                "line", F.when(~is_valid, F.col("line"))
            )
        )
        write_table(validated_df.filter(is_valid).select("record.*"), folder, entity)
        return validated_df.drop("record")

    unknown_entity_df = lines.filter(~F.col("entity").isin(*ENTITIES)).withColumn(
        "status", F.lit("unknown_entity")
    )
    statuses = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, load_entity, ENTITIES),
        unknown_entity_df,
    )
    write_table(statuses.filter(~is_valid), folder, "quarantine")
    status_counts = (
        statuses.groupBy("entity", "status").count().orderBy("entity", "status")
    )
    write_report(status_counts, folder, "line_statuses")
    return statuses.select("line_id", "entity", "status")


def review_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid review lines into typed rows, accepting dates as strings or epoch milliseconds."""
    lines = Dataset(spark, data_dir)["dump_lines"].filter("entity = 'reviews'")
    non_date_cols = (f"record.{name}" for name in REVIEWS.names if name != "date")
    valid_df = parse_lines(lines, "reviews").filter(F.col("status") == STATUS_OK)
    return valid_df.select("line_id", *non_date_cols, record_instant().alias("date"))
