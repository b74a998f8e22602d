"""Job output writers. Each output is a directory of part files written in overwrite mode, so reruns are idempotent."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starlode.session import run_concurrently, materialize, scratch_folder
from starlode.sources import files

log = logging.getLogger(__name__)

LOGGED_ROWS = 40

# Standard CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def output_folder(spark: SparkSession, output_dir: str | None, data_dir: str) -> str:
    """Resolve a job's output directory, defaulting to a unique path in the shared scratch directory."""
    if not output_dir:
        return scratch_folder(spark, "output")
    if files.qualify_path(spark, str(output_dir)) == files.qualify_path(
        spark, str(data_dir)
    ):
        raise ValueError(
            "The output folder must differ from the data folder, whose tables it could replace."
        )
    return str(output_dir).rstrip("/")


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. A sorted DataFrame keeps its order when the part files are read in name order."""
    df.write.csv(path, mode="overwrite", **CSV_OPTIONS)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<name>.parquet`` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Write a human-readable CSV report under ``reports/`` and log its first rows."""
    if log.isEnabledFor(logging.INFO):
        df = materialize(df)
        log.info(
            "%s\n%s", name, df.limit(LOGGED_ROWS).toPandas().to_string(index=False)
        )
    write_csv(df, f"{folder}/reports/{name}.csv")


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute and write the named reports concurrently."""
    run_concurrently(
        spark, lambda name: write_report(reports[name](), folder, name), reports
    )


def run_stage(
    spark: SparkSession,
    path: str,
    settings: Mapping[str, object],
    write_fn: Callable[[], None],
) -> None:
    """Call ``write_fn`` to populate ``path``, unless the stage already completed with the same settings.

    The completion marker is cleared first and the settings are written to it last, so partial output
    is never treated as complete.
    """
    marker_path = f"{path}/_FINISHED"
    settings_json = json.dumps(settings, sort_keys=True, default=str)
    if files.read_text_file(spark, marker_path) == settings_json:
        log.info("Reusing %s", path)
        return
    files.write_text_file(spark, marker_path, "")
    write_fn()
    files.write_text_file(spark, marker_path, settings_json)
