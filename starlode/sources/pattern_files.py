"""CSV I/O for itemsets and association rules. Sets are serialized as set literals, so any item text round-trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starlode.functions.columns import ColumnOrName
from starlode.functions.labels import LABEL_NAMES
from starlode.functions.sets import parse_set_literal, set_literal
from starlode.session import run_concurrently
from starlode.sources import files
from starlode.sources.sinks import CSV_OPTIONS, write_csv


def _set_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def write_patterns(patterns: DataFrame, path: str) -> None:
    write_csv(
        patterns.withColumns(
            {name: set_literal(name) for name in _set_columns(patterns.schema)}
        ),
        path,
    )


def write_patterns_by_label(
    patterns: DataFrame, prefix: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write ``<prefix>_helpful.csv`` and ``<prefix>_unhelpful.csv``, each sorted by ``order_by``."""

    def write_for_label(label: int) -> None:
        label_patterns = (
            patterns.filter(F.col("label") == label).drop("label").orderBy(*order_by)
        )
        write_patterns(label_patterns, f"{prefix}_{LABEL_NAMES[label]}.csv")

    run_concurrently(patterns.sparkSession, write_for_label, LABEL_NAMES)


def read_patterns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a pattern CSV, parsing set literals into sorted arrays. The header must match the schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"The pattern file {path} is missing. Run the job that mines it first."
        )
    set_columns = _set_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in set_columns else f
            for f in schema
        ]
    )
    raw_df = spark.read.csv(
        path,
        csv_schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
    return raw_df.withColumns({name: parse_set_literal(name) for name in set_columns})
