"""Import external exports by mapping their file and field names to the standard schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from starlode.session import run_concurrently, create_small_dataframe
from starlode.sources import files
from starlode.sources.schemas import ENTITIES
from starlode.sources.sinks import output_folder, write_report, write_table


def _to_export_schema(
    schema: StructType, prefix: str, field_mapping: Mapping[str, str]
) -> StructType:
    def rename_field(field: StructField) -> StructField:
        path = f"{prefix}.{field.name}"
        dtype = field.dataType
        dtype = (
            _to_export_schema(dtype, path, field_mapping)
            if isinstance(dtype, StructType)
            else dtype
        )
        return StructField(field_mapping.get(path, field.name), dtype)

    return StructType([rename_field(field) for field in schema])


def _iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), dtype)
                for path, dtype in _iter_leaf_fields(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def _compute_column_stats(df: DataFrame) -> list[tuple]:
    """Return row, non-null and distinct counts and the sum of values or string lengths per leaf column, in order."""

    def build_value_struct(path: Sequence[str], dtype: DataType) -> Column:
        value = F.col(".".join(path))
        value, amount = (
            (value + 0, value)
            if isinstance(dtype, NumericType)
            else (F.md5(value), F.length(value))
        )
        return F.struct(
            value.cast("string").alias("value"), amount.cast("double").alias("amount")
        )

    value_structs = [build_value_struct(*leaf) for leaf in _iter_leaf_fields(df.schema)]
    agg_exprs = [
        "count(*)",
        "count(col.value)",
        "count(DISTINCT col.value)",
        "coalesce(sum(col.amount), 0D)",
    ]
    stats_rows = (
        df.select(F.posexplode(F.array(*value_structs)))
        .groupBy("pos")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    return [row[1:] for row in sorted(stats_rows)] or [(0, 0, 0, 0.0)] * len(
        value_structs
    )


def _find_missing_fields(
    spark: SparkSession, path: str, fields: Sequence[tuple[str, ...]]
) -> list[tuple[str, ...]]:
    """Return the fields that are missing from every JSON line. A key with a null value counts as present."""

    def any_line_has_field(field: Sequence[str]) -> Column:
        parent = reduce(
            lambda json_col, key: F.from_json(json_col, "map<string, string>")[key],
            field[:-1],
            F.col("value"),
        )
        return F.bool_or(F.array_contains(F.json_object_keys(parent), field[-1]))

    presence_flags = (
        spark.read.text(path).select(*map(any_line_has_field, fields)).first()
        if fields
        else []
    )
    return [
        field for field, is_present in zip(fields, presence_flags) if not is_present
    ]


def import_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    field_mapping: Mapping[str, str],
    folder: str,
) -> DataFrame:
    """Write JSON Lines exports to a data folder as the standard tables and return statistics for every column.

    ``paths`` maps each table to its source file or folder. ``field_mapping`` maps columns to source field names, e.g.
    ``{"reviewers.member_since": "joined_on", "businesses.hours.monday": "Monday"}``. Fields outside the schema are
    dropped. Reports expected fields that are missing from every line, which usually indicates a missing mapping.
    """
    leaf_paths = [
        (table, *path)
        for table, schema in ENTITIES.items()
        for path, _ in _iter_leaf_fields(schema)
    ]
    known_cols = {".".join(path) for leaf in leaf_paths for path in (leaf, leaf[:2])}
    if unknown_names := sorted(
        (paths.keys() - ENTITIES.keys()) | (field_mapping.keys() - known_cols)
    ):
        raise ValueError(
            f"There are no tables or columns named {', '.join(unknown_names)}."
        )

    def load_entity(entity: str) -> tuple[list[tuple], list[tuple]]:
        schema = ENTITIES[entity]
        export_schema = _to_export_schema(ENTITIES[entity], entity, field_mapping)
        if not files.exists(spark, paths[entity]):
            raise FileNotFoundError(f"The export {paths[entity]} is missing.")
        df = spark.read.json(paths[entity], export_schema, mode="FAILFAST").select(
            F.struct("*").cast(schema).alias("row")
        )
        column_stats = _compute_column_stats(
            write_table(df.select("row.*"), folder, entity)
        )
        field_pairs = [
            (target, source)
            for (target, _), (source, _) in zip(
                _iter_leaf_fields(schema), _iter_leaf_fields(export_schema)
            )
        ]
        all_null_fields = [
            source
            for (_, source), (_, non_null_count, *_) in zip(field_pairs, column_stats)
            if not non_null_count
        ]
        missing_fields = [
            (entity, ".".join(field))
            for field in _find_missing_fields(spark, paths[entity], all_null_fields)
        ]
        return [
            (entity, *map(".".join, pair), *stats)
            for pair, stats in zip(field_pairs, column_stats)
        ], missing_fields

    load_results = run_concurrently(spark, load_entity, paths)
    missing_fields = [field for _, fields in load_results for field in fields]
    write_report(
        create_small_dataframe(
            spark, missing_fields, "entity string, source_field string"
        ),
        folder,
        "absent_fields",
    )
    stats_ddl = "total_rows bigint, filled bigint, distinct_values bigint, total double"
    stats_rows = [row for rows, _ in load_results for row in rows]
    return create_small_dataframe(
        spark,
        stats_rows,
        f"entity string, column_name string, source_field string, {stats_ddl}",
    )


def foreign_export_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Import a folder of JSON Lines exports with non-standard file and field names into the five standard tables.

    ``tables`` takes mappings such as ``businesses=places.json``, and ``fields`` takes mappings such as
    ``businesses.hours.monday=Monday``. An unmapped table is read from ``<table>.jsonl``.
    """
    file_names = {entity: f"{entity}.jsonl" for entity in ENTITIES} | dict(
        entry.split("=", 1) for entry in tables
    )
    paths = {
        entity: f"{data_dir}/{file_name}" for entity, file_name in file_names.items()
    }
    folder = output_folder(spark, output_dir, data_dir)
    return import_exports(
        spark, paths, dict(entry.split("=", 1) for entry in fields), folder
    )
