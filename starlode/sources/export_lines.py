"""Parse raw nightly export lines into typed records, with a validation status for each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starlode.functions.columns import once
from starlode.functions.json_text import (
    as_number,
    as_string,
    is_present,
    parse_json_object,
)
from starlode.functions.times import parse_time, time_from_millis, format_time
from starlode.sources.schemas import ENTITIES

STATUS_OK = "ok"


def _to_raw_field(field: StructField) -> StructField:
    """Map numeric and date fields to variants, preserving their JSON type for validation, and others to strings."""
    needs_type_check = isinstance(field.dataType, NumericType) or field.name == "date"
    return StructField(field.name, VariantType() if needs_type_check else StringType())


def _from_millis(raw_date: Column) -> Column:
    return time_from_millis(as_number(raw_date, LongType()))


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(f"written.{field.name}")
    if isinstance(field.dataType, NumericType):
        return as_number(raw_value, field.dataType)
    if isinstance(field.dataType, StructType):
        return F.when(raw_value.startswith("{"), F.from_json(raw_value, field.dataType))
    if field.name == "date":
        return F.coalesce(as_string(raw_value), format_time(_from_millis(raw_value)))
    return raw_value


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Parse the ``line`` column with the entity's schema. Supports streaming DataFrames and never drops rows.

    Adds ``status`` ('malformed', 'missing_id', 'bad_number' or 'ok'), ``record`` (a struct with the
    entity's schema) and ``written`` (the raw fields before casting). Dates in epoch milliseconds
    are formatted as strings in ``record``.
    """
    schema = ENTITIES[entity]
    typed_columns = {field.name: _cast_field(field) for field in schema}
    status = F.when(F.isnull("written"), "malformed")
    for name in schema.names:
        if name.endswith("_id"):
            status = status.when(typed_columns[name].isNull(), "missing_id")
    for field in schema:
        if isinstance(field.dataType, NumericType):
            cast_failed = (
                is_present(F.col(f"written.{field.name}"))
                & typed_columns[field.name].isNull()
            )
            status = status.when(cast_failed, "bad_number")

    raw_record = parse_json_object(
        "line", StructType([_to_raw_field(field) for field in schema])
    )
    record = F.struct(*(column.alias(name) for name, column in typed_columns.items()))
    return lines.withColumn("written", once(raw_record)).withColumns(
        {"status": status.otherwise(STATUS_OK), "record": record}
    )


def record_instant() -> Column:
    """Return a parsed line's date as a timestamp with millisecond precision, or null if it is invalid."""
    raw_date = F.col("written.date")
    return F.coalesce(_from_millis(raw_date), parse_time(as_string(raw_date)))
