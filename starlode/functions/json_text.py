"""Strict JSON parsing. On its own, ``from_json`` ignores trailing text and coerces types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from starlode.functions.columns import ColumnOrName

_SENTINEL = "_seal"


def parse_json_object(
    text: ColumnOrName, schema: DataType, *, single_quotes: bool = False
) -> Column:
    """Parse exactly one JSON object into a struct or map. Return null for any other input.

    The text is parsed as the first element of an array whose second element is a sentinel holding the text's hash.
    The parsed sentinel matches that hash only if the object has no trailing content.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL, LongType())])
    text_hash = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL}":'),
        text_hash.cast("string"),
        F.lit("}]"),
    )
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
    }

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)[_SENTINEL].try_cast("bigint") == text_hash, F.get(pair, 0)
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, ArrayType(schema), options)), unwrap_if_valid
    )[0]


def is_present(variant: Column) -> Column:
    """Check that a field is neither missing nor a JSON null."""
    return variant.isNotNull() & ~F.is_variant_null(variant)


def as_string(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_number(variant: Column, target_type: DataType) -> Column:
    """Return the value if it is a JSON number that fits the target type, otherwise null."""
    variant_type = F.schema_of_variant(variant)
    number = variant.try_cast(target_type.simpleString())
    if isinstance(target_type, IntegralType):
        return F.when(variant_type == "BIGINT", number)
    return F.when(
        variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (F.abs(number) < float("inf")),
        number,
    )
