"""Parse business attributes, stored as a JSON object of strings that may contain nested Python literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from starlode.functions.columns import ColumnOrName
from starlode.functions.json_text import as_string, parse_json_object

# Attribute names and WiFi levels as they appear in the source exports.
PRICE_RANGE = "RestaurantsPriceRange2"
PARKING = "BusinessParking"
WIFI = "WiFi"
WIFI_LEVELS = "no|free|paid"

_FLAG_PATTERN = (
    r"""['"]((?<=')[^']*(?=')|(?<=")[^"]*(?="))['"]\s*:\s*(True|False|None)"""
)
_FLAG_DICT_PATTERN = rf"\A\{{\s*(?:{_FLAG_PATTERN}\s*(?:,\s*|(?=\}})))++\}}\s*\z"


def _make_entry(name: Column, value: Column) -> Column:
    return F.struct(name.alias("key"), value.alias("value"))


def _parse_raw_entries(attributes: ColumnOrName) -> Column:
    return F.map_entries(
        parse_json_object(
            attributes, MapType(StringType(), VariantType()), single_quotes=True
        )
    )


def _deduplicate_entries(entries: Column) -> Column:
    def keep_last_per_key(items: Column) -> Column:
        reversed_keys = F.reverse(items["key"])
        return F.filter(
            items,
            lambda e, index: F.array_position(reversed_keys, e["key"]) + index
            == F.size(items),
        )

    return F.transform(F.array(entries), keep_last_per_key)[0]


def _parse_parking_entries(literal: Column) -> Column:
    valid_literal = F.when(literal.rlike(_FLAG_DICT_PATTERN), literal).otherwise("")
    names, flags = (
        F.regexp_extract_all(valid_literal, F.lit(_FLAG_PATTERN), group)
        for group in (1, 2)
    )
    return F.zip_with(
        names,
        flags,
        lambda name, flag: _make_entry(F.concat(F.lit(f"{PARKING}_"), name), flag),
    )


def _clean_entry(entry: Column) -> Column:
    name = entry["key"]
    value = as_string(entry["value"])
    return (
        F.when(value.isNull(), F.array())
        .when(name == PRICE_RANGE, F.array(_make_entry(F.lit("price_range"), value)))
        .when(
            name == WIFI,
            F.array(_make_entry(name, F.regexp_substr(value, F.lit(WIFI_LEVELS)))),
        )
        .when((name == PARKING) & value.startswith("{"), _parse_parking_entries(value))
        .otherwise(F.array(_make_entry(name, value)))
    )


def get_attribute_value(attributes: ColumnOrName, name: str) -> Column:
    """Return an attribute's raw string value, or null if it is missing, not a string, or the JSON is malformed."""
    matches = F.filter(
        _parse_raw_entries(attributes), lambda entry: entry["key"] == name
    )
    return F.try_element_at(
        F.transform(matches, lambda entry: as_string(entry["value"])), F.lit(-1)
    )


def flatten_attributes(attributes: ColumnOrName) -> Column:
    """Return all attributes as (key, value) structs with unique keys, normalizing WiFi and flattening parking."""
    return _deduplicate_entries(
        F.flatten(
            F.transform(
                _deduplicate_entries(_parse_raw_entries(attributes)), _clean_entry
            )
        )
    )
