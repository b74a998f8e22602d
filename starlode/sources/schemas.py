"""Explicit table schemas. Readers avoid schema inference because it requires an extra pass over JSON input."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starlode.functions.hours import WEEKDAYS

TEXT = StringType()
COUNT = LongType()
REAL = DoubleType()

COMPLIMENTS = tuple(
    f"compliment_{kind}"
    for kind in ("hot", "more", "note", "plain", "cool", "funny", "writer", "photos")
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BUSINESSES = _struct(
    business_id=TEXT,
    name=TEXT,
    city=TEXT,
    state=TEXT,
    stars=REAL,
    review_count=COUNT,
    is_open=IntegerType(),
    attributes=TEXT,
    categories=TEXT,
    hours=_struct(**dict.fromkeys(WEEKDAYS, TEXT)),
)
REVIEWERS = _struct(
    user_id=TEXT,
    name=TEXT,
    review_count=COUNT,
    member_since=TEXT,
    useful=COUNT,
    funny=COUNT,
    cool=COUNT,
    elite=TEXT,
    friends=TEXT,
    fans=COUNT,
    average_stars=REAL,
    **dict.fromkeys(COMPLIMENTS, COUNT),
)
_REVIEW_BASE_FIELDS = dict(
    review_id=TEXT,
    user_id=TEXT,
    business_id=TEXT,
    stars=REAL,
    useful=COUNT,
    funny=COUNT,
    cool=COUNT,
    text=TEXT,
)
REVIEWS = _struct(**_REVIEW_BASE_FIELDS, date=TEXT)
CHECKINS = _struct(business_id=TEXT, date=TEXT)
TIPS = _struct(
    user_id=TEXT, business_id=TEXT, text=TEXT, date=TEXT, compliment_count=COUNT
)

# Schemas of the five entities in the site's exports.
ENTITIES = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "checkins": CHECKINS,
    "tips": TIPS,
}

RAW_TABLES = {
    **ENTITIES,
    "review_vectors": _struct(review_id=TEXT, embedding=ArrayType(FloatType())),
    "dump_lines": _struct(
        line_id=COUNT, entity=TEXT, exported_at=TimestampType(), line=TEXT
    ),
    "stop_words": _struct(word=TEXT),
}

# Schemas of the five entities as written by study preprocessing.
STUDY_TABLES = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": _struct(**_REVIEW_BASE_FIELDS, date_ms=COUNT),
    "checkins": _struct(business_id=TEXT, dates=ArrayType(TEXT)),
    "tip_summaries": _struct(
        user_id=TEXT,
        business_id=TEXT,
        tip_count=COUNT,
        avg_tip_len=REAL,
        last_tip_date=TEXT,
        compliment_count=COUNT,
    ),
}
