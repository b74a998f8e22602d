"""Class labels for review helpfulness and star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_USEFUL = 2
MIN_MEAN_USEFUL = 1.2
HIGH_STARS = 4
LOW_STARS = 2

LABEL_NAMES = {1: "helpful", 0: "unhelpful"}


def helpful_label(min_useful: int = MIN_USEFUL) -> Column:
    """Return 1 if a review has at least ``min_useful`` useful votes, 0 if it has fewer, or null for a null count."""
    return (F.col("useful") >= min_useful).cast("int").alias("label")


def rating_category() -> Column:
    """Bucket star ratings into 'high' or 'low'. Return null for mid-range and missing ratings."""
    stars = F.col("stars")
    return (
        F.when(stars >= HIGH_STARS, "high")
        .when(stars <= LOW_STARS, "low")
        .alias("rating")
    )


def rating_class() -> Column:
    """Encode star ratings as 2 (high), 1 (mid-range) or 0 (low or missing)."""
    stars = F.col("stars")
    return (
        F.when(stars >= HIGH_STARS, 2)
        .when(stars > LOW_STARS, 1)
        .otherwise(0)
        .alias("rating_class")
    )
