"""Check-in and tip aggregations shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlode.functions.lists import count_items
from starlode.functions.times import parse_time, format_time
from starlode.sources.dataset import Dataset

TIP_KEY = ("user_id", "business_id")


def with_checkin_count(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Add ``checkin_count``, the number of entries across a business's check-in rows, including invalid ones."""
    counts = checkins.groupBy("business_id").agg(
        F.sum(count_items("date", ",")).alias("checkin_count")
    )
    return businesses.join(counts, "business_id", "left").fillna({"checkin_count": 0})


def summarise_tips(tips: DataFrame) -> DataFrame:
    """Aggregate tip count, mean length, latest date and compliments per user and business. Supports streaming."""
    return tips.groupBy(*TIP_KEY).agg(
        F.expr("count(text) AS tip_count"),
        F.expr("avg(length(text)) AS avg_tip_len"),
        format_time(F.max(parse_time("date"))).alias("last_tip_date"),
        F.expr("coalesce(sum(compliment_count), 0) AS compliment_count"),
    )


def tip_counts(dataset: Dataset, keys: Sequence[str]) -> DataFrame:
    """Count tips with non-null text per key as ``tip_count``, from raw tips or a study dataset's summaries."""
    if dataset.is_study_set:
        return (
            dataset["tip_summaries"]
            .groupBy(*keys)
            .agg(F.expr("sum(tip_count) AS tip_count"))
        )
    return dataset["tips"].groupBy(*keys).agg(F.expr("count(text) AS tip_count"))
