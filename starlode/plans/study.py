"""Build the study dataset: recent reviews by active users in the most reviewed cities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.lists import parse_checkins_since
from starlode.functions.times import is_valid_since, parse_time
from starlode.operators.joins import lookup_join
from starlode.operators.ranking import top
from starlode.operators.statistics import count_missing_values
from starlode.plans.activity import TIP_KEY, summarise_tips
from starlode.session import run_concurrently, materialize
from starlode.sources.dataset import Dataset, read_file
from starlode.sources.schemas import STUDY_TABLES
from starlode.sources.sinks import output_folder, write_json_lines, write_report

# Default study filters: cities, start date and the minimum review count for an active user.
CITIES = (
    "Philadelphia",
    "New Orleans",
    "Tampa",
    "Nashville",
    "Tucson",
    "Indianapolis",
    "Reno",
    "Santa Barbara",
    "Saint Louis",
    "Boise",
)
START_DATE = "2019-01-01"
MIN_REVIEWS = 20


@dataclass(frozen=True)
class StudyDataset:
    """Study tables derived from the raw tables."""

    data: Dataset
    cities: Sequence[str] = CITIES
    start_date: str = START_DATE
    min_reviews: int = MIN_REVIEWS

    @cached_property
    def businesses(self) -> DataFrame:
        return self.data["businesses"].filter(F.col("city").isin(*self.cities))

    def in_area(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.businesses, "business_id", "semi")

    def qualifying(self, reviews: DataFrame) -> DataFrame:
        """Filter to reviews in the study area and period, which count towards ``min_reviews``."""
        return self.in_area(reviews.filter(is_valid_since("date", self.start_date)))

    @cached_property
    def active_users(self) -> DataFrame:
        counts = self.qualifying(self.data["reviews"]).groupBy("user_id").count()
        return materialize(
            counts.filter(F.col("count") >= self.min_reviews).select("user_id")
        )

    def by_active_users(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.active_users, "user_id", "semi")

    @property
    def reviews(self) -> DataFrame:
        return self.by_active_users(self.qualifying(self.data["reviews"]))

    @property
    def reviewers(self) -> DataFrame:
        return self.by_active_users(self.data["reviewers"])

    @property
    def checkins(self) -> DataFrame:
        checkin_dates = parse_checkins_since("date", self.start_date)
        return self.in_area(self.data["checkins"]).select(
            "business_id", checkin_dates.alias("dates")
        )

    @property
    def tip_summaries(self) -> DataFrame:
        if self.data.is_study_set:
            return self.by_active_users(self.in_area(self.data["tip_summaries"]))
        return summarise_tips(self.by_active_users(self.in_area(self.data["tips"])))

    def save(self, folder: str) -> dict[str, DataFrame]:
        """Write the five tables as JSON Lines and return the reloaded DataFrames, keyed by table name."""
        tables = {
            "businesses": self.businesses,
            "reviewers": self.reviewers,
            "reviews": self.reviews.withColumn(
                "date_ms", F.unix_millis(parse_time("date"))
            ),
            "checkins": self.checkins,
            "tip_summaries": self.tip_summaries,
        }

        def write_and_reload(name: str) -> DataFrame:
            path = f"{folder}/{name}.jsonl"
            schema = STUDY_TABLES[name]
            write_json_lines(tables[name].selectExpr(*schema.names), path)
            return read_file(self.data.spark, path, schema)

        return dict(
            zip(tables, run_concurrently(self.data.spark, write_and_reload, tables))
        )


def top_review_cities(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the top cities by review count, for use in choosing a study area."""
    data = Dataset(spark, data_dir)
    businesses_with_city = data["businesses"].filter("city IS NOT NULL")
    business_counts = data["reviews"].groupBy("business_id").count()
    city_counts = (
        business_counts.join(businesses_with_city, "business_id")
        .groupBy("city")
        .agg(F.expr("sum(count) AS reviews"))
    )
    return top(city_counts, [F.desc("reviews"), "city"], count).select(
        "rank", "city", "reviews"
    )


def study_preprocess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cities: Sequence[str] = CITIES,
    start_date: str = START_DATE,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Save the five study tables as JSON Lines and return the saved reviews.

    The output folder can be passed to the feature, pattern and model jobs in place of the raw data.
    """
    folder = output_folder(spark, output_dir, data_dir)
    saved_tables = StudyDataset(
        Dataset(spark, data_dir), cities, start_date, min_reviews
    ).save(folder)
    counts = (
        df.selectExpr(f"'{name}' AS output", "count(*) AS rows_kept")
        for name, df in saved_tables.items()
    )
    write_report(reduce(DataFrame.union, counts), folder, "study_rows")
    return saved_tables["reviews"]


def study_checkins(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = CITIES,
    start_date: str = START_DATE,
) -> DataFrame:
    """Filter the check-in lists of study businesses to valid timestamps on or after ``start_date``."""
    return StudyDataset(Dataset(spark, data_dir), cities, start_date).checkins


def study_tip_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    cities: Sequence[str] = CITIES,
    start_date: str = START_DATE,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Summarise tips by active users at study businesses, regardless of tip date."""
    return StudyDataset(
        Dataset(spark, data_dir), cities, start_date, min_reviews
    ).tip_summaries


def study_merged_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cities: Sequence[str] = CITIES,
    start_date: str = START_DATE,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Enrich each study review with its business attributes, check-in count and tip summary.

    Writes all review and business columns to ``merged.jsonl`` and returns the commonly used ones.
    """
    folder = output_folder(spark, output_dir, data_dir)
    study = StudyDataset(Dataset(spark, data_dir), cities, start_date, min_reviews)
    checkin_counts = study.checkins.groupBy("business_id").agg(
        F.expr("sum(size(dates)) AS checkin_count")
    )
    businesses = study.businesses.withColumnRenamed("stars", "stars_biz").join(
        checkin_counts, "business_id", "left"
    )
    merged = lookup_join(
        lookup_join(study.reviews, study.tip_summaries, TIP_KEY, "left"),
        businesses,
        "business_id",
    )
    write_json_lines(merged, f"{folder}/merged.jsonl")
    merged = read_file(spark, f"{folder}/merged.jsonl", merged.schema)
    missing_counts = count_missing_values(merged).withColumn(
        "total_columns", F.lit(len(merged.columns))
    )
    write_report(missing_counts, folder, "merged_missing_values")
    review_cols = [
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "useful",
        "text",
        "date",
    ]
    business_cols = ["name", "city", "categories", "stars_biz", "checkin_count"]
    return merged.select(
        *review_cols,
        *business_cols,
        "tip_count",
        "avg_tip_len",
        "last_tip_date",
        "compliment_count",
    )
