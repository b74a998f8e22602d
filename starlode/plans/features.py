"""Review and user feature tables used by trait mining, clustering and the classifiers.

Those jobs build the features from raw tables. If their data folder is the output folder of ``review_features``
or ``user_features``, they read the saved feature table instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlode.functions.columns import ratio_excess, string_array_literal
from starlode.functions.labels import MIN_MEAN_USEFUL, MIN_USEFUL, helpful_label
from starlode.functions.lists import elite_year_count, filter_known_items, count_items
from starlode.functions.text import word_count
from starlode.functions.times import (
    SECONDS_PER_DAY,
    parse_time,
    parse_utc_datetime,
    whole_days,
)
from starlode.operators.joins import lookup_join
from starlode.operators.statistics import label_shares
from starlode.plans.activity import TIP_KEY, tip_counts, with_checkin_count
from starlode.plans.categories import (
    FEATURE_CATEGORIES,
    categorised_businesses,
    category_vocabulary,
    reviewed_businesses,
)
from starlode.plans.study import START_DATE
from starlode.session import create_small_dataframe, repartition_small_scan
from starlode.sources.dataset import Dataset
from starlode.sources.schemas import COMPLIMENTS
from starlode.sources.sinks import output_folder, write_report, write_table

VOTES = ("useful", "funny", "cool")
USER_VOTES = tuple(f"{vote}_user" for vote in VOTES)
_PROFILE_COLUMNS = ("review_count", *USER_VOTES, "fans", "average_stars", *COMPLIMENTS)

FEATURES = (
    "stars",
    *VOTES,
    "word_count",
    *_PROFILE_COLUMNS,
    "elite_years",
    "friend_count",
    "account_years",
    "days_since_first",
    "days_since_start",
    "month_reviews",
    "month_std",
    "checkin_count",
    "tip_count",
)
_PROFILE_FEATURES = (*_PROFILE_COLUMNS, "elite_years", "friend_count")
_USER_LEVEL_FEATURES = (*_PROFILE_FEATURES, "month_std")


def features_except(*excluded: str) -> list[str]:
    return [name for name in FEATURES if name not in excluded]


def _build_reviewer_profiles(reviewers: DataFrame) -> DataFrame:
    complete_reviewers = reviewers.dropna(
        subset=[name for name in reviewers.columns if name != "elite"]
    )
    return (
        complete_reviewers.withColumnsRenamed(dict(zip(VOTES, USER_VOTES)))
        .select(
            "user_id",
            *_PROFILE_COLUMNS,
            elite_year_count("elite").alias("elite_years"),
            count_items("friends").alias("friend_count"),
            F.unix_seconds(parse_time("member_since")).alias("joined"),
        )
        .filter("joined IS NOT NULL")
    )


def _with_review_times(reviews: DataFrame) -> DataFrame:
    time_cols = {
        "written": F.unix_seconds(parse_time("date")),
        "month": F.substring("date", 1, 7),
    }
    return reviews.withColumns(time_cols).filter("written IS NOT NULL")


def _monthly_activity(timestamped_reviews: DataFrame) -> DataFrame:
    """Aggregate by user and month, dropping single-month users. The window runs over monthly rows, not reviews."""
    user_window = Window.partitionBy("user_id")
    return (
        timestamped_reviews.groupBy("user_id", "month")
        .agg(F.expr("count(*) AS month_reviews"), F.expr("min(written) AS earliest"))
        .withColumns(
            {
                "earliest": F.min("earliest").over(user_window),
                "month_std": F.std("month_reviews").over(user_window),
            }
        )
        .filter("month_std IS NOT NULL")
    )


def _should_use_saved_table(dataset: Dataset, table_name: str) -> bool:
    return table_name in dataset and "reviews" not in dataset


def get_category_vocabulary(dataset: Dataset, top_categories: int) -> list[str]:
    """Return the most frequent categories. A saved feature table is limited to the vocabulary it was built with."""
    if _should_use_saved_table(dataset, "review_features"):
        return [
            row.category
            for row in dataset["category_vocabulary"]
            .orderBy("rank")
            .limit(top_categories)
            .collect()
        ]
    return category_vocabulary(reviewed_businesses(dataset), top_categories)


def _compute_review_features(
    dataset: Dataset, selected_reviews: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Compute ``FEATURES`` for the selected reviews. Monthly activity also counts the author's unselected reviews."""
    businesses = categorised_businesses(dataset)
    activity = _monthly_activity(
        lookup_join(
            _with_review_times(dataset["reviews"]), businesses, "business_id", "semi"
        )
    )
    reviewer_features = activity.join(
        _build_reviewer_profiles(dataset["reviewers"]), "user_id"
    )
    business_features = with_checkin_count(businesses, dataset["checkins"])
    business_features = business_features.withColumn(
        "top_categories", filter_known_items("categories", vocabulary)
    )

    df = _with_review_times(selected_reviews).withColumn(
        "word_count", word_count("text")
    )
    df = lookup_join(df, tip_counts(dataset, TIP_KEY), TIP_KEY, "left")
    df = lookup_join(
        lookup_join(df, business_features, "business_id"),
        reviewer_features,
        ["user_id", "month"],
    )
    derived_cols = {
        "account_years": F.bround(
            F.expr("written - joined") / (365 * SECONDS_PER_DAY), 2
        ),
        "days_since_first": whole_days(F.expr("written - earliest")),
        "days_since_start": whole_days(
            F.col("written") - int(parse_utc_datetime(START_DATE).timestamp())
        ),
        "tip_count": F.expr("coalesce(tip_count, 0)"),
    }
    base_cols = ["review_id", "user_id", "business_id", "city", "top_categories"]
    return df.withColumns(derived_cols).selectExpr(*base_cols, *FEATURES)


def build_review_features(
    dataset: Dataset, vocabulary: Sequence[str], min_useful: int = MIN_USEFUL
) -> DataFrame:
    """Return one row of ``FEATURES`` per complete review, with its IDs, city, ``top_categories`` and ``label``."""
    if _should_use_saved_table(dataset, "review_features"):
        known_categories = F.array_intersect(
            "top_categories", string_array_literal(vocabulary)
        )
        df = dataset["review_features"].withColumn("top_categories", known_categories)
    else:
        df = _compute_review_features(
            dataset,
            repartition_small_scan(dataset["reviews"], "review_id").dropna(),
            vocabulary,
        )
    return df.withColumn("label", helpful_label(min_useful))


def build_unlabelled_review_features(
    dataset: Dataset, vocabulary: Sequence[str]
) -> DataFrame:
    """Return features for the reviews that ``build_review_features`` drops only because ``useful`` is null."""
    unlabelled_df = dataset["reviews"].filter("useful IS NULL")
    return _compute_review_features(
        dataset,
        unlabelled_df.dropna(subset=unlabelled_df.drop("useful").columns),
        vocabulary,
    )


def build_user_features(
    dataset: Dataset, min_mean_useful: float = MIN_MEAN_USEFUL
) -> DataFrame:
    """Return the per-user mean of every review feature, with a ``label`` derived from mean useful votes."""
    if _should_use_saved_table(dataset, "user_features"):
        return dataset["user_features"].withColumn(
            "label", (F.col("useful") >= min_mean_useful).cast("int")
        )
    # For raw tables, join profiles after aggregating to avoid carrying their columns on every review row.
    use_saved = _should_use_saved_table(dataset, "review_features")
    agg_cols = FEATURES if use_saved else features_except(*_PROFILE_FEATURES)
    # Use max for per-user constants: avg adds floating-point error, so tied users would no longer compare equal.
    agg_sql = ", ".join(
        f"double({'max' if c in _USER_LEVEL_FEATURES else 'avg'}({c})) AS {c}"
        for c in agg_cols
    )
    is_helpful = ratio_excess(F.sum("useful"), F.count("*"), min_mean_useful) >= 0
    users = (
        build_review_features(dataset, vocabulary=[])
        .groupBy("user_id")
        .agg(
            F.expr(f"struct({agg_sql}) AS means"), is_helpful.cast("int").alias("label")
        )
        .select("user_id", "means.*", "label")
    )
    users = (
        users
        if use_saved
        else users.join(_build_reviewer_profiles(dataset["reviewers"]), "user_id")
    )
    return users.selectExpr(
        "user_id", *(f"double({name}) AS {name}" for name in FEATURES), "label"
    )


def save_review_features(
    dataset: Dataset,
    folder: str,
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
) -> DataFrame:
    """Write ``review_features`` and the ranked ``category_vocabulary``, and return the saved features."""
    vocabulary = get_category_vocabulary(dataset, top_categories)
    vocabulary_df = create_small_dataframe(
        dataset.spark, list(enumerate(vocabulary, 1)), "rank int, category string"
    )
    write_table(vocabulary_df.coalesce(1), folder, "category_vocabulary")
    return write_table(
        build_review_features(dataset, vocabulary, min_useful),
        folder,
        "review_features",
    )


def review_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_categories: int = FEATURE_CATEGORIES,
    min_useful: int = MIN_USEFUL,
) -> DataFrame:
    """Build text length, author, time and business features for each review, and label it as helpful or not.

    Excludes reviews with null values and users with a single active month. Saves the ranked
    category vocabulary and reports the label distribution.
    """
    folder = output_folder(spark, output_dir, data_dir)
    features_df = save_review_features(
        Dataset(spark, data_dir), folder, top_categories, min_useful
    )
    write_report(label_shares(features_df), folder, "review_labels")
    return features_df


def user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_mean_useful: float = MIN_MEAN_USEFUL,
) -> DataFrame:
    """Average the review features per user, label helpful users and report the label distribution."""
    folder = output_folder(spark, output_dir, data_dir)
    users = build_user_features(Dataset(spark, data_dir), min_mean_useful)
    users = write_table(users, folder, "user_features")
    write_report(label_shares(users), folder, "user_labels")
    return users
