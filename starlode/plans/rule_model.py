"""Association rule classifier that predicts a review as helpful if it matches any rule's antecedent."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.columns import string_array_literal
from starlode.functions.labels import MIN_USEFUL
from starlode.operators.evaluation import classification_report, confusion_counts
from starlode.operators.itemsets import frequent_itemsets
from starlode.operators.joins import lookup_join
from starlode.operators.quantiles import flag_distribution, columns_meeting_threshold
from starlode.operators.rules import (
    association_rules,
    find_matched_baskets,
    join_matching_antecedents,
)
from starlode.operators.sampling import SEED, balanced_sample
from starlode.plans.categories import FEATURE_CATEGORIES
from starlode.plans.features import (
    USER_VOTES,
    build_review_features,
    get_category_vocabulary,
)
from starlode.plans.patterns import format_itemsets
from starlode.plans.traits import TRAIT_PERCENTILE, compute_trait_thresholds
from starlode.session import materialize
from starlode.sources.dataset import Dataset
from starlode.sources.pattern_files import write_patterns
from starlode.sources.sinks import output_folder, write_report, write_table

# Review features that can appear as rule items, in addition to the top categories.
RULE_TRAITS = (
    "stars",
    "cool",
    "word_count",
    "review_count",
    *USER_VOTES,
    "friend_count",
    "fans",
    "average_stars",
    "account_years",
    "month_reviews",
    "month_std",
)


@dataclass(frozen=True)
class RuleSettings:
    """Settings for labelling reviews, building baskets and filtering rules."""

    top_categories: int = FEATURE_CATEGORIES
    min_useful: int = MIN_USEFUL
    trait_percentile: float = TRAIT_PERCENTILE
    min_support: float = 0.1
    min_antecedent: int = 3
    max_size: int = 8
    kulczynski_above: float = 0.75


def _basket_items(thresholds: dict[str, float | None]) -> Column:
    return F.sort_array(
        F.array_union("top_categories", columns_meeting_threshold(thresholds))
    )


@dataclass
class RuleModel:
    """Fitted trait thresholds and the association rules mined over traits and categories."""

    limits: dict[str, float | None]
    rules: DataFrame

    @classmethod
    def mine(cls, features: DataFrame, settings: RuleSettings) -> RuleModel:
        """Compute trait thresholds from all rows of ``features``, and mine rules from the helpful reviews."""
        thresholds = compute_trait_thresholds(
            features, RULE_TRAITS, settings.trait_percentile
        )
        baskets = features.filter("label = 1").select(
            _basket_items(thresholds).alias("items")
        )
        itemsets = materialize(
            frequent_itemsets(baskets, settings.min_support, max_size=settings.max_size)
        )
        rule_filters = {
            "min_antecedent": settings.min_antecedent,
            "kulczynski_above": settings.kulczynski_above,
        }
        return cls(thresholds, materialize(association_rules(itemsets, **rule_filters)))

    @cached_property
    def _used_items(self) -> list[str]:
        """Distinct antecedent items, least frequent first. Bounded by the number of top categories and traits."""
        item_counts = (
            self.rules.selectExpr("explode(antecedent) AS item").groupBy("item").count()
        )
        return [
            item for _, item in sorted(item_counts.select("count", "item").collect())
        ]

    def itemised(self, features: DataFrame) -> DataFrame:
        """Add an ``items`` column, restricted to antecedent items to keep the number of distinct baskets low."""
        antecedent_items = string_array_literal(sorted(self._used_items))
        return features.withColumn(
            "items", F.array_intersect(antecedent_items, _basket_items(self.limits))
        )

    def matches(self, baskets: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Join distinct baskets to each ``antecedent`` they contain, with its ``rules`` count and aggregates."""
        antecedents = self.rules.groupBy("antecedent").agg(
            F.expr("count(*) AS rules"), *agg_exprs
        )
        return join_matching_antecedents(baskets, antecedents, self._used_items)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a 0/1 ``prediction`` column."""
        baskets = self.itemised(features)
        matched_baskets = find_matched_baskets(
            baskets.select("items").distinct(), self.rules, self._used_items
        )
        predictions = lookup_join(
            baskets,
            matched_baskets.selectExpr("items", "1 AS prediction"),
            "items",
            "left",
        )
        return predictions.fillna({"prediction": 0}).drop("items")


def _fit(
    spark: SparkSession, data_dir: str, settings: RuleSettings
) -> tuple[DataFrame, RuleModel]:
    data = Dataset(spark, data_dir)
    all_features = build_review_features(
        data,
        get_category_vocabulary(data, settings.top_categories),
        settings.min_useful,
    )
    features = materialize(
        all_features.selectExpr("review_id", "label", "top_categories", *RULE_TRAITS)
    )
    return features, RuleModel.mine(features, settings)


def _fit_and_save(
    spark: SparkSession, data_dir: str, folder: str, settings: RuleSettings
) -> tuple[DataFrame, RuleModel]:
    features, model = _fit(spark, data_dir, settings)
    sorted_rules = model.rules.orderBy(F.desc("kulczynski"), "antecedent", "consequent")
    write_patterns(sorted_rules, f"{folder}/helpful_rules.csv")
    write_report(flag_distribution(features, model.limits), folder, "review_traits")
    return features, model


def helpful_rule_mining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Mine strong rules over the categories and top-quintile traits of helpful reviews, and write them as CSV."""
    _, model = _fit_and_save(
        spark, data_dir, output_folder(spark, output_dir, data_dir), settings
    )
    return format_itemsets(model.rules)


def rule_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RuleSettings = RuleSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Mine association rules, write them as CSV, and use them to classify every review.

    ``in_sample`` flags the class-balanced sample used to compute the reported metrics.
    """
    folder = output_folder(spark, output_dir, data_dir)
    features, model = _fit_and_save(spark, data_dir, folder, settings)
    predictions = model.predict(balanced_sample(features, "review_id", seed))
    predictions = predictions.selectExpr(
        "review_id", "label", "prediction", "kept AS in_sample"
    )
    predictions = write_table(predictions, folder, "predictions")
    metrics = classification_report(confusion_counts(predictions.filter("in_sample")))
    write_report(metrics, folder, "rule_scores")
    return predictions


def rule_classifier_report(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Evaluate the rule classifier on all reviews: confusion counts, precision, recall and F1, with averages."""
    features, model = _fit(spark, data_dir, settings)
    return classification_report(confusion_counts(model.predict(features)))


def rule_coverage(
    spark: SparkSession, data_dir: str, *, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute total and exclusive review match counts, coverage, precision and recall for each antecedent."""
    features, model = _fit(spark, data_dir, settings)
    count_exprs = [
        F.expr("count(*) AS reviews"),
        F.expr("count_if(label = 1) AS helpful"),
    ]
    totals = features.agg(*count_exprs).first()
    matches = model.matches(model.itemised(features).groupBy("items").agg(*count_exprs))
    return format_itemsets(
        lookup_join(
            matches,
            matches.groupBy("items").agg(F.expr("count(*) = 1 AS alone")),
            "items",
        )
        .groupBy("antecedent", "rules")
        .agg(
            F.expr("sum(reviews) AS matched"),
            F.expr("sum(IF(alone, reviews, 0)) AS sole_matches"),
            F.expr(f"sum(reviews) / {totals.reviews} AS coverage"),
            F.expr("sum(helpful) / sum(reviews) AS precision"),
            F.expr(f"sum(helpful) / {totals.helpful} AS recall"),
        )
    )
