"""Persist association rules mined from historical reviews and use them to score later reviews."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.lists import joined
from starlode.functions.times import parse_utc_datetime
from starlode.operators.evaluation import classification_report, confusion_counts
from starlode.operators.joins import lookup_join
from starlode.plans.features import (
    build_review_features,
    get_category_vocabulary,
    save_review_features,
)
from starlode.plans.rule_model import RULE_TRAITS, RuleModel, RuleSettings
from starlode.plans.study import START_DATE
from starlode.session import materialize
from starlode.sources import files
from starlode.sources.dataset import Dataset
from starlode.sources.sinks import output_folder, write_report, write_table

CUT_DATE = "2021-01-01"


def _written_before(cutoff_date: str) -> Column:
    return (
        F.col("days_since_start")
        < (parse_utc_datetime(cutoff_date) - parse_utc_datetime(START_DATE)).days
    )


def _rule_inputs(features: DataFrame) -> DataFrame:
    return materialize(
        features.selectExpr("review_id", "label", "top_categories", *RULE_TRAITS)
    )


def mine_saved_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: str = CUT_DATE,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Mine rules from helpful reviews before a cutoff date and save them with their trait thresholds and vocabulary."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    vocabulary = get_category_vocabulary(data, settings.top_categories)
    train_features = build_review_features(
        data, vocabulary, settings.min_useful
    ).filter(_written_before(before))
    model = RuleModel.mine(_rule_inputs(train_features), settings)

    # Clear the metadata file first and write it last, so partially written rules are never loaded.
    files.write_text_file(spark, f"{folder}/rule_items.json")
    rules = write_table(model.rules, folder, "rules")
    metadata = {
        "limits": model.limits,
        "vocabulary": vocabulary,
        "min_useful": settings.min_useful,
    }
    files.write_text_file(spark, f"{folder}/rule_items.json", json.dumps(metadata))
    return rules


def apply_saved_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule_dir: str,
    since: str | None = None,
) -> DataFrame:
    """Score reviews with saved rules and attach the strongest matching rule to explain each prediction.

    Rules are ranked by descending Kulczynski measure, rounded to nine decimals, then by antecedent and consequent.
    If ``since`` is set, only reviews on or after it are scored. Reports per-class metrics and the confusion matrix.
    """
    metadata = json.loads(
        files.read_text_file(spark, f"{rule_dir}/rule_items.json") or "null"
    )
    if metadata is None:
        raise FileNotFoundError(
            f"{rule_dir} holds no finished rules. Run mine_saved_rules first."
        )
    folder = output_folder(spark, output_dir, data_dir)
    model = RuleModel(metadata["limits"], Dataset(spark, rule_dir)["rules"])
    features = build_review_features(
        Dataset(spark, data_dir), metadata["vocabulary"], metadata["min_useful"]
    )
    baskets = model.itemised(
        _rule_inputs(features.filter(~_written_before(since)) if since else features)
    )

    rule_sides = [joined(side).alias(side) for side in ("antecedent", "consequent")]
    best_rule = F.min(
        F.struct((-F.round("kulczynski", 9)).alias("order"), *rule_sides, "kulczynski")
    ).alias("best")
    rule_matches = (
        model.matches(baskets.select("items").distinct(), best_rule)
        .groupBy("items")
        .agg(F.expr("sum(rules) AS matched_rules"), F.expr("min(best) AS best"))
    )
    predictions = (
        lookup_join(baskets, rule_matches, "items", "left")
        .fillna({"matched_rules": 0})
        .selectExpr(
            "review_id",
            "label",
            "matched_rules",
            "int(matched_rules > 0) AS prediction",
            "best.*",
        )
        .drop("order")
    )
    predictions = write_table(predictions, folder, "predictions")
    write_report(
        classification_report(confusion_counts(predictions)), folder, "rule_scores"
    )
    return predictions


def saved_rule_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut_date: str = CUT_DATE,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Save review features, mine rules from reviews before ``cut_date``, and score reviews on or after it."""
    folder = output_folder(spark, output_dir, data_dir)
    feature_dir = f"{folder}/features"
    rule_dir = f"{folder}/rules"
    save_review_features(
        Dataset(spark, data_dir),
        feature_dir,
        settings.top_categories,
        settings.min_useful,
    )
    mine_saved_rules(spark, feature_dir, rule_dir, before=cut_date, settings=settings)
    return apply_saved_rules(
        spark, feature_dir, folder, rule_dir=rule_dir, since=cut_date
    )
