"""Tests that saved features, models, rules and segments reproduce the results of a fresh run."""

import json
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starlode.jobs import all_jobs
from starlode.plans import saved_models, saved_rules
from starlode.plans.businesses import business_features
from starlode.plans.features import features_except, review_features, user_features
from starlode.plans.foreign_exports import foreign_export_import
from starlode.session import shared_folder
from starlode.sources.schemas import ENTITIES
from starlode.streaming.refresh import review_features_refresh
from tests.builders import append_parquet_file, make_business, read_table, write_tables
from tests.support import assert_same_rows, read_csv, collect_rows, run_job_sql


@pytest.fixture(scope="module")
def feature_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    review_features(spark, small_dir, output_dir)
    return output_dir


def _write_tables_with_reviews(output_dir, data_dir, reviews):
    return write_tables(
        output_dir,
        **{name: read_table(data_dir, name) for name in ENTITIES}
        | {"reviews": reviews},
    )


@pytest.mark.parametrize("name", ["user_features", "helpful_rule_mining"])
def test_jobs_run_from_saved_review_features(spark, small_dir, feature_dir, name):
    assert_same_rows(all_jobs()[name](spark, feature_dir), run_job_sql(name, small_dir))


def test_jobs_run_from_saved_user_features(spark, small_dir, feature_dir, tmp_path):
    user_features(spark, feature_dir, str(tmp_path))
    assert_same_rows(
        all_jobs()["user_trait_itemsets"](spark, str(tmp_path)),
        run_job_sql("user_trait_itemsets", small_dir),
    )


@pytest.mark.parametrize(
    ("name", "output"),
    [
        ("user_features", "reports/user_labels.csv"),
        ("reviewer_sample", "sampled_reviewers.parquet"),
        ("rating_gain_ratio", "reports/rating_classes.csv"),
        ("metadata_logistic", "reports/roc_auc.csv"),
        ("user_hierarchical_clusters", "reports/hierarchy_tree.csv"),
    ],
)
def test_jobs_write_to_shared_folder_by_default(spark, tiny_dir, name, output):
    shared_dir = Path(shared_folder(spark))
    existing_dirs = set(shared_dir.glob("output-*"))
    all_jobs()[name](spark, tiny_dir)
    (output_dir,) = set(shared_dir.glob("output-*")) - existing_dirs
    assert (output_dir / output / "_SUCCESS").exists()


def test_unlabelled_review_scores_match_exact_logistic_fit(
    spark, small_dir, feature_dir, tmp_path
):
    result = (
        saved_models.unlabelled_review_scoring(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("review_id")
    )
    reviews = read_table(small_dir, "reviews")
    imputed_dir = _write_tables_with_reviews(
        tmp_path / "voted",
        small_dir,
        [row | {"useful": row["useful"] or 0} for row in reviews],
    )
    features = pd.DataFrame(run_job_sql("review_features", imputed_dir)).set_index(
        "review_id"
    )
    unlabelled_ids = {row["review_id"] for row in reviews if row["useful"] is None}
    assert set(result.index[result.split == "new"]) == unlabelled_ids & set(
        features.index
    )
    assert set(result.index[result.split == "incomplete"]) == unlabelled_ids - set(
        features.index
    )
    assert (result.probability.notna() == result.split.isin(["test", "new"])).all()

    inputs = (
        features[features_except("useful")]
        .join(features.top_categories.str.join("|").str.get_dummies())
        .astype(float)
    )
    train_ids = result.index[result.split == "train"]
    scored_ids = result.index[result.probability.notna()]
    train_std = inputs.loc[train_ids].std(ddof=0).replace(0, np.inf)
    inputs = ((inputs - inputs.loc[train_ids].mean()) / train_std).assign(intercept=1.0)
    train_matrix = inputs.loc[train_ids].to_numpy()
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag(inputs.columns != "intercept")
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-train_matrix @ weights))
        gradient = (
            train_matrix.T @ (probabilities - result.label[train_ids].to_numpy())
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            train_matrix.T * probabilities * (1 - probabilities) @ train_matrix
            + penalty,
            gradient,
        )
    expected = 1 / (1 + np.exp(-inputs.loc[scored_ids].to_numpy() @ weights))
    assert result.probability[scored_ids].to_numpy() == pytest.approx(
        expected, abs=0.01
    )

    _, score = saved_models.load_model(spark, str(tmp_path / "model"))
    rescored = (
        score(spark.read.parquet(f"{feature_dir}/review_features.parquet"))
        .toPandas()
        .set_index("review_id")
    )
    test_rows = result[result.split == "test"]
    assert (
        rescored.probability[test_rows.index].tolist() == test_rows.probability.tolist()
    )


def test_reloaded_random_forest_reproduces_probabilities(spark, feature_dir, tmp_path):
    options = {
        "model": "forest",
        "tuning": saved_models.Hyperparameters(trees=3, forest_depth=3),
    }
    test_df = saved_models.train_helpfulness_model(
        spark, feature_dir, str(tmp_path), **options
    ).where("split = 'test'")
    _, score = saved_models.load_model(spark, str(tmp_path))
    rescored_df = score(spark.read.parquet(f"{feature_dir}/review_features.parquet"))
    assert (
        test_df.join(rescored_df, ["review_id", "probability"], "semi").count()
        == test_df.count()
        > 0
    )


def test_rules_support_median_thresholds_and_require_reviews_before_cutoff(
    spark, feature_dir, tmp_path
):
    features = pd.DataFrame(read_table(feature_dir, "review_features"))
    rule_dir = str(tmp_path)
    settings = saved_rules.RuleSettings(trait_percentile=0.5, max_size=4)
    saved_rules.mine_saved_rules(spark, feature_dir, rule_dir, settings=settings)
    thresholds = json.loads((tmp_path / "rule_items.json").read_text())["limits"]
    assert thresholds["word_count"] == pytest.approx(
        features.word_count[features.days_since_start < 731].median()
    )

    assert saved_rules.mine_saved_rules(
        spark, feature_dir, rule_dir, before="1990-01-01"
    ).isEmpty()
    predictions = saved_rules.apply_saved_rules(
        spark, feature_dir, rule_dir=rule_dir
    ).collect()
    assert [row[2:] for row in predictions] == [(0, 0, None, None, None)] * len(
        features
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, small_dir, feature_dir, tmp_path
):
    lines = read_table(small_dir, "dump_lines")
    random.Random(0).shuffle(lines)
    options = {"feature_dir": feature_dir, "export_dir": str(tmp_path / "exports")}
    for batch in (lines[:250], lines[150:]):
        append_parquet_file(tmp_path / "exports", "dump_lines", batch)
        changes = collect_rows(
            review_features_refresh(spark, small_dir, str(tmp_path / "new"), **options)
        )

    merged_dir = _write_tables_with_reviews(
        tmp_path / "merged", small_dir, run_job_sql("stream_review_upsert", small_dir)
    )
    old, new = (
        {row["review_id"]: row for row in run_job_sql("review_features", data_dir)}
        for data_dir in (small_dir, merged_dir)
    )

    def get_change_type(key):
        if key not in old or key not in new:
            return "added" if key in new else "removed"
        return (
            "same"
            if all(old[key][name] == pytest.approx(new[key][name]) for name in new[key])
            else "changed"
        )

    assert {row["review_id"]: row.pop("change") for row in changes} == {
        key: get_change_type(key) for key in old | new
    }
    assert_same_rows(changes, list((old | new).values()))
    assert_same_rows(
        read_table(tmp_path / "new", "review_features"), list(new.values())
    )
    with pytest.raises(ValueError, match="must differ"):
        review_features_refresh(spark, small_dir, feature_dir, **options)


def test_import_applies_table_and_field_mappings(spark, tmp_path):
    business = make_business("b", state=None, extra=1)
    business["hours"] = {day.title(): hours for day, hours in business["hours"].items()}
    del business["attributes"]
    for entity in ENTITIES:
        (tmp_path / f"{entity}.jsonl").touch()
    (tmp_path / "places.json").write_text(json.dumps(business))
    field_mappings = [
        f"businesses.hours.{day.lower()}={day}" for day in business["hours"]
    ]
    output_dir = tmp_path / "imported"

    result_df = foreign_export_import(
        spark,
        str(tmp_path),
        str(output_dir),
        tables=["businesses=places.json"],
        fields=field_mappings,
    )

    assert result_df.where("column_name = 'hours.monday'").first()[2:] == (
        "hours.Monday",
        1,
        1,
        1,
        8.0,
    )
    assert business_features(spark, str(output_dir)).first()[-7:] == (8.0,) * 7
    missing_fields = read_csv(output_dir / "reports/absent_fields.csv")
    assert [
        row["source_field"] for row in missing_fields if row["entity"] == "businesses"
    ] == ["attributes"]
    with pytest.raises(ValueError, match="businesses.town"):
        foreign_export_import(spark, str(tmp_path), fields=["businesses.town=city"])
