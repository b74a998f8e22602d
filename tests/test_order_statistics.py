"""Tests for ranking, percentiles, sampling, evaluation metrics and feature statistics."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlode.operators import quantiles, sampling
from starlode.operators.evaluation import (
    classification_report,
    confusion_counts,
    roc_auc,
)
from starlode.operators.ranking import rank_all
from starlode.operators.statistics import (
    class_counts,
    f_scores,
    gain_ratios,
    group_moments,
    unpivot_features,
    add_outlier_scores,
    required_sample_size,
)
from starlode.session import create_small_dataframe
from tests import brute_force


@pytest.fixture
def many_ranges(configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_are_consecutive_across_range_partitions(spark, many_ranges):
    ranked_df = rank_all(
        spark.range(1000).selectExpr("id", "id % 10 = 0 AS rare"),
        ["rare"],
        [F.desc("id")],
    )
    for is_rare, size in ((True, 100), (False, 900)):
        sorted_rows = (
            ranked_df.filter(F.col("rare") == is_rare).orderBy(F.desc("id")).collect()
        )
        assert [row.rank for row in sorted_rows] == list(range(1, size + 1))


@pytest.mark.parametrize("rows", [1, 2, 7, 1_800, 1_801, 60_000])
def test_percentiles_are_exact(spark, rows):
    rng = np.random.default_rng(rows)
    columns = {
        "smooth": rng.lognormal(0, 3, rows),
        "ties": np.where(rng.random(rows) < 0.5, 0, rng.integers(-3, 400, rows)),
        "constant": np.full(rows, 0.1),
    }
    df = (
        spark.createDataFrame(pa.table(columns))
        .repartition(5)
        .withColumn("empty", F.lit(None).cast("int"))
    )
    probabilities = [0, 0.25, 0.5, 0.8, 0.9999, 1]
    actual = quantiles.exact_percentiles(df, df.columns, probabilities)
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-9
        )


def test_percentiles_are_exact_when_more_than_two_passes_are_needed(spark):
    row_count = 3_000_017
    shuffled_df = spark.range(row_count).selectExpr(f"id * 7919 % {row_count} AS x")
    assert quantiles.exact_percentiles(shuffled_df, ["x"], [0.3]) == {
        "x": [pytest.approx(0.3 * (row_count - 1), abs=1e-6)]
    }


def test_quartile_bins_keep_ties_together(spark):
    df = create_small_dataframe(
        spark, [(x,) for x in (0, 0, 0, 0, 0, 1, 2, 9, None)], "x int"
    )
    edges = quantiles.exact_percentiles(df, ["x"], quantiles.QUARTILES)["x"]
    bins = [row[0] for row in df.select(quantiles.quartile_bin("x", edges)).collect()]
    assert bins == ["Low"] * 5 + ["High", "Very High", "Very High", None]


def _make_labelled_df(spark, row_count=3001):
    return spark.range(row_count).selectExpr(
        "string(id) AS key", "int(id % 3 > 0) AS label"
    )


def _collect_sampled_keys(sample_df):
    return {row.key for row in sample_df.filter("kept").collect()}


def test_sample_is_deterministic_for_given_seed(spark, monkeypatch):
    df = _make_labelled_df(spark, 20_000)
    sampled_keys = _collect_sampled_keys(sampling.fixed_size_sample(df, "key", 2_000))
    assert len(sampled_keys) == 2_000
    assert 900 < sum(int(key) < 10_000 for key in sampled_keys) < 1_100
    assert (
        len(
            sampled_keys
            & _collect_sampled_keys(
                sampling.fixed_size_sample(df, "key", 2_000, seed=1)
            )
        )
        < 300
    )
    monkeypatch.setattr(sampling, "_MAX_SORTED_TICKETS", 1)
    assert (
        _collect_sampled_keys(
            sampling.fixed_size_sample(
                df.orderBy(F.desc("key")).repartition(7), "key", 2_000
            )
        )
        == sampled_keys
    )


@pytest.mark.parametrize(("rows", "size"), [(0, 5), (3, 5), (3, 0)])
def test_sample_size_is_capped_at_row_count(spark, rows, size):
    assert len(
        _collect_sampled_keys(
            sampling.fixed_size_sample(_make_labelled_df(spark, rows), "key", size)
        )
    ) == min(rows, size)


def test_balanced_sample_downsamples_majority_class(spark):
    sample_df = sampling.balanced_sample(_make_labelled_df(spark), "key")
    assert Counter(row.label for row in sample_df.filter("kept").collect()) == {
        0: 1001,
        1: 1001,
    }
    assert not _collect_sampled_keys(
        sampling.balanced_sample(_make_labelled_df(spark).filter("label = 1"), "key")
    )


def test_balanced_split_sizes(spark):
    split = sampling.stratified_split(
        _make_labelled_df(spark), "key", 0.25, balanced=True
    )
    sizes = Counter((row.label, row.split) for row in split.rows.collect())
    assert sizes == {
        (0, "test"): 250,
        (1, "test"): 250,
        (0, "train"): 751,
        (1, "train"): 751,
        (1, "unused"): 999,
    }
    assert split.train_sizes == {0: 751, 1: 751}


def test_roc_auc_counts_ties_as_half(spark, many_ranges):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2_000)
    scores = np.round(rng.normal(labels * 0.5), 1)
    df = spark.createDataFrame(pa.table({"label": labels, "score": scores}))
    assert roc_auc(df, "score").first().auc == pytest.approx(
        brute_force.auc(labels, scores)
    )
    assert roc_auc(df.filter("label = 1"), "score").first().auc is None


def test_metrics_are_zero_for_class_with_no_predictions(spark):
    predictions_df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int"
    )
    report = {
        row.scope: row
        for row in classification_report(confusion_counts(predictions_df)).collect()
    }
    assert report["1"][1:] == (1, 1, 0, 0, 0, 0, 0.75)
    assert report["macro"].recall == 0.5
    assert report["weighted"].precision == pytest.approx(0.75 * 0.75)


def test_gain_ratio_divides_gain_in_nats_by_entropy_in_bits(spark):
    df = create_small_dataframe(
        spark, [("x", "c", 0), ("y", "c", 1)] * 2, "a string, b string, t int"
    )
    actual = {
        row.feature: row[1:]
        for row in gain_ratios(class_counts(df, ["a", "b"], "t", 3), 3).collect()
    }
    assert actual == {"a": pytest.approx((np.log(2), 1, np.log(2))), "b": (0, 0, 0)}


def test_f_score_matches_manual_calculation(spark):
    df = create_small_dataframe(
        spark, [(0, 1, 5), (0, 3, 5), (1, 5, 5), (1, 7, 5)], "g int, x int, flat int"
    )
    scores_df = f_scores(group_moments(unpivot_features(df, ["x", "flat"], ["g"]), "g"))
    assert dict(scores_df.select("feature", "f_score").collect()) == {
        "x": 8.0,
        "flat": None,
    }


def test_constant_and_null_values_are_not_outliers(spark):
    df = create_small_dataframe(
        spark, [(0, 0.1)] * 20 + [(100, 0.1), (None, 0.1)], "x int, flat double"
    )
    *_, outlier_row, null_row = add_outlier_scores(df, ["x", "flat"]).collect()
    assert (outlier_row.outlier_columns, outlier_row.is_outlier) == (["x"], True)
    assert null_row[2:] == (None, [], False)


def test_required_sample_size():
    assert (required_sample_size(0.03), required_sample_size(0.05)) == (278, 100)
