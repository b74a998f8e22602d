"""Tests comparing random forest feature importances with MLlib's."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starlode.operators import importances
from starlode.operators.kmeans import Segmentation
from starlode.plans import segments
from tests.builders import make_points_df


@pytest.fixture(scope="module")
def points(spark):
    matrix = np.random.default_rng(0).normal(size=(2_000, 5)) * [1, 1, 1, 1, 0]
    label = F.expr("IF(vector[2] > 1, 2, int(2 * vector[0] + vector[1] > 0))")
    return make_points_df(spark, matrix).withColumn("label", label)


@pytest.fixture(scope="module")
def expected(points):
    train_df = points.withColumn("features", array_to_vector(F.col("vector"))).coalesce(
        1
    )
    return (
        RandomForestClassifier(numTrees=50, maxDepth=30, seed=1)
        .fit(train_df)
        .featureImportances.toArray()
    )


@pytest.mark.parametrize(
    "subtree_rows",
    [10_000, 900],
    ids=["whole trees in tasks", "large nodes split first"],
)
def test_importances_match_mllib_random_forest(
    monkeypatch, points, expected, subtree_rows
):
    monkeypatch.setattr(importances, "MAX_SUBTREE_ROWS", subtree_rows)
    actual = importances.forest_importances(points, 3, 50, 30, 1)
    assert actual == pytest.approx(expected, abs=0.015)
    assert (sum(actual), actual[-1]) == (pytest.approx(1), 0)


def test_spark_job_count_does_not_grow_with_tree_depth(spark, points):
    sc = spark.sparkContext
    segmentation = Segmentation(points.withColumnRenamed("label", "cluster"), 3, [])

    def count_jobs(depth):
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        segments._forest_importances(segmentation, 10, depth, 1)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert count_jobs(30) <= count_jobs(2) + 1
