"""Training data must be partitioned according to the estimator's memory footprint."""

import pytest
from pyspark.ml.linalg import Vectors

from starlode.operators import classifiers, training
from starlode.operators.classifiers import TrainingSet, Hyperparameters, fit_classifier


def _capture_training_tasks(spark, monkeypatch, model_name, vectors, hyperparameters):
    partition_counts = []

    def training_layout_spy(*args):
        partitioned_df = training.training_layout(*args)
        partition_counts.append(partitioned_df.rdd.getNumPartitions())
        return partitioned_df.coalesce(1)

    monkeypatch.setattr(training, "MAX_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(classifiers, "training_layout", training_layout_spy)
    training_df = spark.createDataFrame(
        [(str(i), vector, i % 2) for i, vector in enumerate(vectors)],
        ["id", "features", "label"],
    )
    fit_classifier(
        model_name,
        TrainingSet(
            training_df.coalesce(1),
            dict.fromkeys((0, 1), len(vectors) // 2),
            tuning=hyperparameters,
        ),
    )
    return partition_counts[0]


@pytest.mark.parametrize(
    ("inputs", "trees"), [(500, 1), (2, 170)], ids=["many inputs", "many trees"]
)
def test_random_forest_memory_per_task_is_bounded(spark, monkeypatch, inputs, trees):
    vectors = [Vectors.sparse(inputs, {i % 2: 1.0}) for i in range(40)]
    assert (
        _capture_training_tasks(
            spark, monkeypatch, "forest", vectors, Hyperparameters(trees=trees)
        )
        >= 4
    )


def test_kernel_svm_partitions_are_sized_by_mapped_features(spark, monkeypatch):
    vectors = [Vectors.dense(3.0 * i, i % 2) for i in range(100)]
    assert (
        _capture_training_tasks(
            spark, monkeypatch, "kernel_svm", vectors, Hyperparameters()
        )
        >= 4
    )
