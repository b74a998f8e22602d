"""Tests for mini-batch training of the multilayer perceptron (MLP)."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starlode.operators import network
from starlode.operators.classifiers import TrainingSet, Hyperparameters, fit_classifier
from starlode.session import materialize


def test_mlp_converges_in_few_epochs_on_large_dataset(spark):
    df = spark.range(0, 45_000, numPartitions=3).selectExpr(
        "string(id) AS id", "array(randn(1), randn(2)) AS v"
    )
    label = F.expr("int(v[0] * v[0] + v[1] > 0.7) AS label")
    df = materialize(
        df.select("id", array_to_vector(F.col("v")).alias("features"), label)
    )
    class_sizes = dict(df.groupBy("label").count().collect())
    classifier = fit_classifier(
        "mlp", TrainingSet(df, class_sizes, tuning=Hyperparameters(network_passes=6))
    )
    assert classifier.model.getLayers() == [2, 128, 64, 32, 2]
    assert (
        classifier.score(df)
        .selectExpr("avg(int(int(probability > 0.5) = label))")
        .first()[0]
        > 0.95
    )
    assert len(classifier.losses) == 6


def test_log_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 4, 3, 2]
    batch = np.column_stack([rng.normal(size=(9, 3)), np.arange(9) % 2])
    weights = rng.normal(size=39)

    def mean_loss(params):
        return network._forward(network._unpack_layers(params, layer_sizes), batch)[
            2
        ] / len(batch)

    layers = network._unpack_layers(weights, layer_sizes)
    numerical_gradient = [
        (mean_loss(weights + step) - mean_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network._backward(
        layers, *network._forward(layers, batch)[:2]
    ) == pytest.approx(numerical_gradient, abs=1e-7)
