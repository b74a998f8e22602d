"""Feed-forward network training by mini-batch descent with parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch, every task runs many Adam steps on its partition, and Spark averages the tasks' weights. More rows give
more steps per epoch, whereas a full-batch method reads all rows for every step. Weights use MLlib's layout: for each
layer, an inputs-by-units matrix followed by the biases. Hidden units use sigmoid and the two outputs use softmax.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row

from starlode.operators.matrices import as_matrix
from starlode.session import materialize

_BATCH_SIZE = 256
_LEARNING_RATE = 0.005
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_TOLERANCE = 1e-6
_TASKS_PER_MERGE = 32


def _unpack_layers(
    weights: np.ndarray, layer_sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's weight matrix and biases."""
    ends = np.cumsum(
        [(inputs + 1) * units for inputs, units in itertools.pairwise(layer_sizes)]
    )
    parts = (
        part.reshape(-1, units)
        for part, units in zip(np.split(weights, ends[:-1]), layer_sizes[1:])
    )
    return [(part[:-1], part[-1]) for part in parts]


def _initial_weights(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    rng, parts = np.random.default_rng(seed), []
    for layer, (inputs, units) in enumerate(itertools.pairwise(layer_sizes)):
        matrix = rng.normal(0, (2 / (inputs + units)) ** 0.5, (inputs, units))
        # Sigmoid activations start near 0.5, so initialize the next layer's biases to cancel that offset.
        parts += [matrix.ravel(), -matrix.sum(axis=0) / 2 if layer else np.zeros(units)]
    return np.concatenate(parts)


def _forward(
    layers: list, batch: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Return each layer's input, the probability errors and the total loss. The batch's last column is the label."""
    activations = [batch[:, :-1]]
    labels = batch[:, -1]
    for matrix, biases in layers[:-1]:
        activations.append(
            0.5 + 0.5 * np.tanh(0.5 * (activations[-1] @ matrix + biases))
        )
    outputs = activations[-1] @ layers[-1][0] + layers[-1][1]
    logits = outputs[:, 1] - outputs[:, 0]
    return (
        activations,
        0.5 + 0.5 * np.tanh(0.5 * logits) - labels,
        float((np.logaddexp(0, logits) - labels * logits).sum()),
    )


def _backward(
    layers: list, activations: list[np.ndarray], errors: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean loss by backpropagation."""
    delta = np.column_stack([-errors, errors]) / len(errors)
    gradients = []
    for layer in reversed(range(len(layers))):
        gradients += [delta.sum(axis=0), (activations[layer].T @ delta).ravel()]
        if layer:
            delta = (
                (delta @ layers[layer][0].T)
                * activations[layer]
                * (1 - activations[layer])
            )
    return np.concatenate(gradients[::-1])


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into binary blocks that each epoch can read without per-row conversion."""
    for batch in batches:
        rows = np.column_stack(
            [as_matrix(batch["vector"]), batch["label"].to_numpy()]
        ).astype(np.float32)
        val_mask = batch["held_back"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "examples": [rows[~val_mask].tobytes()],
                "held_back": [rows[val_mask].tobytes()],
            }
        )


def _run_epoch(
    blocks: RDD, layer_sizes: Sequence[int], initial_state: np.ndarray, seed: int
) -> tuple[np.ndarray, float, float]:
    """Run one epoch and return the updated state, the training loss and the validation loss before the update.

    The state holds the weights and Adam's two moment estimates.
    """
    broadcast_state = blocks.context.broadcast(initial_state.astype(np.float32))

    def train_partition(partition: Iterable[Row]) -> Iterator[np.ndarray]:
        state = broadcast_state.value.copy()
        rng = np.random.default_rng(seed)
        weights, first_moment, second_moment = state
        initial_layers = _unpack_layers(broadcast_state.value[0], layer_sizes)
        layers = _unpack_layers(weights, layer_sizes)
        is_first_epoch = not second_moment.any()
        steps = 0
        totals = np.zeros(4)
        for block in partition:
            train_rows, val_rows = (
                np.frombuffer(part, np.float32).reshape(-1, layer_sizes[0] + 1)
                for part in block
            )
            totals[2:] += len(val_rows), _forward(initial_layers, val_rows)[2]
            order = rng.permutation(len(train_rows))
            for start in range(0, len(order), _BATCH_SIZE):
                activations, errors, loss = _forward(
                    layers, train_rows[order[start : start + _BATCH_SIZE]]
                )
                gradient = _backward(layers, activations, errors) * (
                    len(errors) / _BATCH_SIZE
                )
                first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETA2) * (
                    gradient * gradient + 1e-16 - second_moment
                )
                steps += 1
                bias_correction = (
                    (1 - _ADAM_BETA2**steps) ** 0.5 / (1 - _ADAM_BETA1**steps)
                    if is_first_epoch
                    else 1
                )
                weights -= (
                    _LEARNING_RATE
                    * bias_correction
                    * first_moment
                    / np.sqrt(second_moment)
                )
                totals[:2] += len(errors), loss
        yield np.concatenate([totals, totals[0] * state.ravel()])

    sums = blocks.mapPartitions(train_partition).treeReduce(
        add, 1 if blocks.getNumPartitions() <= _TASKS_PER_MERGE else 2
    )
    broadcast_state.destroy()
    num_train, loss, num_val, val_loss = sums[:4].tolist()
    return (
        sums[4:].reshape(initial_state.shape) / num_train,
        loss / num_train,
        val_loss / num_val if num_val else loss / num_train,
    )


def fit_network(
    df: DataFrame,
    hidden_layers: Sequence[int],
    max_epochs: int,
    patience: int,
    seed: int,
) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Train a network and return the model with the best validation loss, plus the training loss per epoch.

    ``df`` must be materialized and have ``features`` and a 0/1 ``label``. Rows flagged ``held_back`` form the
    validation set. Training stops after ``max_epochs``, or after ``patience`` epochs without a lower validation loss.
    """
    layer_sizes = [df.first().features.size, *hidden_layers, 2]
    seed = seed % 2**32
    dense_df = df.select(
        vector_to_array("features", "float32").alias("vector"), "label", "held_back"
    )
    blocks = materialize(
        dense_df.mapInArrow(_pack_batches, "examples binary, held_back binary")
    ).rdd
    best_weights = _initial_weights(layer_sizes, seed)
    state = np.stack([best_weights, 0 * best_weights, 0 * best_weights])
    losses = []
    best_loss = np.inf
    best_epoch = 0
    for epoch in range(max_epochs):
        next_state, loss, val_loss = _run_epoch(
            blocks, layer_sizes, state, seed + epoch
        )
        losses.append(loss)
        if val_loss < best_loss - _TOLERANCE:
            # Never select the initial weights, since they are untrained.
            best_loss = val_loss
            best_epoch = epoch
            best_weights = (state if epoch else next_state)[0]
        if epoch - best_epoch >= patience:
            break
        state = next_state
    # With maxIter=0, MLlib only wraps the weights in a model that scores in the JVM and can be saved.
    classifier = MultilayerPerceptronClassifier(
        layers=layer_sizes, maxIter=0, initialWeights=Vectors.dense(best_weights)
    )
    return classifier.fit(df.limit(1)), losses
