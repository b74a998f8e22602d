"""Tests for the peak memory a single task needs to embed one cell."""

import tracemalloc

import numpy as np

from starlode.operators import neighbour_map


def test_embedding_peak_memory_is_about_three_float32_values_per_pair():
    points = np.random.default_rng(0).normal(size=(1_000, 5))
    tracemalloc.start()
    embedding = neighbour_map._embed(points, 35, 2, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.isfinite(embedding).all()
    assert peak_bytes < 15 * len(points) ** 2
