"""Brute-force reference implementations used to verify the operators."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def distances(left, right):
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def standardized(matrix, fit_matrix=None):
    fit_matrix = matrix if fit_matrix is None else fit_matrix
    std = fit_matrix.std(axis=0)
    return (matrix - fit_matrix.mean(axis=0)) / np.where(std > 1e-12, std, 1)


def itemsets(baskets, min_support, max_size):
    """Return the frequent itemsets in (items, weight) baskets with their weighted support counts."""
    counts = Counter()
    total = sum(weight for _, weight in baskets)
    for items, weight in baskets:
        for size in range(1, max_size + 1):
            counts.update(dict.fromkeys(combinations(items, size), weight))
    return {
        items: count
        for items, count in counts.items()
        if Fraction(count, total) >= Fraction(str(min_support))
    }


def silhouettes(matrix, clusters):
    """Return the silhouette coefficient of each point, using Euclidean distance."""
    cluster_ids, cluster_idx = np.unique(clusters, return_inverse=True)
    membership = cluster_idx[:, None] == np.arange(len(cluster_ids))
    sizes = membership.sum(axis=0)
    distance_sums = distances(matrix, matrix) @ membership
    intra = distance_sums[membership] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def dbscan(matrix, radius, min_neighbours):
    """Return each point's cluster and type (core, border or noise), numbering clusters by their first core point."""
    adjacency = distances(matrix, matrix) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    clusters = np.full(len(matrix), -1)
    for seed_point in np.flatnonzero(is_core):
        if clusters[seed_point] < 0:
            cluster_id = clusters.max() + 1
            stack = [seed_point]
            while stack:
                neighbours = np.flatnonzero(adjacency[stack.pop()] & (clusters < 0))
                clusters[neighbours] = cluster_id
                stack += list(neighbours[is_core[neighbours]])
    return (
        clusters.tolist(),
        np.where(is_core, "core", np.where(clusters < 0, "noise", "border")).tolist(),
    )


def ward_clusters(matrix, num_clusters):
    """Compute exact Ward linkage with the Lance-Williams update, stopping at ``num_clusters`` clusters."""
    costs = distances(matrix, matrix) ** 2
    sizes = np.ones(len(matrix))
    clusters = np.arange(len(matrix))
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(matrix) - num_clusters):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        weighted_costs = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = weighted_costs / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        clusters[clusters == b] = a
    return clusters


def sum_of_squares(matrix, clusters):
    groups = (matrix[np.asarray(clusters) == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2
