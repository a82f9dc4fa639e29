"""Brute-force reference implementations for checking the library's optimized algorithms."""

import numpy as np
import pytest


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def min_substring_edit_distance(query, text):
    starts = range(max(1, len(text) - len(query) + 1))
    return min(
        edit_distance(query, text[start : start + len(query)]) for start in starts
    )


def find_closest_matches(raw_query, values, threshold, k):
    """Return up to `k` matches within `threshold` as `(value, score)` pairs, best first."""
    query = (raw_query or "").strip().lower()
    if not query:
        return []
    scored = sorted(
        (
            min_substring_edit_distance(query, value.lower()) / len(query),
            len(value),
            value,
        )
        for value in values
    )
    return [(value, score) for score, _, value in scored[:k] if score <= threshold]


def solve_nonnegative_ridge(factors, scores, reg_param=0.1):
    """Solve non-negative ridge regression by coordinate descent."""
    factors = np.array(factors, dtype=float)
    gram = factors.T @ factors + reg_param * len(factors) * np.eye(factors.shape[1])
    rhs = factors.T @ np.array(scores, dtype=float)
    vector = np.zeros(factors.shape[1])
    while True:
        prev_vector = vector.copy()
        for i in range(len(vector)):
            vector[i] = max(0, vector[i] + (rhs[i] - gram[i] @ vector) / gram[i, i])
        if np.abs(vector - prev_vector).max() < 1e-9:
            return vector


def assert_top_k_by_dot_product(rows, user_vector, candidate_factors, k):
    """Assert that `rows` of `(rank, anime_id, rating, ...)` are the top `k` candidate anime."""
    scores = {
        anime_id: np.dot(user_vector, factors)
        for anime_id, factors in candidate_factors.items()
    }
    top_scores = sorted(scores.values(), reverse=True)[:k]
    assert [row[0] for row in rows] == list(range(1, len(top_scores) + 1))
    assert len({row[1] for row in rows}) == len(rows)
    assert [row[2] for row in rows] == pytest.approx(top_scores, abs=1e-4)
    assert [scores[row[1]] for row in rows] == pytest.approx(top_scores, abs=1e-4)


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def run_lloyd_kmeans(points, centroids, iterations=20):
    """Run Lloyd's algorithm and return each point's cluster label from the last iteration."""
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[labels == i].mean(axis=0) if i in labels else prev_centroid
            for i, prev_centroid in enumerate(centroids)
        ]
    return labels


def within_cluster_cost(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def best_kmeans_cost(points, k):
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    initializations = (rng.choice(unique_points, k, replace=False) for _ in range(10))
    return min(
        within_cluster_cost(points, run_lloyd_kmeans(points, centroids))
        for centroids in initializations
    )


def best_weighted_kmeans_cost(points, weights, k):
    """Return the lowest cost of ten k-means++ runs, treating `weights` as point frequencies."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids, sampling_weights = [], weights
        for _ in range(k):
            centroids.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points, centroids).min(
                axis=1
            )
        for _ in range(20):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                np.average(points, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        costs.append(weights @ squared_distances(points, centroids).min(axis=1))
    return min(costs)


def fraction_nearest_own_centroid(points, labels):
    unique_labels = np.unique(labels)
    centroids = [points[labels == label].mean(axis=0) for label in unique_labels]
    return np.mean(
        unique_labels[squared_distances(points, centroids).argmin(axis=1)] == labels
    )
