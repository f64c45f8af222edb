"""In-memory reference implementations of textbook statistics, used to validate the distributed versions."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np


def average_ranks(values: Sequence[float]) -> np.ndarray:
    """Return 1-based ranks, assigning tied values their average rank."""
    sorted_values = np.sort(values)
    return (
        np.searchsorted(sorted_values, values, "left")
        + np.searchsorted(sorted_values, values, "right")
        + 1
    ) / 2


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-square probability, using the finite series for integer degrees of freedom."""
    half_stat, is_odd = statistic / 2, dof % 2
    if half_stat == 0:
        return 1.0
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return series + is_odd * math.erfc(math.sqrt(half_stat))


def correlation_p_value(rho: float, n: int) -> float:
    """Return the two-sided p-value by integrating Student's t density with the substitution rho = sin(angle)."""

    def integrate_tail(start_angle: float) -> float:
        angles = np.linspace(start_angle, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    return integrate_tail(math.asin(abs(rho))) / integrate_tail(0)


def spearman(pairs: Sequence[tuple[float, float]]) -> dict:
    """Compute Spearman's rho (the Pearson correlation of the ranks) and its p-value."""
    rho = np.corrcoef([average_ranks(column) for column in zip(*pairs)])[0, 1]
    return {
        "n": len(pairs),
        "rho": rho,
        "p_value": correlation_p_value(rho, len(pairs)),
    }


def kruskal_wallis(observations: Sequence[tuple[str, float]]) -> dict:
    """Run the Kruskal-Wallis H test using rank sums, with tie correction."""
    labels, values = map(np.array, zip(*observations))
    ranks = average_ranks(values)
    n = len(values)
    k = len(set(labels))
    rank_sum_term = sum(
        ranks[labels == label].sum() ** 2 / (labels == label).sum()
        for label in set(labels)
    )
    h = (12 / (n * (n + 1)) * rank_sum_term - 3 * (n + 1)) / (
        1 - _tie_correction_term(values) / (n**3 - n)
    )
    p_value = chi_square_p_value(h, k - 1)
    return {
        "group_count": k,
        "n": n,
        "statistic": h,
        "p_value": p_value,
        "epsilon_squared": (h - k + 1) / (n - k),
    }


def mann_whitney(sample_x: Sequence[float], sample_y: Sequence[float]) -> dict:
    """Compute U by pairwise comparison and its normal-approximation p-value with tie and continuity corrections."""
    u = sum((x > y) + (x == y) / 2 for x in sample_x for y in sample_y)
    n_pairs = len(sample_x) * len(sample_y)
    n = len(sample_x) + len(sample_y)
    variance = (
        n_pairs
        / 12
        * (n + 1 - _tie_correction_term([*sample_x, *sample_y]) / (n * (n - 1)))
    )
    return {
        "statistic": u,
        "p_value": min(
            1.0, math.erfc((abs(u - n_pairs / 2) - 0.5) / math.sqrt(2 * variance))
        ),
    }


def chi_square(observations: Sequence[tuple[str, bool]]) -> dict:
    """Run Pearson's chi-square test on the full contingency table, with Yates's correction for 2x2 tables."""
    counts = Counter(observations)
    observed = np.array(
        [
            [counts[label, flag] for flag in (False, True)]
            for label in {label for label, _ in counts}
        ]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(observations)
    dof = len(observed) - 1
    statistic = (
        np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
    ).sum()
    return {
        "n": len(observations),
        "statistic": statistic,
        "degrees_of_freedom": dof,
        "p_value": chi_square_p_value(statistic, dof),
        "cramers_v": math.sqrt(statistic / len(observations)),
        "min_expected_count": expected.min(),
        "expected_counts_ge_5": bool(expected.min() >= 5),
    }


def regression_metrics(actual: Sequence[float], predicted: Sequence[float]) -> dict:
    """Compute standard regression metrics, with error defined as predicted minus actual."""
    errors = np.subtract(predicted, actual)
    return {
        "mae": abs(errors).mean(),
        "rmse": math.sqrt((errors**2).mean()),
        "r2": 1 - (errors**2).mean() / np.var(actual) if len(set(actual)) > 1 else None,
        "mean_error": errors.mean(),
        "p90_absolute_error": np.percentile(abs(errors), 90),
    }


def silhouette_score(points: np.ndarray, labels: np.ndarray, stride: int = 1) -> float:
    """Return the mean silhouette coefficient of every `stride`-th point, using distances to all points."""
    scores, unique_labels = [], set(labels)
    for point, label in zip(points[::stride], labels[::stride]):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in unique_labels - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist)
            if n_other_members
            else 0.0
        )
    return float(np.mean(scores))


def fit_k_means(points: np.ndarray, k: int, n_init: int) -> tuple[float, np.ndarray]:
    """Return the inertia and labels of the best of `n_init` runs of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> tuple[float, np.ndarray]:
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels, previous_labels = squared_distances(centroids).argmin(axis=1), None
        while not np.array_equal(labels, previous_labels):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            labels, previous_labels = (
                squared_distances(centroids).argmin(axis=1),
                labels,
            )
        return squared_distances(centroids).min(axis=1).sum(), labels

    return min((fit_once() for _ in range(n_init)), key=lambda fit: fit[0])


def _tie_correction_term(values: Sequence[float]) -> int:
    return sum(tie_count**3 - tie_count for tie_count in Counter(values).values())
