"""NumPy reference implementations used to verify the Spark algorithms."""

import numpy as np


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_rows, n_points)``."""
    return np.stack([((rows - point) ** 2).sum(axis=1) for point in points], axis=1)


def share_at_nearest_mean(rows: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of rows that are at least as close to their own cluster's mean as to any other."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        rows, [rows[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    return (
        distances[np.arange(len(rows)), cluster_indices] <= distances.min(axis=1)
    ).mean()


def silhouettes(
    rows: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    """Compute each row's silhouette coefficient from its summed distances to the rows of each cluster."""
    one_hot = (labels[:, None] == np.unique(labels)).astype(float)
    rows, sizes = rows - rows.mean(axis=0), one_hot.sum(axis=0)
    sq_norms = (rows**2).sum(axis=1)
    if squared:
        distance_sums = (
            np.outer(sq_norms, sizes)
            + sq_norms @ one_hot
            - 2 * rows @ (rows.T @ one_hot)
        )
    else:
        blocks = np.array_split(np.arange(len(rows)), 1 + len(rows) // 50)
        distance_sums = np.vstack(
            [
                np.sqrt(abs(sq_norms[b, None] + sq_norms - 2 * rows[b] @ rows.T))
                @ one_hot
                for b in blocks
            ]
        )
    own_cluster_size = one_hot @ sizes
    a = (distance_sums * one_hot).sum(axis=1) / np.maximum(own_cluster_size - 1, 1)
    b = np.where(one_hot, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(own_cluster_size > 1, (b - a) / np.maximum(a, b), 0)


def lloyd_kmeans(
    rows: np.ndarray, centers: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's k-means and return the final centers and the cluster sizes from the last iteration."""
    for _ in range(iterations):
        nearest = squared_distances(rows, centers).argmin(axis=1)
        centers = np.array(
            [
                rows[nearest == c].mean(axis=0) if c in nearest else center
                for c, center in enumerate(centers)
            ]
        )
    return centers, np.bincount(nearest, minlength=len(centers))


def estimate_gaussian_components(
    rows: np.ndarray, responsibilities: np.ndarray
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Estimate a weight, mean and regularized covariance from each column of responsibilities (M-step)."""
    regularization = 1e-6 * np.eye(rows.shape[1])
    return [
        (
            weights.mean(),
            np.average(rows, axis=0, weights=weights),
            np.cov(rows.T, aweights=weights, bias=True) + regularization,
        )
        for weights in responsibilities.T
    ]


def mixture_responsibilities(
    rows: np.ndarray, components: list
) -> tuple[np.ndarray, float]:
    """Return each row's component responsibilities and the mean log-likelihood (E-step)."""
    log_probs = []
    for weight, mean, covariance in components:
        sq_mahalanobis = (
            (rows - mean).T * np.linalg.solve(covariance, (rows - mean).T)
        ).sum(axis=0)
        log_probs.append(
            np.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + sq_mahalanobis) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_likelihoods).T, log_likelihoods.mean()


def bayes_predictions(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Predict the class of each test row using multinomial naive Bayes with add-one smoothing."""
    classes, class_counts = np.unique(labels, return_counts=True)
    sums = np.array([train[labels == label].sum(axis=0) + 1 for label in classes])
    scores = (
        np.log((class_counts + 1) / (class_counts + 1).sum())
        + test @ np.log(sums / sums.sum(axis=1, keepdims=True)).T
    )
    return classes[scores.argmax(axis=1)]
