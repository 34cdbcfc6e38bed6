"""Gaussian mixtures with full covariances, fitted by expectation-maximization (EM).

Each iteration is one distributed sum over the rows, which are packed once. MLlib's estimator is not used,
for three reasons. It adds machine epsilon to every density, and on a dozen unscaled features nearly all
densities are smaller than that, so the components never separate. It cannot be initialized from given
groups. And without a native LAPACK, concurrent tasks race to initialize the Java one and corrupt its constants.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from patronlens.functions.sql_text import identifier
from patronlens.operators.batch_sums import PackedRows, Rows, packed
from patronlens.operators.moments import (
    Moments,
    WeightFunction,
    group_moments,
    weighted_moments,
)
from patronlens.operators.rows import select_columns
from patronlens.runtime.small_tables import create_local_dataframe

# Added to every variance, so that a component with a constant feature still has a valid density.
VARIANCE_FLOOR = 1e-6

# A fit has converged once an iteration improves the log-likelihood per row by less than this.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """The id, weight, mean and covariance of each component, in the original feature units."""

    features: Sequence[str]
    ids: Sequence[int]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(
        cls, features: Sequence[str], ids: Sequence[int], moments: Moments
    ) -> "Mixture":
        """Build a mixture from the weighted moments of its components."""
        covariances = moments.covariances + VARIANCE_FLOOR * np.eye(len(features))
        return cls(
            features,
            ids,
            moments.sizes / moments.sizes.sum(),
            moments.means,
            covariances,
        )

    def weigher(self) -> WeightFunction:
        """Return a function that computes a batch's responsibilities (components x rows) and total log-likelihood."""
        # Decompose correlations rather than covariances, so that one huge variance cannot dominate numerically.
        scales = np.sqrt(
            np.diagonal(self.covariances, axis1=1, axis2=2).clip(min=VARIANCE_FLOOR)
        )
        eigvals, eigvecs = np.linalg.eigh(
            self.covariances / scales[:, :, None] / scales[:, None, :]
        )
        eigvals = eigvals.clip(min=np.finfo(float).eps)
        whitening_matrices = eigvecs / scales[:, :, None] / np.sqrt(eigvals)[:, None, :]
        means = self.means
        with np.errstate(divide="ignore"):
            log_coeffs = (
                np.log(self.weights)
                - np.log(2 * np.pi * eigvals * scales**2).sum(axis=1) / 2
            )

        def e_step(batch: np.ndarray) -> tuple[np.ndarray, float]:
            whitened = (
                w.T @ (batch - mean).T
                for mean, w in zip(means, whitening_matrices, strict=True)
            )
            log_densities = (
                log_coeffs[:, None]
                - np.array([(z * z).sum(axis=0) for z in whitened]) / 2
            )
            max_log_density = log_densities.max(axis=0)
            ratios = np.exp(log_densities - max_log_density)
            return (
                ratios / ratios.sum(axis=0),
                (max_log_density + np.log(ratios.sum(axis=0))).sum(),
            )

        return e_step

    def update(self, df: Rows) -> tuple["Mixture", float]:
        """Run one EM iteration and return the updated mixture and the current one's log-likelihood per row."""
        moments, log_likelihood = weighted_moments(
            df, self.features, self.means, self.weigher()
        )
        return (
            Mixture.from_moments(self.features, self.ids, moments),
            log_likelihood / moments.sizes.sum(),
        )

    def split_widest(self, scales: np.ndarray) -> "Mixture":
        """Split the component with the largest weighted principal-axis variance in two along that axis.

        Variances are compared after dividing the features by ``scales``.
        """
        eigvals, eigvecs = np.linalg.eigh(self.covariances / np.outer(scales, scales))
        split_index = np.argmax(self.weights * eigvals[:, -1])
        # Offset of each half's mean from the original mean (the mean of a half-normal distribution).
        shift = (
            eigvecs[split_index, :, -1]
            * scales
            * np.sqrt(2 / np.pi * eigvals[split_index, -1])
        )

        parents = [*range(len(self.ids)), split_index]
        children = [split_index, -1]
        weights = self.weights[parents]
        means = self.means[parents]
        covariances = self.covariances[parents]
        weights[children] /= 2
        means[children] += [-shift, shift]
        covariances[children] -= np.outer(shift, shift)
        return Mixture(self.features, range(len(parents)), weights, means, covariances)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the most likely component (the first on ties), and each ``probability_<id>``."""
        e_step = self.weigher()
        prob_cols = [f"probability_{component}" for component in self.ids]
        ids = np.array(self.ids, dtype=np.int32)

        @pandas_udf(
            ", ".join(["cluster int", *(f"`{name}` double" for name in prob_cols)])
        )
        def predict_batch(batch: pd.DataFrame) -> pd.DataFrame:
            probs, _ = e_step(batch.to_numpy(dtype=float))
            return pd.DataFrame(
                {
                    "cluster": ids[probs.argmax(axis=0)],
                    **dict(zip(prob_cols, probs, strict=True)),
                }
            )

        scored = df.withColumn(
            "_memberships", predict_batch(struct(*map(identifier, self.features)))
        )
        return scored.select(*df.columns, "_memberships.*")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``weight``, ``mean_a`` and ``covariance`` for each component and ordered pair of features."""
        rows = [
            (
                component,
                name_a,
                name_b,
                self.weights[c],
                self.means[c, a],
                self.covariances[c, a, b],
            )
            for c, component in enumerate(self.ids)
            for a, name_a in enumerate(self.features)
            for b, name_b in enumerate(self.features)
        ]
        pair_ddl = "feature_a string, feature_b string"
        return create_local_dataframe(
            spark,
            rows,
            f"component int, {pair_ddl}, weight double, mean_a double, covariance double",
        )


def gaussian_mixture(
    df: DataFrame, features: Sequence[str], k: int = 2, max_iterations: int = 100
) -> Mixture:
    """Fit ``k`` components by maximum likelihood, numbered from 0 in order of the sum of their means.

    The fit starts from a single Gaussian and splits one component at a time, running EM after each split.
    This needs no seed and, unlike random initialization, cannot start with a component on a single outlier.
    Each stage runs up to ``max_iterations`` iterations. A warning is issued if the last does not converge.
    """
    if (first_row := select_columns(df, features).first()) is None:
        raise ValueError("A mixture needs rows")
    with packed(df, features) as rows:
        mixture = _grow_mixture(rows, np.array([first_row], float), k, max_iterations)
    order = np.argsort(mixture.means.sum(axis=1), kind="stable")
    return Mixture(
        features,
        mixture.ids,
        mixture.weights[order],
        mixture.means[order],
        mixture.covariances[order],
    )


def fit_mixture_from_groups(
    df: DataFrame, features: Sequence[str], group_col: str, iterations: int = 10
) -> tuple[Mixture, float | None]:
    """Initialize one component per value of ``group_col`` and run a fixed number of EM iterations.

    The fit is deterministic. Returns the final mixture and its log-likelihood per row.
    """
    mixture = Mixture.from_moments(features, *group_moments(df, features, group_col))
    if not mixture.ids:
        return mixture, None
    for _ in range(iterations):
        mixture, _ = mixture.update(df)
    return mixture, mixture.update(df)[1]


def _grow_mixture(
    rows: PackedRows, center: np.ndarray, k: int, max_iterations: int
) -> Mixture:
    moments, _ = weighted_moments(
        rows, rows.cols, center, lambda batch: (np.ones((1, len(batch))), 0)
    )
    mixture = Mixture.from_moments(rows.cols, range(1), moments)
    scales = np.sqrt(np.diag(mixture.covariances[0]))

    while len(mixture.ids) < k:
        mixture = mixture.split_widest(scales)
        prev_log_likelihood = -np.inf
        for _ in range(max_iterations):
            mixture, log_likelihood = mixture.update(rows)
            if log_likelihood - prev_log_likelihood < _TOLERANCE:
                break
            prev_log_likelihood = log_likelihood
        else:
            if len(mixture.ids) == k:
                warnings.warn(
                    f"The mixture did not converge in {max_iterations} updates",
                    RuntimeWarning,
                    stacklevel=3,
                )
    return mixture
