"""Full-covariance Gaussian mixture models, fitted by expectation-maximisation (EM) with one pass per iteration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clustermill.clustering.kmeans import fit_kmeans
from clustermill.kernels.arrays import column, matrix, to_arrow_table
from clustermill.kernels.distances import find_k_nearest
from clustermill.operators.points import PointSet, map_batches

TOLERANCE = 1e-3
MAX_ITERATIONS = 100
# Added to the covariance diagonal so that a component fitted to a few identical points keeps a finite density.
VARIANCE_FLOOR = 1e-6
# A component whose total responsibility is below this threshold keeps its previous mean and covariance.
MIN_COMPONENT_MASS = 1e-10


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture: weights (k), means (k, d), covariances (k, d) and the number of EM iterations run."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    n_iterations: int = 0

    SCHEMA = "label int, weight double, mean array<double>, covariance array<double>"

    @classmethod
    def around(cls, centres: np.ndarray) -> "Mixture":
        """Initialise a mixture at the given means, with uniform weights and identity covariances."""
        k, n_features = centres.shape
        return cls(np.full(k, 1 / k), centres, np.tile(np.eye(n_features), (k, 1, 1)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to one row per component, with each covariance flattened in row-major order."""
        k, n_features = self.means.shape
        covariances = self.covariances.reshape(k, n_features * n_features)
        labels = np.arange(k, dtype=np.int32)
        return spark.createDataFrame(
            to_arrow_table(
                label=labels,
                weight=self.weights,
                mean=self.means,
                covariance=covariances,
            )
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "Mixture":
        """Deserialise a mixture from the rows produced by :meth:`to_frame`."""
        table = table.sort_by("label")
        means = matrix(table, "mean")
        return cls(
            column(table, "weight"),
            means,
            matrix(table, "covariance").reshape(*means.shape, means.shape[1]),
        )

    @cached_property
    def _whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Each component's whitening matrix and its weighted log density at the mean."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, VARIANCE_FLOOR)
        with np.errstate(divide="ignore"):
            log_peaks = (
                np.log(self.weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
            )
        return eigenvectors / np.sqrt(variances)[:, None, :], log_peaks

    def memberships(
        self, vectors: np.ndarray, *, row_by_row: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's membership probabilities (responsibilities) and log density under the mixture.

        ``row_by_row`` is slower, but guarantees bitwise-identical results for identical vectors.
        """
        log_probs = np.empty((len(vectors), len(self.weights)))
        for i, (mean, whitener, log_peak) in enumerate(
            zip(self.means, *self._whitening)
        ):
            whitened = (
                ((vectors - mean)[:, None, :] @ whitener)[:, 0]
                if row_by_row
                else (vectors - mean) @ whitener
            )
            log_probs[:, i] = log_peak - np.square(whitened).sum(axis=1) / 2
        max_log_prob = log_probs.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_probs - max_log_prob)
        total = scaled_probs.sum(axis=1, keepdims=True)
        return scaled_probs / total, (max_log_prob + np.log(total))[:, 0]

    def updated(
        self,
        mass: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        n_iterations: int,
    ) -> "Mixture":
        """Apply the M-step, given responsibility-weighted moments about the current means."""
        means = self.means.copy()
        covariances = self.covariances.copy()
        for i in np.flatnonzero(mass >= MIN_COMPONENT_MASS):
            shift = first_moment[i] / mass[i]
            means[i] += shift
            covariances[i] = (
                second_moment[i] / mass[i]
                - np.outer(shift, shift)
                + VARIANCE_FLOOR * np.eye(len(shift))
            )
        return Mixture(mass / mass.sum(), means, covariances, n_iterations)


def fit_mixtures(
    points: PointSet,
    cluster_counts: Sequence[int],
    seed: int = 42,
    *,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Mixture]:
    """Fit one mixture per cluster count, using k-means initialisation."""
    with points.cached():
        initial = {
            k: Mixture.around(model.vectors)
            for k, model in fit_kmeans(points, cluster_counts, seed).items()
        }
        if points.count == 0:
            return initial
        initial = {
            k: mixture
            for k, (mixture, _) in _em_step(
                points, initial, 0, by_nearest_mean=True
            ).items()
        }
        return refine_mixtures(points, initial, max_iterations, tolerance)


def refine_mixtures(
    points: PointSet,
    mixtures: Mapping[int, Mixture],
    max_iterations: int,
    tolerance: float = 0,
) -> dict[int, Mixture]:
    """Run EM until each mean log-likelihood changes by less than ``tolerance``. All mixtures share each data pass."""
    results = dict(mixtures)
    log_likelihoods = dict.fromkeys(results, -np.inf) if points.count else {}
    with points.cached():
        for iteration in range(1, max_iterations + 1):
            if not log_likelihoods:
                break
            for key, (updated, log_likelihood) in _em_step(
                points, {key: results[key] for key in log_likelihoods}, iteration
            ).items():
                if abs(log_likelihood - log_likelihoods[key]) < tolerance:
                    del log_likelihoods[key]
                else:
                    results[key], log_likelihoods[key] = updated, log_likelihood
    return results


def _em_step(
    points: PointSet,
    mixtures: Mapping[int, Mixture],
    iteration: int,
    *,
    by_nearest_mean: bool = False,
) -> dict[int, tuple[Mixture, float]]:
    """Run one EM iteration and return each updated mixture with its mean log-likelihood before the update."""
    models = list(mixtures.values())

    def compute_moments(batch: pa.RecordBatch):
        vectors = matrix(batch)
        for model in models:
            if by_nearest_mean:
                responsibilities = np.eye(len(model.means))[
                    find_k_nearest(vectors, model.means)[1]
                ]
                log_densities = np.zeros(1)
            else:
                responsibilities, log_densities = model.memberships(vectors)
            first_moment = np.zeros_like(model.means)
            second_moment = np.zeros_like(model.covariances)
            for i, mean in enumerate(model.means):
                # Skip negligible responsibilities: they do not affect the sums, and arithmetic on them is very slow.
                is_significant = responsibilities[:, i] > 1e-60
                sqrt_weights = np.sqrt(responsibilities[is_significant, i])
                weighted = (vectors[is_significant] - mean) * sqrt_weights[:, None]
                first_moment[i] = sqrt_weights @ weighted
                second_moment[i] = weighted.T @ weighted
            yield from (
                responsibilities.sum(axis=0),
                first_moment,
                second_moment,
                log_densities.sum(),
            )

    shapes = [
        shape
        for m in models
        for shape in (m.weights.shape, m.means.shape, m.covariances.shape, ())
    ]
    totals = points.sum(compute_moments, *shapes)
    return {
        key: (
            model.updated(*totals[4 * i : 4 * i + 3], iteration),
            float(totals[4 * i + 3]) / points.count,
        )
        for i, (key, model) in enumerate(mixtures.items())
    }


def memberships(points: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Return one row (n_clusters, row_id, label, probabilities, log_density) per mixture and dense point."""
    mixtures = dict(mixtures)

    def score_batch(batch: pa.RecordBatch):
        for n_clusters, mixture in mixtures.items():
            probabilities, log_densities = mixture.memberships(
                matrix(batch), row_by_row=True
            )
            yield to_arrow_table(
                n_clusters=np.full(len(log_densities), n_clusters, np.int32),
                row_id=batch.column("row_id"),
                label=probabilities.argmax(axis=1).astype(np.int32),
                probabilities=probabilities,
                log_density=log_densities,
            )

    schema = "n_clusters int, row_id bigint, label int, probabilities array<double>, log_density double"
    return map_batches(points.select("row_id", "x"), score_batch, schema)
