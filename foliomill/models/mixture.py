"""Gaussian mixtures fitted by expectation-maximisation (EM), with one Spark pass per iteration.

MLlib's GaussianMixture does not support a single component and fails when a component collapses
onto identical points, such as dormant accounts. This implementation applies a variance floor and
fits all candidate component counts in the same pass over the data.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, desc, log1p, posexplode, rand, try_divide

# Tasks run code from this module. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum variance of a component in any direction, in standardised units.
MIN_VARIANCE = 1e-3
# A fit has converged when an iteration improves the log-likelihood per point by less than this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000
# Number of k-means|| sampling passes over the data, and the number of seeds sampled per pass.
SEEDING_PASSES = 3
SEEDS_PER_PASS = 32
INITIAL_VARIANCE = 0.25


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters: weights (k), means (k, d) and full covariances (k, d, d)."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def n_parameters(self) -> int:
        k, d = self.means.shape
        return k * (1 + d + d * (d + 1) // 2) - 1

    def whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix ``W`` and log constant ``c``.

        The component's weighted log density is ``c - |W (x - mean)|^2 / 2``.
        """
        cholesky_factors = np.linalg.cholesky(self.covariances)
        log_normalizer = np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2) * np.sqrt(2 * np.pi)
        ).sum(axis=1)
        return np.linalg.inv(cholesky_factors), np.log(self.weights) - log_normalizer

    def expectation(self, points: np.ndarray) -> np.ndarray:
        """Run the E-step and return sufficient statistics that can be summed across batches.

        The result holds the log-likelihood followed by each component's moments: the outer
        products of ``(1, x)``, weighted by responsibility.
        """
        log_densities = np.array(
            [
                constant - 0.5 * np.square(matrix @ (points - mean).T).sum(axis=0)
                for matrix, constant, mean in zip(*self.whitening(), self.means)
            ]
        )
        max_log_density = log_densities.max(axis=0)
        densities = np.exp(log_densities - max_log_density)
        totals = densities.sum(axis=0)
        augmented = np.column_stack([np.ones(len(points)), points])
        outer_products = (augmented[:, :, None] * augmented[:, None, :]).reshape(
            len(points), -1
        )
        return np.append(
            (max_log_density + np.log(totals)).sum(),
            (densities / totals) @ outer_products,
        )

    def maximization(self, stats: np.ndarray) -> "Mixture":
        """Run the M-step on the ``expectation`` statistics summed over all points."""
        k, d = self.means.shape
        moments = stats[1:].reshape(k, d + 1, d + 1)
        soft_counts = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
        means = moments[:, 0, 1:] / soft_counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / soft_counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        eigvals, eigvecs = np.linalg.eigh(covariances)
        floored_covariances = (
            eigvecs
            * np.maximum(eigvals, MIN_VARIANCE)[:, None, :]
            @ eigvecs.transpose(0, 2, 1)
        )
        return Mixture(soft_counts / soft_counts.sum(), means, floored_covariances)


def fit_mixtures(
    points: DataFrame, component_counts: Sequence[int], seed: int
) -> list[tuple[Mixture, float]]:
    """Fit one mixture per component count and return each with its log-likelihood."""
    if not component_counts:
        return []
    centroids = _choose_initial_centroids(points, max(component_counts), seed)
    initial_cov = INITIAL_VARIANCE * np.eye(len(points.columns))
    unconverged = {
        k: Mixture(np.full(k, 1 / k), centroids[:k], np.array([initial_cov] * k))
        for k in component_counts
    }
    min_improvement = TOLERANCE * points.count()

    fitted: dict[int, tuple[Mixture, float]] = {}
    for _ in range(MAX_ITERATIONS):
        for k, stats in _run_e_step(points, unconverged).items():
            mixture = unconverged.pop(k)
            log_likelihood = float(stats[0])
            if k not in fitted or log_likelihood - fitted[k][1] >= min_improvement:
                unconverged[k] = mixture.maximization(stats)
            fitted[k] = mixture, log_likelihood
        if not unconverged:
            return [fitted[k] for k in component_counts]
    raise ArithmeticError(
        f"Mixtures of sizes {list(unconverged)} did not settle in {MAX_ITERATIONS} steps"
    )


def _choose_initial_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Greedily select ``k`` centroids to minimise total squared distance to the nearest one.

    Candidates come from k-means|| (Bahmani et al., 2012): seeds are sampled from all points,
    weighted by squared distance to the existing seeds, and each point is then assigned to its
    nearest seed. Candidates are weighted by cluster size, so identical accounts all count.
    """
    seeds = np.zeros((1, len(points.columns)))
    for pass_index in range(SEEDING_PASSES):
        priority = try_divide("distance", -log1p(-rand(seed + pass_index)))
        prioritized_df = _with_nearest_seed(points, seeds).withColumn(
            "priority", priority
        )
        sampled_df = (
            prioritized_df.orderBy(desc("priority"))
            .limit(SEEDS_PER_PASS)
            .select(*points.columns)
        )
        seeds = np.vstack([seeds, sampled_df.collect()])
    clusters = _with_nearest_seed(points, seeds).groupBy("nearest")
    summary = np.array(
        sorted(clusters.agg(count("*"), *map(avg, points.columns)).collect())
    )
    cluster_sizes = summary[:, 1]
    candidates = summary[:, 2:]
    distances = np.linalg.norm(candidates[:, None] - candidates[None, :], axis=2)
    min_distances = np.full(len(candidates), np.inf)
    selected = []
    for _ in range(k):
        selected.append(
            (np.square(np.minimum(distances, min_distances)) @ cluster_sizes).argmin()
        )
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]


def _with_nearest_seed(points: DataFrame, seeds: np.ndarray) -> DataFrame:
    """Add the index of the ``nearest`` seed and the squared ``distance`` to it."""

    def assign_nearest_seed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squared_distances = np.square(
                np.column_stack(batch.columns)[:, None] - seeds
            ).sum(axis=2)
            assigned = batch.append_column("nearest", squared_distances.argmin(axis=1))
            yield assigned.append_column("distance", squared_distances.min(axis=1))

    return points.mapInArrow(
        assign_nearest_seed, f"{points.schema.toDDL()}, nearest bigint, distance double"
    )


def _run_e_step(
    points: DataFrame, mixtures: dict[int, Mixture]
) -> dict[int, np.ndarray]:
    """Compute each mixture's ``expectation`` statistics per partition and sum them in Spark."""
    partition_stats = points.mapInArrow(
        partial(_sum_partition_expectations, mixtures), "k bigint, sums array<double>"
    )
    exploded_df = partition_stats.select("k", posexplode("sums"))
    totals = sorted(exploded_df.groupBy("k", "pos").sum("col").collect())
    return {
        k: np.array([total for n_components, _, total in totals if n_components == k])
        for k in mixtures
    }


def _sum_partition_expectations(
    mixtures: dict[int, Mixture], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        points = np.column_stack(batch.columns)
        for k, mixture in mixtures.items():
            totals[k] = totals.get(k, 0.0) + mixture.expectation(points)
    if totals:
        yield pa.record_batch({"k": list(totals), "sums": list(totals.values())})
