"""Unsupervised customer segmentation using a Gaussian mixture over each user's latest month."""

import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, desc, expr, first

from foliomill.domain import ARCHETYPES, USER_MONTH_KEY
from foliomill.functions.reshape import explode_mappings
from foliomill.models.mixture import Mixture, fit_mixtures
from foliomill.models.training import Scaler, training_rows, weighted_sum, with_log_aum
from foliomill.sources import files
from foliomill.sources.scratch import create_small_df

SEGMENT_FEATURES = ("hhi", "cash_drag", "log_aum", "trade_frequency")
MAX_SEGMENTS = 8


class MixtureCandidate(NamedTuple):
    """Fit statistics for a mixture with ``k`` components. A lower ``bic`` is better."""

    k: int
    n_users: int
    n_parameters: int
    log_likelihood: float
    bic: float


@dataclass(frozen=True)
class SegmentModel:
    """The mixture with the lowest Bayesian information criterion, plus all candidates' scores."""

    scaler: Scaler
    mixture: Mixture
    candidates: list[MixtureCandidate]

    @classmethod
    def fit(
        cls, users: DataFrame, max_segments: int = MAX_SEGMENTS, seed: int = 42
    ) -> "SegmentModel":
        """Fit on one feature row per user. ``users`` is scanned twice, so checkpoint it first."""
        users = with_log_aum(users)
        scaler = Scaler.fit(users, SEGMENT_FEATURES)
        n = scaler.n_rows
        if n == 0:
            d = len(SEGMENT_FEATURES)
            return cls(
                scaler, Mixture(np.ones(1), np.zeros((1, d)), np.eye(d)[None]), []
            )

        points = training_rows(scaler.transform(users), n, ["user_id"], *scaler.scaled)
        fits = fit_mixtures(points, range(1, min(max_segments, n) + 1), seed)
        candidates = [
            MixtureCandidate(
                k,
                n,
                mixture.n_parameters,
                log_lik,
                mixture.n_parameters * math.log(n) - 2 * log_lik,
            )
            for k, (mixture, log_lik) in enumerate(fits, start=1)
        ]
        best = min(candidates, key=lambda candidate: candidate.bic)
        return cls(scaler, fits[best.k - 1][0], candidates)

    @property
    def n_segments(self) -> int:
        return len(self.mixture.weights)

    def selection_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [
                (*candidate, candidate.k == self.n_segments)
                for candidate in self.candidates
            ],
            "k int, n_users bigint, n_parameters int, log_likelihood double, bic double, "
            "selected boolean",
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely ``segment`` (zero-based) and all membership ``probabilities``."""
        log_densities = []
        for matrix, constant, mean in zip(
            *self.mixture.whitening(), self.mixture.means
        ):
            whitened = [
                weighted_sum(weights, self.scaler.scaled, -weights @ mean)
                for weights in matrix
            ]
            log_densities.append(float(constant) - 0.5 * sum(z * z for z in whitened))
        return (
            self.scaler.transform(with_log_aum(df))
            .withColumn("scores", F.array(*log_densities))
            .withColumn("best", array_max("scores"))
            .withColumn(
                "total", expr("aggregate(scores, 0D, (sum, s) -> sum + exp(s - best))")
            )
            .withColumn(
                "probabilities", expr("transform(scores, s -> exp(s - best) / total)")
            )
            .select(
                *df.columns,
                expr(
                    "int(array_position(probabilities, array_max(probabilities))) - 1 segment"
                ),
                "probabilities",
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        payload = {
            "scaler": asdict(self.scaler),
            "mixture": {
                name: array.tolist() for name, array in asdict(self.mixture).items()
            },
            "candidates": [candidate._asdict() for candidate in self.candidates],
        }
        files.write_json(spark, files.join(model_dir, "model.json"), payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        payload = files.read_required_json(spark, files.join(model_dir, "model.json"))
        return cls(
            Scaler(**payload["scaler"]),
            Mixture(
                **{
                    name: np.array(values)
                    for name, values in payload["mixture"].items()
                }
            ),
            [MixtureCandidate(**candidate) for candidate in payload["candidates"]],
        )


def label_segments(labelled_df: DataFrame) -> DataFrame:
    """Count users per ``segment`` and ``archetype``, and add each segment's most frequent label.

    The label is stored in ``predicted``. Ties are broken alphabetically.
    """
    frequency_window = Window.partitionBy("segment").orderBy(desc("count"), "archetype")
    counts = (
        labelled_df.dropna(subset="archetype").groupBy("segment", "archetype").count()
    )
    return counts.withColumn("predicted", first("archetype").over(frequency_window))


def label_agreement(segments: DataFrame, states: DataFrame) -> DataFrame:
    """Return the 16-row confusion matrix from predicting each segment's most frequent archetype."""
    counts = label_segments(
        segments.select(*USER_MONTH_KEY, "segment").join(states, list(USER_MONTH_KEY))
    )

    def count_users(condition: str) -> Column:
        return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    return counts.select(
        explode_mappings(
            {
                "archetype": label,
                "predicted_archetype": predicted,
                "users": count_users(
                    f"archetype = '{label}' AND predicted = '{predicted}'"
                ),
                "archetype_users": count_users(f"archetype = '{label}'"),
            }
            for label in ARCHETYPES
            for predicted in ARCHETYPES
        )
    )
