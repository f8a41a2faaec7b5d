"""Cox proportional hazards model of churn with time-varying monthly covariates.

Time is measured in months, so the risk sets reduce to a small table of monthly sums. Each
Newton iteration computes that table with a single Spark aggregation.
"""

import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    exp,
    expm1,
    lit,
    try_element_at,
    when,
)

from foliomill.domain import USER_MONTH_KEY
from foliomill.functions.dates import calendar_months_between
from foliomill.models.training import Scaler, weighted_sum, with_log_aum
from foliomill.operators.survival import RISK_HORIZONS
from foliomill.operators.versions import get_latest_month_per_user
from foliomill.sources import files
from foliomill.sources.scratch import materialize, create_small_df

COVARIATES = ("hhi", "cash_drag", "aum_growth_mom", "log_aum", "trade_frequency")

# Weight of the L2 penalty 0.5 * ||beta||^2, which guarantees a finite, unique maximum.
RIDGE_PENALTY = 1.0
STEP_TOLERANCE = 1e-11
MAX_ITERATIONS = 100


def build_churn_observations(features: DataFrame, durations: DataFrame) -> DataFrame:
    """Return one row per at-risk user-month, with ``time`` since entry and an ``event`` flag.

    ``event`` marks churn in the following month, so covariates never describe a churned account.
    """
    month = col("month")
    return (
        with_log_aum(features)
        .join(durations, "user_id")
        .filter((month >= col("entry_month")) & (month < col("end_month")))
        .select(
            (calendar_months_between(month, "entry_month") + 1).alias("time"),
            (col("churned") & (add_months(month, 1) == col("end_month"))).alias(
                "event"
            ),
            *COVARIATES,
        )
    )


@dataclass(frozen=True)
class CoxModel:
    """Coefficients on standardised covariates and the monthly baseline hazard, from month 1."""

    scaler: Scaler
    coefficients: list[float]
    baseline: list[float]
    n_events: int
    log_likelihood: float

    @classmethod
    def fit(cls, features: DataFrame, durations: DataFrame) -> "CoxModel":
        """Maximise the penalised partial likelihood, using Breslow's method for ties."""
        observations = materialize(build_churn_observations(features, durations))
        scaler = Scaler.fit(observations, COVARIATES)
        best = _maximize_likelihood(scaler.transform(observations), scaler.scaled)
        baseline = [
            best.hazards.get(t, 0.0) for t in range(1, max(best.hazards, default=0) + 1)
        ]
        return cls(scaler, best.beta.tolist(), baseline, best.n_events, best.objective)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [
                (
                    name,
                    coefficient,
                    math.exp(coefficient),
                    self.scaler.n_rows,
                    self.n_events,
                )
                for name, coefficient in zip(self.scaler.columns, self.coefficients)
            ],
            "covariate string, coefficient double, hazard_ratio double, n_observations bigint, "
            "n_events bigint",
        )

    def predict(self, features: DataFrame, durations: DataFrame) -> DataFrame:
        """Predict relative hazard and churn risks from each non-churned user's latest features."""
        retained_users = durations.filter(~col("churned")).select(
            "user_id", "duration_months"
        )
        users = with_log_aum(get_latest_month_per_user(features)).join(
            retained_users, "user_id"
        )
        relative_hazard = exp(weighted_sum(self.coefficients, self.scaler.scaled))
        return self.scaler.transform(users).select(
            *USER_MONTH_KEY,
            relative_hazard.alias("relative_hazard"),
            *[
                self._risk(relative_hazard, months).alias(name)
                for name, months in RISK_HORIZONS.items()
            ],
        )

    def _risk(self, relative_hazard: Column, months: int) -> Column:
        """Return the probability of churning within the next ``months`` months.

        Months beyond the fitted baseline use the mean baseline hazard.
        """
        baseline_hazards = lit(self.baseline).cast("array<double>")
        mean_hazard = lit(sum(self.baseline) / max(len(self.baseline), 1))
        cumulative_hazard = sum(
            coalesce(
                try_element_at(baseline_hazards, col("duration_months") + offset),
                mean_hazard,
            )
            for offset in range(1, months + 1)
        )
        # An outlier's relative hazard can overflow, and infinity times 0 would be NaN.
        return when(
            cumulative_hazard > 0, -expm1(-relative_hazard * cumulative_hazard)
        ).otherwise(0.0)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, files.join(model_dir, "model.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CoxModel":
        payload = files.read_required_json(spark, files.join(model_dir, "model.json"))
        return cls(**payload | {"scaler": Scaler(**payload["scaler"])})


class _NewtonState(NamedTuple):
    """The penalised log-likelihood and Newton step evaluated at ``beta``."""

    beta: np.ndarray
    objective: float
    step: np.ndarray
    hazards: dict[int, float]
    n_events: int


def _maximize_likelihood(observations: DataFrame, columns: list[str]) -> _NewtonState:
    """Run Newton's method, halving any step that lowers the objective beyond rounding error."""
    best = _evaluate_likelihood(observations, columns, np.zeros(len(columns)))
    step = best.step
    for _ in range(MAX_ITERATIONS):
        if np.abs(step).max() < STEP_TOLERANCE:
            return best
        trial = _evaluate_likelihood(observations, columns, best.beta + step)
        if trial.objective >= best.objective - 1e-12 * abs(best.objective):
            best, step = trial, trial.step
        else:
            step = step / 2
    raise ArithmeticError(f"The Cox model did not converge in {MAX_ITERATIONS} passes")


def _evaluate_likelihood(
    observations: DataFrame, columns: list[str], beta: np.ndarray
) -> _NewtonState:
    def sum_each(expressions: list[str]) -> Column:
        return F.expr(f"array({', '.join(f'sum({expr})' for expr in expressions)})")

    risk_sets = (
        observations.withColumn("risk", exp(weighted_sum(beta, columns)))
        .groupBy("time")
        .agg(
            count_if("event").alias("events"),
            sum_each([f"if(event, {x}, 0)" for x in columns]).alias("event_sums"),
            F.sum("risk").alias("risk"),
            sum_each([f"risk * {x}" for x in columns]).alias("first"),
            sum_each([f"risk * {x} * {y}" for x in columns for y in columns]).alias(
                "second"
            ),
        )
        .collect()
    )
    if not all(
        0 < risk_set.risk and np.isfinite(risk_set.second).all()
        for risk_set in risk_sets
    ):
        return _NewtonState(beta, -math.inf, np.zeros_like(beta), {}, 0)

    objective = -0.5 * RIDGE_PENALTY * beta @ beta
    gradient = -RIDGE_PENALTY * beta
    information = RIDGE_PENALTY * np.eye(len(beta))
    for risk_set in sorted(risk_sets):
        mean = np.array(risk_set.first) / risk_set.risk
        second_moment = np.reshape(risk_set.second, information.shape) / risk_set.risk
        objective += beta @ risk_set.event_sums - risk_set.events * math.log(
            risk_set.risk
        )
        gradient += risk_set.event_sums - risk_set.events * mean
        information += risk_set.events * (second_moment - np.outer(mean, mean))
    return _NewtonState(
        beta,
        float(objective),
        np.linalg.solve(information, gradient),
        {risk_set.time: risk_set.events / risk_set.risk for risk_set in risk_sets},
        sum(risk_set.events for risk_set in risk_sets),
    )
