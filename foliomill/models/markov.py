"""Monthly Markov chain over archetypes: mix forecasts, long-run statistics and lifetime value."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    desc,
    element_at,
    lit,
)

from foliomill.domain import (
    ARCHETYPES,
    CHURNED,
    DEFAULT_FEE_CONFIG,
    HIGH_VALUE,
    NON_CHURNED_ARCHETYPES,
    FeeConfig,
)
from foliomill.operators.transitions import moves
from foliomill.operators.versions import get_latest_month_per_user
from foliomill.sources.scratch import materialize, create_small_df

FORECAST_MONTHS = 24

_STATE_INDEX = {archetype: index for index, archetype in enumerate(ARCHETYPES)}
_IDENTITY = np.eye(len(ARCHETYPES))


@dataclass(frozen=True)
class MarkovChain:
    """Transition matrix with source states as rows and targets as columns, in ``ARCHETYPES`` order."""

    probabilities: np.ndarray

    @classmethod
    def fit(cls, states: DataFrame) -> "MarkovChain":
        """Estimate the transition matrix. States with no observed transitions are absorbing."""
        counts = np.zeros_like(_IDENTITY)
        for source, target, n in (
            moves(states).groupBy("from_state", "to_state").count().collect()
        ):
            counts[_STATE_INDEX[source], _STATE_INDEX[target]] = n
        counts += np.diag(counts.sum(axis=1) == 0)
        return cls(counts / counts.sum(axis=1, keepdims=True))

    def after(self, months: int) -> np.ndarray:
        return np.linalg.matrix_power(self.probabilities, months)

    def forecast(self, states: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
        """Forecast monthly user counts per archetype, starting from the latest labelled month."""
        user_counts = array(
            *[count_if(col("archetype") == archetype) for archetype in ARCHETYPES]
        )
        latest = (
            states.groupBy("month")
            .agg(user_counts.alias("users"))
            .orderBy(desc("month"))
            .take(1)
        )
        rows = [
            (
                months_ahead,
                archetype,
                float(expected),
                float(expected) / sum(initial.users),
            )
            for initial in latest
            for months_ahead in range(1, months + 1)
            for archetype, expected in zip(
                ARCHETYPES, initial.users @ self.after(months_ahead)
            )
        ]
        schema = (
            "months_ahead int, archetype string, expected_users double, share double"
        )
        return create_small_df(states.sparkSession, rows, schema)

    def long_run(self, spark: SparkSession) -> DataFrame:
        """Compute infinite-horizon hitting probabilities and expected times, with churn absorbing.

        Infinite expected times are returned as null. They are detected from state reachability
        rather than by comparing a floating-point probability with 1.
        """
        churned = _STATE_INDEX[CHURNED]
        high_value = _STATE_INDEX[HIGH_VALUE]
        chain = self.probabilities.copy()
        chain[churned] = _IDENTITY[churned]
        reachable = (
            np.linalg.matrix_power((chain + _IDENTITY > 0).astype(int), len(chain)) > 0
        )

        def solve_expected_reward(target: int, reward: np.ndarray) -> np.ndarray:
            """Return the expected total monthly reward until ``target`` is hit or unreachable."""
            transient = reachable[:, target] & (_IDENTITY[target] == 0)
            return np.linalg.solve(
                _IDENTITY - chain * np.outer(transient, transient), reward * transient
            )

        p_churn = solve_expected_reward(churned, chain[:, churned])
        p_high_value = (
            solve_expected_reward(high_value, chain[:, high_value])
            + _IDENTITY[high_value]
        )
        months_to_churn = solve_expected_reward(churned, np.ones(len(chain)))
        may_never_churn = (reachable & ~reachable[:, churned]).any(axis=1)
        is_high_value_recurrent = reachable[reachable[high_value], high_value].all()
        p_no_return = chain[high_value] @ (1 - p_high_value)

        def compute_months_high_value(state: int) -> float | None:
            if not reachable[state, high_value]:
                return 0.0
            return (
                None if is_high_value_recurrent else p_high_value[state] / p_no_return
            )

        rows = [
            (
                archetype,
                np.clip(p_high_value[state], 0, 1),
                np.clip(p_churn[state], 0, 1),
                None if may_never_churn[state] else months_to_churn[state],
                compute_months_high_value(state),
            )
            for state, archetype in enumerate(NON_CHURNED_ARCHETYPES)
        ]
        return create_small_df(
            spark,
            rows,
            "archetype string, p_high_value double, p_churn double, months_to_churn double, "
            "months_high_value double",
        )

    def lifetime_value(
        self, labelled_aum: DataFrame, fee_config: FeeConfig = DEFAULT_FEE_CONFIG
    ) -> DataFrame:
        """Return each user's latest labelled month with their expected discounted future revenue.

        Users are assumed to hold their own AUM in their current archetype, the archetype's mean
        AUM in any other, and none while churned. Expected revenue is therefore linear in the
        user's AUM, with one slope and intercept per archetype.
        """
        aum_df = materialize(labelled_aum)
        aum_by_archetype = dict(aum_df.groupBy("archetype").avg("avg_aum").collect())
        non_churned_mask = 1 - _IDENTITY[_STATE_INDEX[CHURNED]]
        mean_aum = np.array(
            [aum_by_archetype.get(archetype, 0.0) for archetype in ARCHETYPES]
        )
        state = array_position(lit(list(ARCHETYPES)), col("archetype")).cast("int")

        ltv_cols = {}
        for horizon in fee_config.horizons:
            discounted_fees = non_churned_mask * sum(
                self.after(month)
                * fee_config.monthly_fee
                / (1 + fee_config.monthly_discount_rate) ** month
                for month in range(1, horizon + 1)
            )
            slopes, intercepts = (
                np.diag(discounted_fees),
                (discounted_fees * (1 - _IDENTITY)) @ mean_aum,
            )
            slope, intercept = (
                element_at(lit(v.tolist()), state) for v in (slopes, intercepts)
            )
            ltv_cols[f"ltv_{horizon}"] = slope * col("avg_aum") + intercept
        return get_latest_month_per_user(aum_df).withColumns(ltv_cols)
