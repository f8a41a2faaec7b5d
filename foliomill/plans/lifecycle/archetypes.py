"""Archetype profiles and transition analysis."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.models.markov import FORECAST_MONTHS, MarkovChain
from foliomill.operators import lifecycle, transitions
from foliomill.plans.inputs import InputTables

PROFILE_INPUTS = (
    "aum",
    "num_positions",
    "cash_pct",
    "realized_pnl",
    "num_trades_today",
    "margin_used",
)


def archetype_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each initial archetype in the earliest labelled month."""
    return lifecycle.archetype_prevalence(InputTables(spark, data_dir).states())


def archetype_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily AUM, positions, trading, cash, returns, P&L and margin per archetype."""
    inputs = InputTables(spark, data_dir)
    return lifecycle.archetype_profile(inputs.daily(*PROFILE_INPUTS), inputs.states())


def aum_decay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users whose AUM ends below its starting value, per initial archetype."""
    inputs = InputTables(spark, data_dir)
    return lifecycle.aum_decay_share(inputs.daily("aum"), inputs.states())


def archetype_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's history into spells of consecutive months in the same archetype."""
    return lifecycle.archetype_spells(InputTables(spark, data_dir).states())


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archetype distribution of each monthly cohort of new users by cohort age."""
    return lifecycle.cohort_progression(InputTables(spark, data_dir).states())


def upgrade_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' features just before an upgrade with those of users who keep their archetype."""
    inputs = InputTables(spark, data_dir)
    return lifecycle.upgrade_drivers(inputs.features(), inputs.states())


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly transition probabilities between archetypes."""
    return transitions.transition_matrix(InputTables(spark, data_dir).states())


def absorbing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify archetypes with no outgoing transitions. Churned is expected to be one of them."""
    return transitions.absorbing_states(InputTables(spark, data_dir).states())


def transition_assumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the observed transitions against the probabilities assumed for planning."""
    return transitions.check_transition_assumptions(transition_matrix(spark, data_dir))


def transition_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well transitions from earlier months predict each following month."""
    return transitions.backtest_transitions(InputTables(spark, data_dir).states())


def markov_forecast(
    spark: SparkSession, data_dir: str, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast the archetype distribution of current users for each of the next ``months``."""
    states_df = InputTables(spark, data_dir).states()
    return MarkovChain.fit(states_df).forecast(states_df, months)


def markov_long_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archetype's probability of reaching high-value and expected time to churn."""
    return MarkovChain.fit(InputTables(spark, data_dir).states()).long_run(spark)
