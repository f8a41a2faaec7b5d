"""Realized and expected fee revenue and lifetime value (LTV)."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.domain import DEFAULT_FEE_CONFIG, USER_MONTH_KEY, FeeConfig
from foliomill.models.markov import MarkovChain
from foliomill.operators import revenue
from foliomill.operators.matrix import attach_labels
from foliomill.plans.inputs import InputTables


def book_by_archetype(
    spark: SparkSession, data_dir: str, terms: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Aggregate monthly user counts, AUM and fee revenue by archetype, with totals."""
    inputs = InputTables(spark, data_dir)
    return revenue.book_by_archetype(
        attach_labels(inputs.assets(), inputs.states()), terms
    )


def realized_ltv(
    spark: SparkSession, data_dir: str, terms: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Compute the discounted fee revenue from each user's first 12 and 24 months."""
    return revenue.realized_ltv(InputTables(spark, data_dir).assets(), terms)


def markov_ltv(
    spark: SparkSession, data_dir: str, terms: FeeConfig = DEFAULT_FEE_CONFIG
) -> DataFrame:
    """Estimate each user's discounted 12- and 24-month revenue, allowing for upgrades and churn."""
    inputs = InputTables(spark, data_dir)
    states_df = inputs.states()
    labelled_aum_df = states_df.select(*USER_MONTH_KEY, "archetype").join(
        inputs.assets(), list(USER_MONTH_KEY)
    )
    return MarkovChain.fit(states_df).lifetime_value(labelled_aum_df, terms)
